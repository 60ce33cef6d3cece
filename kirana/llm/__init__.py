"""Preparation of training text for language models, as Spark jobs.

Each module is one operator with a general DataFrame interface and a job of
``(spark, folder)`` that applies it to a whole stored table:

quality_rules, archives, line_frequency, byte_pairs, ngram_join, mixing,
sharding, url_filter, perplexity, fingerprints, whitening, simhash, prefix_trie.
"""
