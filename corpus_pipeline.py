"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, folder)``; its result is written as Parquet in
the shared checkpoint folder and read again as the next stage's documents.  ``folder``
holds the other tables that a stage needs (the quality labels).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import byte_pairs, line_frequency, mixing, ngram_join, quality_rules
from kirana.llm.tables import packed, saved, unpacked
from kirana.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    cleaned = line_frequency.drop_boilerplate(packed(docs, "source", "text"), "source")
    return unpacked(cleaned, docs.columns, n_chars=F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, drawn so that each source comes near its target share of words."""
    return mixing.mixed_text(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    encoded = byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the stored ``documents`` on."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
