"""A quality classifier by the perplexity of an n-gram language model.

An interpolated model with modified Kneser-Ney smoothing is trained on all trusted
documents.  Its units are the bytes of the text, in n-grams of up to ``ORDER`` bytes, and it
keeps every n-gram, so it grows with the corpus.  Counts, contexts and probabilities are
tables that Spark shards by n-gram.  To score documents, these are dealt into blocks of about
``BLOCK_BYTES``; each block asks once for every different n-gram it holds, however often
that occurs, and a join brings back the answers.

Documents are split into two halves by key, and each half is scored by a model of the other
half's trusted documents.  So no document is judged by a model that has read it, and trusted
documents show the perplexities to expect of good text that is new to the model.

A document is kept if its perplexity per byte is at most the ``QUANTILE`` quantile of
trusted documents in its language.

Defined results: null and blank texts have no perplexity and are not kept; a language
without trusted documents, null included, takes the quantile of all trusted documents;
without any trusted document everything with a word is kept; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shingles import chunks
from kirana.llm.tables import offered, saved
from kirana.sources.tables import read_table

ORDER = 5
QUANTILE = 0.995
BLOCK_BYTES = 32 << 20
START = 10  # line breaks stand before each text
HALF = 1 << 8 * ORDER  # added to the n-grams of the second half
MOST_HELD = 2_000_000  # n-grams that a task gathers before it passes them on


def ngrams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte of texts that lie in a row, as one number."""
    lengths = np.diff(ends, prepend=0)
    total = data.astype(np.int64)
    for back in range(1, ORDER):
        before = np.full(len(data), START, dtype=np.int64)
        before[back:] = data[:-back]
        for place in range(back):
            before[(ends - lengths)[lengths > place] + place] = START
        total += before << 8 * back
    return total


def _different(grams: np.ndarray) -> np.ndarray:
    """The different n-grams in order.  Numpy sorts when it counts, which is three times as fast here as
    the hash table it takes otherwise."""
    return np.unique(grams, return_counts=True)[0]


def _added_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    different, which = np.unique(np.concatenate(grams), return_inverse=True)
    return different, np.bincount(which, np.concatenate(counts), len(different)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of texts with the half that asks for them, and how often the trusted texts of the
    other half hold them.  Columns: text, half, trusted."""
    grams, counts = [], []

    def gathered() -> pa.RecordBatch:
        found, n = _added_up(grams, counts)
        return pa.RecordBatch.from_arrays([pa.array(found // HALF), pa.array(found % HALF), pa.array(n)], names=["half", "gram", "n"])

    for batch in batches:
        halves, trusted = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
        for first, last, data, ends in chunks(batch.column(0)):
            lengths = np.diff(ends, prepend=0)
            found = ngrams(data, ends) + np.repeat(halves[first:last] * HALF, lengths)
            asked = _different(found)
            learnt, n = np.unique(found[np.repeat(trusted[first:last] == 1, lengths)], return_counts=True)
            grams += [asked, np.where(learnt < HALF, learnt + HALF, learnt - HALF)]
            counts += [np.zeros(len(asked), np.int64), n]
            if sum(map(len, grams)) > MOST_HELD:
                yield gathered()
                grams, counts = [], []
    if grams:
        yield gathered()


def count_ngrams(texts: DataFrame) -> list[DataFrame]:
    """For each length from ``ORDER`` down to one byte, ``half``, ``gram`` and ``n``.

    The longest are counted by occurrence, shorter ones by how many different bytes stand before
    them.  N-grams that only the documents to score hold have a count of 0."""
    rows = texts.select("text", "half", "trusted").mapInArrow(_count, "half bigint, gram bigint, n bigint")
    levels = [saved(rows.groupBy("half", "gram").agg(F.sum("n").alias("n")), f"ngrams-{ORDER}")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1)
        levels.append(saved(levels[-1].groupBy("half", shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), f"ngrams-{size}"))
    return levels


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two, and three or more, by how many
    n-grams have counts of one to four.  Half the count where those are too few to tell."""
    of, found = (n1, n2, n3, n4), []
    for k in (1, 2, 3):
        less = k - (k + 1) * n1 / (n1 + 2 * n2) * of[k] / of[k - 1] if n1 and of[k - 1] else 0.0
        found.append(less if 0 < less < k else k / 2)
    return found


def _discount(level: DataFrame) -> Column:
    """The discount for ``n`` in each half; a half has four numbers that decide it."""
    tallies = {r["half"]: r for r in level.groupBy("half").agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).collect()}
    less = F.lit(0.0)
    for half, row in tallies.items():
        for k, value in enumerate(discounts(*row[1:]), 1):
            less = F.when((F.col("half") == half) & (F.least("n", F.lit(3)) == k), value).otherwise(less)
    return less


def probabilities(levels: list[DataFrame]) -> DataFrame:
    """``half``, ``gram`` and ``p``, the probability of the last byte after those before it."""
    shorter = None
    for size, level in enumerate(reversed(levels), 1):
        priced = level.withColumn("less", _discount(level)).withColumn("context", F.shiftright("gram", 8))
        contexts = priced.where("n > 0").groupBy("half", "context").agg(F.sum("n").alias("total"), F.sum("less").alias("spared"))
        priced = priced.join(contexts, ["half", "context"], "left")
        if shorter is None:
            lower = F.lit(1 / 256)
        else:
            priced = priced.withColumn("rest", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1)).join(
                shorter.select("half", F.col("gram").alias("rest"), F.col("p").alias("lower")), ["half", "rest"])
            lower = F.col("lower")
        p = F.when(F.col("total").isNull(), lower).otherwise((F.col("n") - F.col("less") + F.col("spared") * lower) / F.col("total"))
        shorter = saved(priced.select("half", "gram", p.alias("p")), f"probabilities-{size}")
    return shorter


def _ask(block: pa.Table) -> pa.Table:
    """Every different n-gram of a block of texts."""
    found = np.zeros(0, np.int64)
    for column in block["text"].chunks:
        for _, _, data, ends in chunks(column):
            found = _different(np.append(found, ngrams(data, ends)))
    number = block["block"][0].as_py()
    return pa.table({"block": pa.array(np.full(len(found), number)), "half": pa.array(np.full(len(found), number % 2)), "gram": pa.array(found)})


def _score(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Perplexity per byte of each text of a block."""
    place_of, surprise = pd.Index(answers["gram"].to_numpy()), answers["surprise"].to_numpy()
    means = [np.zeros(0)]
    for column in block["text"].chunks:
        for _, _, data, ends in chunks(column):
            sums = np.append(0.0, np.cumsum(surprise[place_of.get_indexer(ngrams(data, ends))]))
            lengths = np.diff(ends, prepend=0)
            means.append(np.where(lengths > 0, (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1), np.nan))
    return block.select(["key", "language"]).append_column("perplexity", pa.array(np.exp(np.concatenate(means)), from_pandas=True))


def add_perplexity(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``key``, ``language`` and ``perplexity`` (null for texts without a byte) of ``texts`` with the columns
    ``key``, ``language``, ``half`` and ``text``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows are dealt by their place, so that repeated keys and texts spread too.
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 + size // (2 * BLOCK_BYTES)))
    dealt = texts.select((place * 2 + F.col("half")).alias("block"), "key", "language", "text").groupBy("block")
    answers = dealt.applyInArrow(_ask, "block bigint, half bigint, gram bigint").join(model, ["half", "gram"]).select(
        "block", "gram", (-F.log("p")).alias("surprise"))
    schema = texts.select("key", "language", F.lit(None).cast("double").alias("perplexity")).schema
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(_score, schema)


def classify(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", language: str = "lang", text: str = "text",
             quantile: float = QUANTILE) -> DataFrame:
    """``key``, ``language``, ``perplexity``, ``cutoff`` and ``kept`` for every document."""
    ids = saved(trusted_ids.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct(), "trusted-ids")
    blank = F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     ")) == ""
    texts = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.when(~blank, F.col(text)).alias("text"),
                        F.pmod(F.xxhash64(key), F.lit(2)).alias("half"))
    marked = texts.join(offered(ids.withColumn("trusted", F.lit(True))), "key", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    scored = saved(add_perplexity(texts, probabilities(count_ngrams(marked))), "perplexities")
    known = scored.join(ids, "key", "left_semi").where("perplexity IS NOT NULL")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    own = saved(known.groupBy(F.col("language").alias("_language")).agg(limit.alias("_own")), "perplexity-cutoffs")
    overall = known.agg(limit.alias("c")).first()["c"]
    judged = scored.join(own, F.col("language").eqNullSafe(F.col("_language")), "left").withColumn(
        "cutoff", F.coalesce("_own", F.lit(overall).cast("double")))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("cutoff"), F.lit(True))
    return judged.select(F.col("key").alias(key), F.col("language").alias(language), "perplexity", "cutoff", kept.alias("kept"))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document; those labelled good and not toxic are trusted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return classify(docs, read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0"))
