"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source, in a reproducible pseudorandom order, form one stream of
words that is cut into as few equal blocks of at most ``block_words`` as possible.
Each source is owed a number of blocks (its slots) by its target, and its last slot
takes only the words still missing, so that small sources meet their targets, too.
A multinomial draw deals the slots of a source over the output shards; slot number t
takes the block to which a pseudorandom permutation of the source's blocks, a new one
each time all have been used, sends t.  Slots and blocks then meet in one join on the
block number.

Targets: sources in code point order (null last) weigh 5, 2, 1, 5, 2, 1, ... and
share all words; a target stops at ``MAX_REPEATS`` times its source's words, and what
is over goes to the others by weight.  As no more slots are dealt than a source has
blocks times ``MAX_REPEATS``, no document is used more often.

Defined results: null and blank texts have size 0 and are never taken; a null source
is a source of its own; repeated rows are separate documents; an empty table yields
an empty mix.  Equal input gives an equal mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kirana.llm.tables import packed, saved, unpacked, words
from kirana.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SLOTS_PER_SHARD = 4096
CHUNK_ROWS = 10_000
SEED = 20_240_601
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def mix_numbers(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit number."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the permutation ``key`` of 0..size-1 sends each index: four Feistel rounds
    over the next even power of two, repeated for numbers that fall outside."""
    index, size, key = (np.array(x, dtype=np.uint64) for x in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = index[todo] >> h, index[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix_numbers(right + k * np.uint64(8) + np.uint64(turn)) & m)
        index[todo] = (left << h) | right
        todo = todo[index[todo] >= size[todo]]
    return index.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of_slot(slot: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
    turn, place = np.divmod(slot.to_numpy(), blocks.to_numpy())
    return pd.Series(permuted(place, blocks.to_numpy(), mix_numbers(source.to_numpy() * 1009 + turn + SEED)))


def lay_out(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Add ``size`` (words), ``source_no``, ``source_size`` and ``start``, the document's place in its source's
    stream.  A stream is laid out in chunks of about ``CHUNK_ROWS`` documents, so that no
    source is gathered in one task."""
    chunks = max(1, docs.count() // CHUNK_ROWS)
    df = docs.withColumns({"size": F.size(words(F.col(text))).cast("long"), "_order": F.xxhash64(F.lit(SEED), key, text)})
    df = df.withColumn("_chunk", F.pmod("_order", F.lit(chunks)))
    sums = saved(df.groupBy(source, "_chunk").agg(F.sum("size").alias("_words")), "chunk-sizes")
    numbers = sums.select(source).distinct().withColumn("source_no", F.row_number().over(
        Window.orderBy(F.col(source).asc_nulls_last())).cast("long") - 1)
    earlier = Window.partitionBy(source).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumns({"_offset": F.coalesce(F.sum("_words").over(earlier), F.lit(0)),
                                "source_size": F.sum("_words").over(Window.partitionBy(source))})
    offsets = offsets.join(numbers.withColumnRenamed(source, "_s"), F.col(source).eqNullSafe(F.col("_s"))).select(
        F.col("_s"), F.col("_chunk").alias("_c"), "_offset", "source_no", "source_size")
    within = Window.partitionBy(source, "_chunk").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    df = df.join(offsets, F.col(source).eqNullSafe(F.col("_s")) & (F.col("_chunk") == F.col("_c")))
    return df.withColumn("start", F.col("_offset") + F.col("_before")).drop("_order", "_chunk", "_before", "_offset", "_s", "_c")


def targets(laid_out: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_no``, ``source_size`` and ``target`` in words, one row per source.

    If sources fill up in the order of limit / weight, the level (words per unit of
    weight) that remains for the others rises with each one that is full and falls once
    one that is not full is counted as full: the highest level is the final one."""
    sizes = laid_out.groupBy("source_no").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    df = sizes.withColumns({"_weight": weight, "_limit": (F.col("source_size") * max_repeats).cast("double")})
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    df = df.withColumn("_level", left / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("_level").over(Window.partitionBy())
    return df.withColumn("target", F.least(F.col("_limit"), F.col("_weight") * level)).select(
        "source_no", "source_size", "target")


def _equal_blocks(block_words: int) -> tuple[Column, Column, Column]:
    """Of a source: its number of blocks, the words of each, and how many blocks (the first) have one more."""
    size = F.col("source_size")
    blocks = F.ceil(size / block_words)
    length = F.floor(size / blocks)
    return blocks, length, size - blocks * length


def deal_slots(wanted: DataFrame, block_words: int = BLOCK_WORDS, slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """One row per slot: ``shard``, ``source_no``, ``slot``, the ``block`` it takes, and ``most``, the
    words it takes of that (null: all)."""
    df = wanted.where("source_size > 0").withColumns({
        "_blocks": _equal_blocks(block_words)[0], "_passes": F.floor(F.round("target") / F.col("source_size"))})
    df = df.withColumns({"_rest": F.round("target").cast("long") - F.col("_passes") * F.col("source_size"),
                         "_mean": F.col("source_size") / F.col("_blocks")})
    df = df.withColumn("_partly", F.ceil(F.col("_rest") / F.col("_mean")))
    # After whole passes alone, the last slot takes a whole block.
    df = df.withColumns({"_slots": F.col("_passes") * F.col("_blocks") + F.col("_partly"),
                         "_last": F.col("_rest") - F.floor((F.col("_partly") - 1) * F.col("_mean"))})
    df = df.withColumn("_shards", F.greatest(F.lit(1), F.ceil(F.sum("_slots").over(Window.partitionBy()) / slots_per_shard)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shards = int(row.n_shards)
                counts = np.random.default_rng([SEED, row.source_no]).multinomial(row.n_slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({"source_no": row.source_no, "blocks": row.n_blocks, "slots": row.n_slots, "last": row.last, "shard": np.arange(shards),
                                    "first": np.cumsum(counts) - counts, "count": counts})

    drawn = df.where(F.col("_slots") > 0).select(
        "source_no", F.col("_blocks").alias("n_blocks"), F.col("_slots").alias("n_slots"), F.col("_shards").alias("n_shards"),
        F.col("_last").alias("last")
    ).mapInPandas(draw, "source_no bigint, blocks bigint, slots bigint, last bigint, shard bigint, first bigint, count bigint")
    slots = drawn.where("count > 0").repartition("shard").select(
        "shard", "source_no", "blocks", "slots", "last", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
    return slots.withColumns({"block": _block_of_slot("slot", "blocks", "source_no"),
                              "most": F.when(F.col("slot") == F.col("slots") - 1, F.col("last"))}).drop("blocks", "slots", "last")


def mix(laid_out: DataFrame, slots: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: for every slot, the pieces of documents in its block, each with ``shard``,
    ``slot``, ``piece_words`` and its part of ``text`` (white space between words kept)."""
    _, length, longer = _equal_blocks(block_words)
    opens = lambda b: b * length + F.least(b, longer)
    holds = lambda word: F.when(word < opens(longer), F.floor(word / (length + 1))).otherwise(
        longer + F.floor((word - opens(longer)) / length))
    first, last = holds(F.col("start")), holds(F.col("start") + F.col("size") - 1)
    begin = lambda b: F.greatest(opens(b) - F.col("start"), F.lit(0))
    end = lambda b: F.least(opens(b + 1) - F.col("start"), F.col("size"))
    spans = laid_out.where("size > 0").withColumn("_span", F.explode(F.transform(
        F.sequence(first, last), lambda b: F.struct(b.alias("block"), begin(b).alias("begin"), (end(b) - begin(b)).alias("words")))))
    if text in laid_out.columns:
        # Pieces are cut from the words with the space before each, split once per document.
        spaced = F.regexp_extract_all(F.col(text), F.lit(SPACED_WORD), F.lit(0))
        spans = laid_out.where("size > 0").withColumn("_span", F.explode(F.transform(F.array(spaced), lambda w: F.transform(
            F.sequence(first, last), lambda b: F.struct(
                b.alias("block"), begin(b).alias("begin"), (end(b) - begin(b)).alias("words"),
                F.array_join(F.slice(w, (begin(b) + 1).cast("int"), (end(b) - begin(b)).cast("int")), "").alias("text"))))[0]))
        spans = spans.withColumn(text, F.col("_span.text"))
    pieces = spans.withColumns({"block": F.col("_span.block"), "piece_words": F.col("_span.words"),
                                "_before": F.col("start") + F.col("_span.begin") - opens(F.col("_span.block"))}).drop("_span")
    mixed = pieces.join(slots, ["source_no", "block"]).withColumn("_taken", F.least("piece_words", F.col("most") - F.col("_before")))
    mixed = mixed.where("_taken > 0")
    if text in laid_out.columns:
        cut = F.slice(F.regexp_extract_all(F.col(text), F.lit(SPACED_WORD), F.lit(0)), F.lit(1), F.col("_taken").cast("int"))
        mixed = mixed.withColumn(text, F.when(F.col("_taken") < F.col("piece_words"), F.array_join(cut, "")).otherwise(F.col(text)))
    return mixed.withColumn("piece_words", F.col("_taken")).drop("_taken", "_before", "most")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and how many of its words the mix takes."""
    laid_out = saved(lay_out(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text"), "word-streams")
    wanted = saved(targets(laid_out), "mix-targets")
    # Written out, so that Spark knows how large the slots are before it joins them.
    taken = mix(laid_out, saved(deal_slots(wanted), "mix-slots")).groupBy("source_no", "start").agg(F.sum("piece_words").alias("_taken"))
    # Documents with words have a start of their own within their source.
    return (laid_out.join(wanted.drop("source_size"), "source_no").join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("taken"), "source"))


def mixed_text(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix as documents: each piece keeps its document's id, language and source."""
    laid_out = saved(lay_out(packed(docs, "doc_id", "source", "text")), "word-streams")
    slots = saved(deal_slots(saved(targets(laid_out), "mix-targets"), block_words), "mix-slots")
    return unpacked(mix(laid_out, slots, "text", block_words), docs.columns, n_chars=F.length("text").cast("long"))
