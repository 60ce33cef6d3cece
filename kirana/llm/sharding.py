"""Cutting a table into shards of near equal bytes without splitting copies.

Documents with equal text always share a shard.  They are dealt by text hash into
``ATOMS`` ordered, indivisible groups whose byte sizes (one number each, whatever
the table's size) are summed in Spark; a binary search then finds the smallest
capacity that the shards need so that contiguous runs of groups fit, checking each
capacity greedily, and the runs are cut there.  Within that capacity, each shard
ends as near as possible to an even share of what is left.

A text that makes up more than a shard's share gets a shard of its own size: the
capacity is then that text's total, the smallest possible.

Defined results: a null text counts as empty and has size 1; repeated rows and
repeated or null ids each keep their own row and slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import saved
from kirana.sources.tables import read_table

SHARDS = 16
ATOMS = 1 << 16


def _runs_needed(ends: np.ndarray, capacity: int, most: int) -> list[int] | None:
    """Greedy ends of runs of at most ``capacity``, or None if over ``most`` are needed."""
    cuts, start, base = [], 0, 0
    while start < len(ends):
        if len(cuts) == most:
            return None
        stop = int(np.searchsorted(ends, base + capacity, side="right"))
        if stop == start:
            return None
        cuts.append(stop)
        start, base = stop, int(ends[stop - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity, and for each shard the index after its last group."""
    sizes = np.asarray(sizes, dtype=np.int64)
    ends = np.cumsum(sizes)
    if not len(sizes) or not ends[-1]:
        return 0, [len(sizes)] * shards
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _runs_needed(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    # The latest possible starts, from the back: what each shard must have reached.
    total, backward = int(ends[-1]), _runs_needed(np.cumsum(sizes[::-1]), low, shards)
    must_reach = [len(sizes) - c for c in backward][::-1]
    must_reach = [0] * (shards - len(must_reach)) + must_reach[1:] + [len(sizes)]
    cuts, start, base = [], 0, 0
    for shard in range(shards):
        fits = int(np.searchsorted(ends, base + low, side="right"))
        even = base + (total - base) / (shards - shard)
        near = int(np.searchsorted(ends, even))
        if near < len(ends) and even - (ends[near - 1] if near else 0) >= ends[near] - even:
            near += 1
        stop = min(fits, max(near, must_reach[shard], start))
        cuts.append(stop)
        start, base = stop, int(ends[stop - 1]) if stop else 0
    return low, cuts


def assign_shards(docs: DataFrame, text: str = "text", shards: int = SHARDS, atoms: int = ATOMS) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 within a shard); ``text`` is left out."""
    value = F.coalesce(F.col(text), F.lit(""))
    sized = saved(docs.withColumns({
        "size": (F.octet_length(value) + 1).cast("long"),
        "text_crc32": F.crc32(value.cast("binary")),
        "_atom": F.pmod(F.xxhash64(value), F.lit(atoms)).cast("int"),
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }).drop(text), "sized-documents")
    sizes = np.zeros(atoms, dtype=np.int64)
    for row in sized.groupBy("_atom").agg(F.sum("size").alias("size")).toLocalIterator():
        sizes[row["_atom"]] = row["size"]
    _, cuts = minimax_cuts(sizes, shards)
    shard = sum((F.col("_atom") >= int(c)).cast("int") for c in cuts[:-1]) if shards > 1 else F.lit(0)
    placed = sized.withColumn("shard", shard)
    # Rows are numbered within the input split that they came from, so no shard is
    # ever gathered in one task; the splits' counts then give each split its offset.
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    in_split = Window.partitionBy("shard", "_part").orderBy("_row")
    return (placed.withColumn("_rank", F.row_number().over(in_split)).join(offsets, ["shard", "_part"])
            .withColumn("slot", (F.col("_offset") + F.col("_rank") - 1).cast("long"))
            .drop("_atom", "_part", "_row", "_rank", "_offset"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document, shards near equal in bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
