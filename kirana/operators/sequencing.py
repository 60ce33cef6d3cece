"""Distributed ordering primitives: dense positions and running totals.

Both avoid windows without a partition key (which Spark runs in one task) and
windows over a raw business key (one task per key, and one key may hold a
third of the rows):

* ``dense_positions`` numbers rows 0..n-1 in a global order by range
  partitioning, numbering within each range, and offsetting each range by the
  sizes of the ranges before it (one small row per range).
* ``exclusive_running_sums`` splits each key's sequence into chunks of at most
  ``chunk_rows`` consecutive positions; a window runs within each
  (key, chunk), and a second window over per-chunk totals (at most
  n / chunk_rows rows per key) adds everything before the chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, order_by: list[str], name: str = "pos", ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in the order ``order_by``, which
    must be unique.  The result is checkpointed, so positions are fixed even if
    an executor is lost afterwards."""
    spark = df.sparkSession
    n_ranges = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n_ranges, *order_by)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per range, so broadcasting it is bounded by the range count.
    numbered = local.join(F.broadcast(offsets), "_range")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .drop("_range", "_rn", "_offset"))


def exclusive_running_sums(events: DataFrame, key: str, pos: str, values: dict[str, Column],
                           chunk_rows: int = 100_000) -> DataFrame:
    """For each row, the sums of ``values`` over the rows with the same ``key`` and
    a smaller ``pos``.  ``(key, pos)`` must be unique.  Adds ``<name>_before``."""
    e = events.withColumns(values).withColumn("_chunk", F.floor(F.col(pos) / chunk_rows))
    in_chunk = (Window.partitionBy(key, "_chunk").orderBy(pos)
                .rowsBetween(Window.unboundedPreceding, -1))
    e = e.withColumns({f"_in_{n}": F.coalesce(F.sum(n).over(in_chunk), F.lit(0)) for n in values})
    totals = events.withColumns(values).withColumn("_chunk", F.floor(F.col(pos) / chunk_rows)).groupBy(
        key, "_chunk").agg(*[F.sum(n).alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_before = totals.select(key, "_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0))
                                                 .alias(f"_c_{n}") for n in values])
    joined = e.join(chunk_before, [key, "_chunk"], "left")
    out = joined.withColumns({f"{n}_before": F.col(f"_in_{n}") + F.col(f"_c_{n}") for n in values})
    return out.drop("_chunk", *[f"_in_{n}" for n in values], *[f"_c_{n}" for n in values], *values)
