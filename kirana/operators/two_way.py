"""A layout in which a filter on either of two columns alone skips most of the table.

Each column's values are cut into ``bins`` ranges of about equal numbers of rows, and a part of the
table holds one range of each.  A search for a value of one column reads one row or one
column of this grid of parts; Parquet's statistics let Spark skip all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 16
PART_ROWS = 2_000_000


def _bin(df: DataFrame, column: str, bins: int) -> Column:
    """The number of the range that a value falls in; nulls are in the first."""
    number = F.unix_date(column) if df.schema[column].dataType.typeName() == "date" else F.col(column)
    cuts = df.select(number.cast("double").alias("v")).approxQuantile("v", [k / bins for k in range(1, bins)], 0.002)
    return sum((F.coalesce(number > c, F.lit(False)).cast("int") for c in sorted(set(cuts))), F.lit(0))


def write_two_way(df: DataFrame, path: str, first: str, second: str, bins: int = BINS, part_rows: int = PART_ROWS) -> None:
    """Write ``df`` in parts, one file each, or several where a part has over ``part_rows`` rows."""
    placed = df.withColumn("part", F.concat_ws("-", _bin(df, first, bins), _bin(df, second, bins)))
    pieces = max(1, df.count() // part_rows)
    # A part that holds a large share of the rows is written by several tasks.
    spread = placed.repartition("part", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    spread.sortWithinPartitions("part", first, second).write.option("maxRecordsPerFile", part_rows).partitionBy("part").parquet(path)


def part_bounds(spark: SparkSession, path: str, first: str, second: str) -> DataFrame:
    """``part``, ``rows`` and the lowest and highest value of both columns in it."""
    bounds = [f(c).alias(f"{n}_{c}") for c in (first, second) for n, f in (("first", F.min), ("last", F.max))]
    return spark.read.parquet(path).groupBy("part").agg(F.count(F.lit(1)).alias("rows"), *bounds)
