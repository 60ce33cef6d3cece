"""Distinct counts over spans of days, from one stored summary per day.

A summary is a HyperLogLog sketch, which can be merged with others without the rows it was made
from.  Summaries lie in one folder per day, so adding a day reads and writes that day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: a standard error of about 1 % in at most 16 kB.
PRECISION = 13


def add_days(rows: DataFrame, day: str, value: str, store: str) -> None:
    """Summarise the days in ``rows`` and put them into ``store``, in place of summaries of the same days."""
    daily = rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, PRECISION).alias("sketch"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def distinct_in_spans(spark: SparkSession, store: str, spans: dict[str, int]) -> DataFrame:
    """``day`` and, for each of ``spans``, about how many different values the days up to it have, as many
    days as it names.  One row is read per day, so the days of any calendar fit in one task."""
    daily = spark.read.schema("sketch binary, day date").parquet(store).withColumn("_no", F.datediff("day", F.lit("1970-01-01").cast("date")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg("sketch").over(Window.orderBy("_no").rangeBetween(1 - days, 0))).alias(name)
              for name, days in spans.items()]
    return daily.select("day", *counts)
