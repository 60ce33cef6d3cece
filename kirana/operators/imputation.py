"""Filling missing values: exact and approximate medians, constants.

The exact median is a selection of the middle rank(s) of the present values.
Spark's ``median`` aggregate keeps a value -> count map and merges it in one
task, so its memory grows with the number of *distinct* values.  We use it only
after measuring that number (``approx_count_distinct`` in the same pass as the
count); beyond the bound the selection runs on a value histogram that is
range-partitioned into bands: one small per-band summary finds the band that
holds the middle rank, and only that band is ranked.  No task ever holds more
than one band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of distinct values per band in the banded selection.
BAND_DISTINCT_VALUES = 200_000


def _present_values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_median(df: DataFrame, column: str, band_values: int = BAND_DISTINCT_VALUES) -> float | None:
    """Exact median of the present (non-null, non-NaN) values of ``column``.

    The middle value of the sorted values, or the mean of the two middle values
    when their count is even; ``None`` when no value is present.  Rows are counted
    per value, and only the band of values that holds the middle is ranked.
    """
    values = _present_values(df, column)
    stats = values.agg(F.count(F.lit(1)).alias("n"),
                       F.approx_count_distinct("v", 0.05).alias("d")).first()
    if stats["n"] == 0:
        return None
    return _banded_median(values, stats["n"], stats["d"] // band_values + 1)


def _banded_median(values: DataFrame, n: int, bands: int) -> float:
    histogram = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    banded = histogram.repartitionByRange(bands, "v").withColumn("band", F.spark_partition_id())
    summary = (banded.groupBy("band")
               .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("c").alias("c"))
               .orderBy("lo").collect())           # one row per band
    low_rank, high_rank = (n - 1) // 2, n // 2     # 0-based middle ranks
    picked = [_value_at_rank(histogram, summary, r) for r in (low_rank, high_rank)]
    return (picked[0] + picked[1]) / 2.0


def _value_at_rank(histogram: DataFrame, summary: list, rank: int) -> float:
    before = 0
    for band in summary:
        if rank < before + band["c"]:
            offset = rank - before
            in_band = histogram.where(F.col("v").between(band["lo"], band["hi"]))
            running = in_band.withColumn("upto", F.sum("c").over(Window.orderBy("v")))
            return running.where(F.col("upto") > offset).agg(F.min("v")).first()[0]
        before += band["c"]
    raise ValueError("rank beyond the number of values")


def approx_median(df: DataFrame, column: str, relative_error: float = 0.001) -> DataFrame:
    """One row: approx_median, a present value whose rank is within
    ``relative_error * n`` of the middle (Greenwald-Khanna sketch, mergeable per
    task, fixed memory); null when no value is present."""
    accuracy = int(round(1.0 / relative_error))
    return _present_values(df, column).agg(
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))


def fill_with_value(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls of ``column`` with ``value`` (keeps the column's type and place)."""
    if value is None:
        return df
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def fill_median(df: DataFrame, column: str, approximate: bool = False,
                relative_error: float = 0.001) -> DataFrame:
    """Fill nulls of a numeric column with its median: exact by default, the
    sketch-based approximation only when asked for."""
    if approximate:
        value = approx_median(df, column, relative_error).first()[0]
    else:
        value = exact_median(df, column)
    return fill_with_value(df, column, value)


def fill_text(df: DataFrame, columns: list[str], value: str = "Not Available") -> DataFrame:
    """Replace nulls in ``columns`` with ``value``.  Non-string columns are cast to
    text first, so no column is silently skipped (unlike ``na.fill``)."""
    replaced = {c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in columns}
    return df.withColumns(replaced)
