"""Exact medians of several columns for every group at once.

Rows are first counted per group, column and value, which makes a common value one row whatever
its number.  The values are then sorted together, and running counts, taken in chunks, tell which
of them stand in the middle of their group.  A group with most of the rows is thus
spread over many tasks like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.sequencing import exclusive_running_sums
from kirana.operators.staging import staged


def group_medians(df: DataFrame, group: str, columns: list[str], chunk_rows: int = 100_000) -> DataFrame:
    """One row per group and one more, ``whole``, for all rows: the median of the present values of each of
    ``columns`` (the mean of the middle two; null if there are none).  Rows without a group
    count only for the whole table."""
    of_group = F.struct(F.lit(False).alias("whole"), F.col(group).alias("name"))
    of_all = F.struct(F.lit(True).alias("whole"), F.lit(None).cast(df.schema[group].dataType).alias("name"))
    present = df.select(group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_v")).where(
        F.col("_v.value").isNotNull() & ~F.isnan("_v.value"))
    counts = present.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("n"))
    each = counts.select(F.explode(F.when(F.col(group).isNull(), F.array(of_all)).otherwise(F.array(of_group, of_all))).alias("_g"), "_v", "n")
    each = each.groupBy(F.struct("_g", F.col("_v.column").alias("column")).alias("_group"), F.col("_v.value").alias("value")).agg(F.sum("n").alias("n"))
    ordered = staged(each.orderBy("_group", "value").withColumn("_at", F.monotonically_increasing_id()), "group-values")
    running = exclusive_running_sums(ordered, "_group", "_at", {"upto": F.col("n")}, chunk_rows)
    totals = ordered.groupBy("_group").agg(F.sum("n").alias("_all"))
    holds = lambda rank: (F.col("upto_before") <= rank) & (rank < F.col("upto_before") + F.col("n"))
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = running.join(totals, "_group").groupBy("_group").agg(
        ((F.max(F.when(holds(low), F.col("value"))) + F.max(F.when(holds(high), F.col("value")))) / 2).alias("median"))
    return middle.groupBy(F.col("_group._g.whole").alias("whole"), F.col("_group._g.name").alias(group)).agg(
        *[F.max(F.when(F.col("_group.column") == c, F.col("median"))).alias(c) for c in columns])


def fill_group_medians(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``df`` with every missing number of ``columns`` filled with its group's median, or that of the whole table
    where the row has no group or the group no value."""
    medians = staged(group_medians(df, group, columns), "group-medians")
    overall = medians.where("whole").first()
    own = medians.where("NOT whole").select(F.col(group).alias("_name"), *[F.col(c).alias(f"_median_{i}") for i, c in enumerate(columns)])
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{i}"), F.lit(overall[c] if overall else None).cast("double"))
              for i, c in enumerate(columns)}
    return df.join(own, F.col(group) == F.col("_name"), "left").withColumns(filled).select(df.columns)
