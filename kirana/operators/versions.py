"""The difference of two versions of a table, counting repeated rows.

Rows are counted per version and content, so the comparison is one aggregation with partial
counts.  Columns of changed keys are compared value by value, never as lists of a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.staging import staged


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every different row with ``old_rows`` and ``new_rows``, how often each version has it (nulls are equal)."""
    tagged = old.withColumn("_new", F.lit(0)).unionByName(new.select(*old.columns).withColumn("_new", F.lit(1)))
    return tagged.groupBy(*old.columns).agg(F.sum(1 - F.col("_new")).alias("old_rows"), F.sum("_new").alias("new_rows"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version, from the old one and the rows of ``changes`` with their ``removed`` and ``added``."""
    counted = old.groupBy(*old.columns).agg(F.count(F.lit(1)).alias("_n")).unionByName(
        changes.select(*old.columns, (F.col("added") - F.col("removed")).alias("_n")))
    left = counted.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return left.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def version_changes(old: DataFrame, new: DataFrame, key: str, out_dir: str) -> DataFrame:
    """One row per ``key`` whose rows differ: ``removed`` and ``added`` rows, and ``changed_columns``, those whose
    set of values differs (null if one version lacks the key).

    The rows behind it are written to ``<out_dir>/changes`` with how often each was removed or added."""
    counted = staged(changed_rows(old, new), "version-rows")
    gone = F.greatest(F.col("old_rows") - F.col("new_rows"), F.lit(0))
    came = F.greatest(F.col("new_rows") - F.col("old_rows"), F.lit(0))
    path = f"{out_dir.rstrip('/')}/changes"
    counted.where("old_rows != new_rows").withColumns({"removed": gone, "added": came}).drop("old_rows", "new_rows").write.parquet(path)
    touched = old.sparkSession.read.parquet(path).groupBy(F.col(key).alias("_key")).agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))
    touched = staged(touched, "changed-keys")
    rows = counted.join(touched.select("_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    others = [c for c in old.columns if c != key]
    values = rows.select(key, "old_rows", "new_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in others])).alias("_v"))
    in_both = values.groupBy(key, "_v").agg((F.sum("old_rows") > 0).alias("o"), (F.sum("new_rows") > 0).alias("n"))
    per_key = in_both.groupBy(F.col(key).alias("_of")).agg(
        F.max("o").alias("_old"), F.max("n").alias("_new"), F.collect_set(F.when(F.col("o") != F.col("n"), F.col("_v.column"))).alias("_columns"))
    names = F.when(F.col("_old") & F.col("_new"), F.array_join(F.array_sort("_columns"), ","))
    return touched.join(per_key, F.col("_key").eqNullSafe(F.col("_of"))).select(
        F.col("_key").alias(key), "removed", "added", names.alias("changed_columns"))
