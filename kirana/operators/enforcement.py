"""Making exported tables consistent: rows that break a declared constraint are set aside.

A database refuses such rows when they are written.  Exports hold them, so whole tables are
judged at once, parents before children: a row is refused if it breaks a rule of its own or
refers to a row that was not kept, so refusals travel down the references.

Each table is written once, as ``<out>/<table>/kept=true`` (the new table) and ``kept=false`` (the
refused rows, with ``reasons``).  ``copies`` tells how often the row stood in the export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.constraints import any_null, any_too_long, fails, reasons
from kirana.operators.staging import staged
from kirana.sources.tables import TableSpec, value_rules


def _disputed(rows: DataFrame, group: Column, first: Column, label: str) -> DataFrame:
    """``_group`` and ``_first`` for every group whose rows differ in ``first``, with its lowest value.
    Grouping reduces each task's rows first, so a group of very many is cheap; the result
    holds disputed groups only."""
    found = rows.groupBy(group.alias("_group")).agg(F.min(first).alias("_first"), F.max(first).alias("_last"))
    return staged(found.where("_group IS NOT NULL AND _first != _last").drop("_last"), label)


def _loses(rows: DataFrame, disputed: DataFrame, group: Column, first: Column, flag: str) -> DataFrame:
    """Add ``flag``: another row of the same disputed group comes first."""
    joined = rows.withColumn("_own", group).join(disputed.withColumnRenamed("_group", "_own"), "_own", "left")
    return joined.withColumn(flag, F.coalesce(first != F.col("_first"), F.lit(False))).drop("_own", "_first")


def judge(table: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], unique: tuple[str, Column] | None = None) -> DataFrame:
    """Each different row once, with ``copies``, ``reasons`` (sorted, comma-separated; null: none) and ``kept``.

    Reasons: ``not_null``, ``length``, the column of a broken value rule, ``key`` (of different rows with
    one key, all but one), ``<column>_missing`` (no such row among ``parents``), and the name in
    ``unique``: of otherwise sound rows that share its value, all but that of the lowest key."""
    content = F.xxhash64(*table.columns)
    keys = _disputed(table, F.col(spec.key), content, f"{spec.name}-keys")
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = _loses(rows, keys, F.col(spec.key), content, "_key")
    checks = {"not_null": any_null(spec.required), "length": any_too_long(spec.lengths), "key": F.col("_key")}
    checks |= {column: fails(rule) for column, rule in value_rules(spec.name).items()}
    for column, parent, key in spec.references:
        # Kept rows have a key each, so the join repeats none, and Spark can split a hot one.
        rows = rows.join(parents[parent].select(F.col(key).alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
        checks[f"{column}_missing"] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
    if unique:
        name, value = unique
        sound = ~reduce(lambda a, b: a | b, checks.values())
        shared = _disputed(rows.where(sound), value, F.col(spec.key), f"{spec.name}-{name}")
        rows = _loses(rows, shared, value, F.col(spec.key), "_unique")
        checks[name] = sound & F.col("_unique")
    judged = rows.withColumn("reasons", reasons(checks))
    return judged.select(*table.columns, "copies", "reasons", F.col("reasons").isNull().alias("kept"))


def write_judged(judged: DataFrame, path: str) -> None:
    """Write kept and refused rows side by side, each in a folder of its own."""
    judged.write.partitionBy("kept").parquet(path)


def account(judged: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``rows_in``, ``repeats``, ``refused`` and ``kept``."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return judged.agg(total("copies").alias("rows_in"), total(F.col("copies") - 1).alias("repeats"),
                      F.count_if(~F.col("kept")).alias("refused"), F.count_if("kept").alias("kept")).select(
        F.lit(name).alias("table_name"), "rows_in", "repeats", "refused", "kept")
