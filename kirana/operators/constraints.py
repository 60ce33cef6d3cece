"""Declared constraints checked in bulk.

A row-at-a-time database checks keys, NOT NULL, CHECK rules, foreign keys and
text lengths as each row is written.  Parquet enforces none of them, so these
operators check a whole table or incoming batch at once and return the
violations as DataFrames.  Every check is an aggregation or a join on the key:

* repeated keys are found by grouping on the key (map-side partial counts, so a
  key held by a third of the rows is one record per task before the shuffle);
* parent lookups join to the parent's distinct keys, which Spark broadcasts
  when they measure small and sort-merge joins otherwise;
* a NULL in a CHECK rule passes, as in SQL: only a rule that is false fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.staging import staged
from kirana.sources.tables import TableSpec


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def fails(rule: Column) -> Column:
    """True only when ``rule`` is false; an unknown (NULL) result passes."""
    return ~F.coalesce(rule, F.lit(True))


def any_null(columns) -> Column:
    return _any([F.col(c).isNull() for c in columns])


def too_long(column: str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (code points)."""
    return F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))


def any_too_long(lengths) -> Column:
    return _any([too_long(c, n) for c, n in lengths])


def lower_email(column: str = "email") -> Column:
    """Emails compare ignoring case (Unicode lower-casing); white space is kept."""
    return F.lower(F.col(column))


# ---------------------------------------------------------------- per-row flags

def flag_in_parent(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: the child's non-null key occurs among the parent's keys.

    The child's distinct keys are joined to the parent first.  When the child is
    an incoming batch, its keys are small and Spark broadcasts them, so the
    parent table is only scanned, never shuffled; the (small) set of keys found
    is then joined back to the child rows.  Large children fall back to
    sort-merge joins on their own.
    """
    wanted = child.select(child_key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    # Written out, so that a key on most of the child's rows can be split over tasks.
    found = staged(parent.select(parent_key.alias("_k")).join(wanted, "_k", "inner").distinct()
                   .withColumn(flag, F.lit(True)), "found-keys")
    joined = child.withColumn("_k", child_key).join(found, "_k", "left")
    return joined.drop("_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_repeated(df: DataFrame, keys: list[Column], flag: str) -> DataFrame:
    """Add boolean ``flag``: another row has the same (non-null) key values.

    An over-represented key is counted map-side; the repeated keys are written out
    before they are joined back, so that Spark can split such a key over tasks.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.withColumns({n: k for n, k in zip(names, keys)})
    repeated = staged(keyed.where(_all_not_null(names)).groupBy(*names).agg((F.count(F.lit(1)) > 1).alias(flag)).where(flag), "repeated-keys")
    joined = keyed.join(repeated, names, "left")
    return joined.drop(*names).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _all_not_null(names) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names], F.lit(True))


def reasons(checks: dict[str, Column]) -> Column:
    """Failed rule names, sorted and comma-separated; null when none failed."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    failed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return F.when(F.size(failed) > 0, F.array_join(failed, ","))


# ---------------------------------------------------------------- table-level reports

def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, row_count) for each key value on more than one row,
    and one row for the null key if any row lacks its key."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "row_count")


def count_rows_with_bad_key(df: DataFrame, key: str) -> DataFrame:
    """One row: violations = rows whose key is null or shared with another row."""
    counts = df.groupBy(F.col(key).alias("_kv")).agg(F.count(F.lit(1)).alias("_kn"))
    bad = F.when(F.col("_kv").isNull() | (F.col("_kn") > 1), F.col("_kn")).otherwise(0)
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column, 0 included; one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("bigint").alias("null_rows")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*structs)))


def rule_counts(df: DataFrame, table: str, rules: dict[str, Column], label: str = "rule",
                value: str = "violations") -> DataFrame:
    """(table_name, <label>, <value>) = rows failing each rule, 0 included; one scan."""
    wide = df.agg(*[F.count_if(fails(cond)).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias(label),
                        F.col(f"_r{i}").cast("bigint").alias(value)) for i, name in enumerate(rules)]
    return wide.select(F.inline(F.array(*structs)))


def length_counts(df: DataFrame, table: str, lengths) -> DataFrame:
    """(table_name, column_name, too_long) per declared text column, 0 included."""
    wide = df.agg(*[F.count_if(too_long(c, n)).alias(f"_l{i}") for i, (c, n) in enumerate(lengths)])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"_l{i}").cast("bigint").alias("too_long")) for i, (c, _) in enumerate(lengths)]
    return wide.select(F.inline(F.array(*structs)))


def orphans(child: DataFrame, child_key: str, fk: str, parent: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """(relation, child_key, missing_value): child rows whose non-null reference has
    no parent row; repeated child rows are listed each time."""
    parents = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    missing = child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col(child_key).cast("bigint").alias("child_key"),
                          F.col(fk).cast("bigint").alias("missing_value"))


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each declared column the input omits, filled with its declared default.

    Only omitted columns are filled: a column that is present keeps its values,
    and an explicit null stays null, as with an INSERT naming the column.
    """
    present = set(df.columns)
    added = {c: F.lit(v).cast(t) for c, v, t in spec.defaults if c not in present}
    return df.withColumns(added) if added else df
