"""Table profiles as DataFrames: shape, columns, types, present and missing counts,
duplicate rows.

Every per-column profile is a single aggregation over the table, however many
columns it has: one ``agg`` computes all counts (partial aggregation per task,
a one-row merge), and the one wide row is turned into one row per column with
an ``inline`` of literal structs, so no join and no second scan is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _per_column(df: DataFrame, counts: dict[str, Column], value_name: str,
                with_position: bool = False, with_type: bool = False) -> DataFrame:
    """Aggregate ``counts`` (column -> count expression) in one pass and return one
    row per column, in the given order."""
    names = list(counts)
    aliases = [f"_c{i}" for i in range(len(names))]
    wide = df.agg(*[counts[n].alias(a) for n, a in zip(names, aliases)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = []
    for i, (n, a) in enumerate(zip(names, aliases)):
        fields = []
        if with_position:
            fields.append(F.lit(i + 1).alias("position"))
        fields.append(F.lit(n).alias("column_name"))
        if with_type:
            fields.append(F.lit(types.get(n, "double")).alias("data_type"))
        fields.append(F.col(a).cast("bigint").alias(value_name))
        structs.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    """One row: row_count (bigint) and column_count (int)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def literal_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A small DataFrame of literal rows built inside the JVM (no Python workers)."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in row.items()]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def column_names(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position from 1 and the column name, in table order."""
    return literal_rows(spark, [{"position": i + 1, "column_name": name} for i, name in enumerate(df.columns)])


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name and Spark SQL simple type name, in table order."""
    return literal_rows(spark, [{"column_name": f.name, "data_type": f.dataType.simpleString()}
                                for f in df.schema.fields])


def column_info(df: DataFrame) -> DataFrame:
    """Per column: position, type and number of non-null values (one scan)."""
    return _per_column(df, {c: F.count(F.col(c)) for c in df.columns}, "non_null",
                       with_position=True, with_type=True)


def missing_counts(df: DataFrame, missing: Callable[[str], Column] | None = None) -> DataFrame:
    """Per column: rows whose value is missing (null by default; any predicate given)."""
    test = missing or (lambda c: F.col(c).isNull())
    return _per_column(df, {c: F.count_if(test(c)) for c in df.columns}, "missing")


def missing_total(df: DataFrame) -> DataFrame:
    """One row: missing_cells, the number of null cells over all columns and rows."""
    total = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("bigint"))
    return df.agg(total.cast("bigint").alias("missing_cells"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: duplicate_rows = rows - distinct rows, a null matching a null.

    Grouping on every column keeps NULLs as their own group (unlike
    ``count(DISTINCT ...)``, which skips rows with a NULL); the map-side partial
    aggregation collapses repeated rows before the shuffle, so a heavily
    repeated row costs one shuffled record per task.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
