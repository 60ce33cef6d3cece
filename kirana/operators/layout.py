"""Physical layout of the shop tables: typed tables in a database, and copies
clustered so that common filters skip data.

A row store would index city, state, category, order date and status.  On
Parquet the same effect comes from the layout:

* a low-cardinality column (status, state, category) becomes a directory
  partition, so a filter on it prunes whole folders (``PartitionFilters``);
* a range column (order date, city) is range-partitioned and sorted within
  each file, so every row group covers a narrow range and its min/max
  statistics let the reader skip it (``PushedFilters``).

Range partitioning on (partition column, sort column) also splits a partition
value that holds a large share of the rows into many files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.sources.tables import TableSpec, conform


def write_clustered(df: DataFrame, path: str, partition_by: str, sort_by: str | None = None,
                    files: int | None = None) -> None:
    """Write ``df`` under ``path`` split by ``partition_by`` and, within each split,
    ordered by ``sort_by``."""
    n = files or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [partition_by] + ([sort_by] if sort_by else [])
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").partitionBy(partition_by).parquet(path))


def read_clustered(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a clustered copy back with the columns in their original order (the
    partition column is stored in the folder names and read last)."""
    return spark.read.parquet(path).select(*columns)


def land_table(df: DataFrame, spec: TableSpec, database: str) -> str:
    """Write ``df`` as table ``database.<spec.name>`` with the declared types,
    replacing an existing table of that name.  Returns the qualified name."""
    name = f"{database}.{spec.name}"
    conform(df, spec).write.mode("overwrite").format("parquet").saveAsTable(name)
    return name
