"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kirana.session import scratch_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder and read it back.

    Cuts the lineage, survives lost executors, and gives Spark the table's size, so that
    it can broadcast a small one and split a key that most rows of the other side share."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_in_tasks(df: DataFrame, label: str, tasks: int) -> DataFrame:
    """``staged``, with at least ``tasks`` tasks after each shuffle, for results whose rows are many
    but so small that Spark would put too many of them into one task."""
    conf = df.sparkSession.conf
    count, merging = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {name: conf.get(name) for name in (count, merging)}
    if tasks <= int(before[count]):
        return staged(df, label)
    try:
        conf.set(count, str(tasks))
        conf.set(merging, "false")
        return staged(df, label)
    finally:
        for name, value in before.items():
            conf.set(name, value)
