"""Exactly-once progress for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
epoch id and the same input rows.  A sink is exactly-once if what it writes
for epoch ``E`` depends only on that input and on what earlier epochs wrote,
and if it replaces, rather than adds to, its own earlier attempt.
``EpochTables`` provides that: every output of epoch ``E`` goes to
``<root>/<name>/epoch=E`` in overwrite mode, and reads of earlier progress
take only epochs below ``E``.  The folders form ordinary partitioned Parquet
tables, so the final outputs are plain reads of ``<root>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Epoch id used for the flush that runs once the input is fully read.
END_OF_INPUT = 2 ** 62


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, built inside the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class EpochTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={epoch}")

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def read(self, name: str, schema: T.StructType, before: int | None = None,
             only: int | None = None, keep_epoch: bool = False) -> DataFrame:
        """Rows written under ``name`` by epochs below ``before`` (or by epoch
        ``only``); empty if nothing was written."""
        full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
        if not self._exists(name):
            df = empty_frame(self.spark, full)
        else:
            df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        if before is not None:
            df = df.where(F.col("epoch") < before)
        if only is not None:
            df = df.where(F.col("epoch") == only)
        return df if keep_epoch else df.drop("epoch")


_PROGRESS = T.StructType([T.StructField("source", T.StringType()), T.StructField("max_seen", T.TimestampType())])


def split_ready(tables: EpochTables, micro: DataFrame, epoch: int, horizon_seconds: int,
                sources: tuple[str, ...] = ("rows",), source_col: str | None = None,
                time_col: str = "received_at", key: str = "batch_id"):
    """Rows carried from the previous epoch plus this micro-batch, split into the
    groups that are complete and the rest.

    A group is complete once every source has passed its first row by
    ``horizon_seconds`` (the newest time seen on the slowest source counts, so a
    source that runs ahead cannot close a group whose rows on another source
    are still to come), or once the input has ended.  Returns
    ``(ready, waiting, seen_per_source)``; only the last epoch's carry is read, so
    the work per epoch is bounded by the rows still waiting."""
    history = tables.read("progress", _PROGRESS, before=epoch, keep_epoch=True)
    last_epoch = history.agg(F.max("epoch")).first()[0]
    seen = {}
    if last_epoch is not None:
        seen = {r["source"]: r["max_seen"] for r in history.where(F.col("epoch") == last_epoch).collect()}
        carried = tables.read("carry", micro.schema, only=last_epoch)
    else:
        carried = micro.limit(0)
    source = F.col(source_col) if source_col else F.lit(sources[0])
    for r in micro.groupBy(source.alias("source")).agg(F.max(time_col).alias("t")).collect():
        if r["t"] is not None and (seen.get(r["source"]) is None or r["t"] > seen[r["source"]]):
            seen[r["source"]] = r["t"]
    rows = carried.unionByName(micro)
    firsts = rows.groupBy(key).agg(F.min(time_col).alias("_first"))
    if epoch == END_OF_INPUT:
        ready_keys = firsts
    elif any(seen.get(s) is None for s in sources):
        ready_keys = firsts.limit(0)
    else:
        passed = min(seen[s] for s in sources)
        limit = F.lit(passed).cast("timestamp") - F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")
        ready_keys = firsts.where(F.col("_first") <= limit)
    ready = rows.join(ready_keys.select(key), key, "left_semi")
    waiting = rows.join(ready_keys.select(key), key, "left_anti")
    return ready, waiting, seen


def record_progress(tables: EpochTables, epoch: int, waiting: DataFrame, seen: dict) -> None:
    """Write the carry and then the progress rows of ``epoch`` (the progress rows
    last, so a crash between the two is simply replayed)."""
    tables.write(waiting, "carry", epoch)
    rows = [F.struct(F.lit(source).alias("source"), F.lit(t).cast("timestamp").alias("max_seen"))
            for source, t in sorted(seen.items())]
    progress = (tables.spark.range(1).select(F.inline(F.array(*rows))) if rows
                else empty_frame(tables.spark, _PROGRESS))
    tables.write(progress, "progress", epoch)


def stream_path(folder: str, name: str) -> str:
    """The path of a table, or of all files that ``name`` matches, for a file stream.

    A stream takes a path without wildcards as a folder to watch and fails on a single
    file; a pattern matches the table whether it is one file or a folder of part files."""
    pattern = name if any(c in name for c in "*?[{") else f"{name[:-1]}[{name[-1]}]"
    return f"{folder.rstrip('/')}/{pattern}"
