"""Rows of order batches that arrive after their batch was decided.

A batch is decided ``horizon`` (five days) after its first row, whichever of the four tables holds that.
When each table's stream has passed that time, no earlier row can come any more, and the
batch's time of decision enters a lasting record.  A row is late if it was received after that
time; rows of a batch in the record are judged as they arrive.  Batches that are not decided
yet wait, with their rows, for the next epoch.  Each epoch writes its late rows and its part of the record in
folders of its own (see ``epochs``), so a restart neither loses nor doubles any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.session import scratch_dir
from kirana.streaming.epochs import END_OF_INPUT, EpochTables, empty_frame, record_progress, split_ready, stream_path
from kirana.streaming.orders import ORDER_HORIZON_SECONDS

# Table, and the kind of its rows.
SOURCES = {"order_intake": "order", "line_intake": "line", "order_followups": "order", "line_followups": "line"}
ROWS = T.StructType([T.StructField(n, t) for n, t in (
    ("source", T.StringType()), ("batch_id", T.LongType()), ("order_id", T.LongType()), ("item_id", T.LongType()),
    ("received_at", T.TimestampType()))])
DECIDED = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("decided_at", T.TimestampType())])
LATE = T.StructType([*ROWS.fields, DECIDED["decided_at"]])


class LateRowStream:
    def __init__(self, spark: SparkSession, out_dir: str, horizon_seconds: int = ORDER_HORIZON_SECONDS):
        self.spark, self.out, self.horizon = spark, out_dir.rstrip("/"), horizon_seconds
        self.tables = EpochTables(spark, f"{self.out}/state")

    def judge(self, micro: DataFrame, epoch: int) -> None:
        """``foreachBatch`` body: decide the batches that are due and write the rows that came too late."""
        micro = micro.persist()
        try:
            due, waiting, seen = split_ready(self.tables, micro, epoch, self.horizon, sources=tuple(SOURCES), source_col="source")
            record = self.tables.read("decided", DECIDED, before=epoch)
            decided_at = F.min("received_at") + F.expr(f"INTERVAL {int(self.horizon)} SECONDS")
            new = due.join(record, "batch_id", "left_anti").groupBy("batch_id").agg(decided_at.alias("decided_at"))
            self.tables.write(new, "decided", epoch)
            record = self.tables.read("decided", DECIDED, before=epoch + 1)
            judged = due.unionByName(waiting).join(record, "batch_id").where("received_at > decided_at")
            self.tables.write(judged.select(*LATE.names), "late", epoch)
            record_progress(self.tables, epoch, waiting.join(record, "batch_id", "left_anti").select(*ROWS.names), seen)
        finally:
            micro.unpersist()

    def start(self, folder: str, globs: dict[str, str] | None = None, max_files: int | None = None, processing_time: str | None = None):
        """Start the stream over the four tables in ``folder``, or the files that ``globs`` names for them.
        Without a ``processing_time`` it ends when all files have been read."""
        streams = []
        for source in SOURCES:
            glob = (globs or {}).get(source, f"{source}.parquet")
            reader = self.spark.readStream.schema(self.spark.read.parquet(f"{folder.rstrip('/')}/{glob}").schema)
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            rows = reader.parquet(stream_path(folder, glob))
            item = F.col("item_id") if "item_id" in rows.columns else F.lit(None)
            streams.append(rows.select(F.lit(source).alias("source"), "batch_id", "order_id", item.cast("bigint").alias("item_id"), "received_at"))
        writer = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(self.judge).option("checkpointLocation", f"{self.out}/checkpoint")
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def finish(self) -> None:
        """Judge the rows still waiting; call once the input has ended."""
        self.judge(empty_frame(self.spark, ROWS), END_OF_INPUT)

    def late(self) -> DataFrame:
        """All late rows so far."""
        kind = F.when(F.startswith(F.col("source"), F.lit("order")), "order").otherwise("line")
        return self.tables.read("late", LATE).select(kind.alias("kind"), *LATE.names[1:])


def late_batch_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The rows of order batches in ``folder`` that came after their batch was decided, for somebody to follow up."""
    stream = LateRowStream(spark, out_dir or scratch_dir(spark, "late-rows"))
    stream.start(folder).awaitTermination()
    stream.finish()
    return stream.late()


# The same rows as DuckDB SQL.
LATE_BATCH_ROWS_SQL = """
WITH r AS (SELECT 'order' AS kind, batch_id, order_id, NULL::BIGINT AS item_id, received_at FROM order_intake
           UNION ALL SELECT 'order', batch_id, order_id, NULL, received_at FROM order_followups
           UNION ALL SELECT 'line', batch_id, order_id, item_id, received_at FROM line_intake
           UNION ALL SELECT 'line', batch_id, order_id, item_id, received_at FROM line_followups),
d AS (SELECT *, min(received_at) OVER (PARTITION BY batch_id) + INTERVAL 120 HOUR AS decided_at FROM r)
SELECT kind, batch_id, order_id, item_id, received_at::TIMESTAMP AS received_at, decided_at::TIMESTAMP AS decided_at
FROM d WHERE received_at > decided_at
"""
