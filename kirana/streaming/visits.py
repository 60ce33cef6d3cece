"""Visits: runs of one user's events without a long pause, closed as the stream passes them.

Each epoch adds its events to the visits that are still open.  A visit is given out once the
newest event seen is ``GAP_SECONDS`` past its end, and ``delay_seconds`` more if events may come out of
order by so much.  Events older than what has been closed that way are set aside, as the visit they
belong to may be gone.  Open visits are all that an epoch takes over from the one before, and its output goes
to folders of its own (see ``epochs``), so a restart neither loses, doubles nor cuts a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.session import scratch_dir
from kirana.streaming.epochs import END_OF_INPUT, EpochTables, empty_frame, stream_path

GAP_SECONDS = 30 * 60
VISITS = T.StructType([T.StructField(n, t) for n, t in (
    ("user_id", T.LongType()), ("first_ts", T.TimestampNTZType()), ("last_ts", T.TimestampNTZType()),
    ("events", T.LongType()), ("purchases", T.LongType()))])
KEPT = T.StructType([*VISITS.fields, T.StructField("open", T.BooleanType())])
EVENTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("event_type", T.StringType())])
SEEN = T.StructType([T.StructField("seen", T.TimestampNTZType())])


def joined_visits(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole visits from parts of them (single events or visits so far).

    Parts that begin in the same slot of ``gap_seconds`` always belong together, so they are added up
    first; what is left of a busy user is at most one row per slot, however many events there are."""
    sums = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")]
    slots = parts.groupBy("user_id", F.window("first_ts", f"{gap_seconds} seconds").alias("slot")).agg(*sums)
    in_order = Window.partitionBy("user_id").orderBy("first_ts")
    reached = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_ts") - reached >= F.expr(f"INTERVAL {gap_seconds} SECONDS"), F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(*sums).select(*VISITS.names)


class VisitStream:
    def __init__(self, spark: SparkSession, out_dir: str, gap_seconds: int = GAP_SECONDS, delay_seconds: int = 0):
        self.spark, self.out, self.gap, self.delay = spark, out_dir.rstrip("/"), gap_seconds, delay_seconds
        self.tables = EpochTables(spark, f"{self.out}/state")

    def _closed_before(self, seen, more_seconds: int = 0):
        return F.lit(seen and str(seen)).cast("timestamp_ntz") - F.expr(f"INTERVAL {self.delay + more_seconds} SECONDS")

    def take_in(self, micro: DataFrame, epoch: int) -> None:
        """``foreachBatch`` body: extend the open visits and mark those that can no longer grow."""
        last = self.tables.read("progress", SEEN, before=epoch, keep_epoch=True).orderBy(F.desc("epoch")).first()
        seen = last and last["seen"]
        micro = micro.where("user_id IS NOT NULL AND ts IS NOT NULL").persist()
        try:
            late = F.coalesce(F.col("ts") < self._closed_before(seen), F.lit(False))
            self.tables.write(micro.where(late), "late", epoch)
            parts = micro.where(~late).select("user_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), F.lit(1).cast("bigint").alias("events"),
                                              F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("bigint").alias("purchases"))
            if last:
                parts = parts.unionByName(self.tables.read("visits", KEPT, only=last["epoch"]).where("open").drop("open"))
            newest = micro.agg(F.max("ts")).first()[0]
            seen = max((t for t in (seen, newest) if t), default=None)
            still_open = F.lit(False) if epoch == END_OF_INPUT else F.col("last_ts") > self._closed_before(seen, self.gap)
            self.tables.write(joined_visits(parts, self.gap).withColumn("open", still_open), "visits", epoch)
            # Last, so that an epoch that failed before this is simply repeated.
            self.tables.write(self.spark.range(1).select(F.lit(seen and str(seen)).cast("timestamp_ntz").alias("seen")), "progress", epoch)
        finally:
            micro.unpersist()

    def start(self, folder: str, name: str = "events.parquet", max_files: int | None = None, processing_time: str | None = None):
        """Start the stream over the events in ``folder``.  Without a ``processing_time`` it ends when all files have been read."""
        reader = self.spark.readStream.schema(self.spark.read.parquet(f"{folder.rstrip('/')}/{name}").schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        rows = reader.parquet(stream_path(folder, name)).select(*[F.col(f.name).cast(f.dataType) for f in EVENTS.fields])
        writer = rows.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.out}/checkpoint")
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def finish(self) -> None:
        """Give out the visits still open; call once the input has ended."""
        self.take_in(empty_frame(self.spark, EVENTS), END_OF_INPUT)

    def visits(self) -> DataFrame:
        """All visits given out so far."""
        return self.tables.read("visits", KEPT).where("NOT open").drop("open")

    def late(self) -> DataFrame:
        """Events that came after their time was closed."""
        return self.tables.read("late", EVENTS)


def stream_user_visits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every visit in ``events``: when it began and ended, its events and its purchases."""
    stream = VisitStream(spark, out_dir or scratch_dir(spark, "visits"))
    stream.start(folder).awaitTermination()
    stream.finish()
    return stream.visits()


# The same visits as DuckDB SQL.
USER_VISITS_SQL = """
WITH e AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS begins
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""
