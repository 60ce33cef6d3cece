"""Signup intake as a stream.

New signups arrive as files; each micro-batch adds its rows to the rows still
waiting, and every batch whose first row is ``horizon`` older than the newest
row seen is complete and judged with the same rules as the batch job
(``operators.intake.validate_signups``): against the registered buyers and the
other rows of its own batch only, so judging a batch never depends on when it
arrives.  Verdicts, accepted buyers and the quarantine are written per epoch
(see ``epochs``), so a restart from the checkpoint neither repeats nor skips a
row.  When the input has ended, ``finish`` judges the batches still waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.intake import validate_signups
from kirana.session import scratch_dir
from kirana.sources.tables import BUYERS, read_table
from kirana.streaming.epochs import END_OF_INPUT, EpochTables, empty_frame, record_progress, split_ready, stream_path

SIGNUP_HORIZON_SECONDS = 10 * 60
RESULT_COLUMNS = ["batch_id", "customer_id", "email", "accepted", "reasons"]


class SignupStream:
    def __init__(self, spark: SparkSession, buyers: DataFrame, out_dir: str,
                 horizon_seconds: int = SIGNUP_HORIZON_SECONDS):
        self.spark = spark
        self.buyers = buyers
        self.out = out_dir.rstrip("/")
        self.tables = EpochTables(spark, f"{self.out}/state")
        self.horizon = horizon_seconds
        self.schema = None

    def judge(self, micro: DataFrame, epoch: int) -> None:
        """``foreachBatch`` body: judge the batches that are complete."""
        micro = micro.persist()
        try:
            ready, waiting, seen = split_ready(self.tables, micro, epoch, self.horizon)
            verdicts = validate_signups(ready, self.buyers)
            self.tables.write(verdicts, "verdicts", epoch)
            record_progress(self.tables, epoch, waiting, seen)
        finally:
            micro.unpersist()

    def start(self, source_dir: str, file_glob: str = "buyer_signups.parquet", max_files: int | None = None,
              available_now: bool = True, processing_time: str | None = None):
        schema = self.spark.read.parquet(f"{source_dir.rstrip('/')}/{file_glob}").schema
        self.schema = schema
        reader = self.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (reader.parquet(stream_path(source_dir, file_glob)).writeStream
                  .foreachBatch(lambda df, epoch: self.judge(df, epoch))
                  .option("checkpointLocation", f"{self.out}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
        return writer.start()

    def finish(self) -> None:
        """Judge every batch still waiting; call once the input has ended."""
        self.judge(empty_frame(self.spark, self.schema), END_OF_INPUT)

    def verdicts(self) -> DataFrame:
        schema = self.spark.read.parquet(self.tables.path("verdicts")).drop("epoch").schema
        return self.tables.read("verdicts", schema)

    def new_buyers(self) -> DataFrame:
        """Registered buyers plus every accepted signup (null is_premium as false)."""
        accepted = self.verdicts().where("accepted").withColumn(
            "is_premium", F.coalesce(F.col("is_premium"), F.lit(False)))
        return self.buyers.select(*BUYERS.column_names).unionByName(accepted.select(*BUYERS.column_names))

    def quarantine(self) -> DataFrame:
        return self.verdicts().where(~F.col("accepted"))


def run_signup_stream(spark: SparkSession, source_dir: str, buyers: DataFrame, out_dir: str,
                      file_glob: str = "buyer_signups.parquet", max_files: int | None = None) -> SignupStream:
    """Process all available signup files, then judge what is still waiting, and
    write the new buyers table and the quarantine under ``out_dir``."""
    stream = SignupStream(spark, buyers, out_dir)
    query = stream.start(source_dir, file_glob, max_files)
    query.awaitTermination()
    stream.finish()
    stream.new_buyers().write.mode("overwrite").parquet(f"{stream.out}/buyers")
    stream.quarantine().write.mode("overwrite").parquet(f"{stream.out}/quarantine")
    return stream


def stream_signup_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The streamed signup intake over ``folder``: one verdict per signup row."""
    stream = run_signup_stream(spark, folder, read_table(spark, folder, "buyers"),
                               out_dir or scratch_dir(spark, "signup-stream"))
    return stream.verdicts().select(*RESULT_COLUMNS)
