"""Order batches applied as a stream.

Order rows and line rows arrive as two file streams, unioned into one stream
of tagged rows.  Rows wait until their batch is complete: its first row is
``horizon`` (five days) older than the newest row seen, since rows arrive at
most that late.  Complete batches are all earlier than any batch still
waiting, so deciding them now, in arrival order, with the batch engine
(``operators.batches``) against the tables left by earlier epochs gives the
same outcome as deciding everything at once.  Each epoch writes its
decisions, applied orders and lines, and violations under its own folder
(see ``epochs``), so a restart from the checkpoint neither applies a batch
twice nor skips one.  When the input has ended, ``finish`` decides the
batches still waiting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.batches import ShopState, apply_order_batches
from kirana.operators.changes import subtract_by_key
from kirana.session import scratch_dir
from kirana.sources.tables import PURCHASE_LINES, PURCHASES, read_table
from kirana.streaming.epochs import END_OF_INPUT, EpochTables, empty_frame, record_progress, split_ready, stream_path

ORDER_HORIZON_SECONDS = 5 * 24 * 3600
DECISION_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("applied", T.BooleanType()),
                                T.StructField("orders_added", T.LongType()), T.StructField("lines_added", T.LongType()),
                                T.StructField("units_taken", T.LongType())])
VIOLATION_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rule", T.StringType()),
                                 T.StructField("rows", T.LongType())])


def _tagged(df: DataFrame, kind: str, order_cols: T.StructType, line_cols: T.StructType) -> DataFrame:
    """One stream row per input row: the batch, its time and the row as a struct."""
    own = F.struct(*[F.col(f.name) for f in (order_cols if kind == "order" else line_cols).fields])
    order = own if kind == "order" else F.lit(None).cast(order_cols)
    line = own if kind == "line" else F.lit(None).cast(line_cols)
    return df.select(F.lit(kind).alias("kind"), "batch_id", "received_at", order.alias("order"), line.alias("line"))


class OrderBatchStream:
    def __init__(self, spark: SparkSession, base: ShopState, out_dir: str,
                 horizon_seconds: int = ORDER_HORIZON_SECONDS, chunk_rows: int = 100_000):
        self.spark = spark
        self.base = base
        self.out = out_dir.rstrip("/")
        self.tables = EpochTables(spark, f"{self.out}/state")
        self.horizon = horizon_seconds
        self.chunk_rows = chunk_rows
        self.order_struct = T.StructType([f for f in base.purchases.schema.fields])
        self.line_struct = T.StructType([f for f in base.purchase_lines.schema.fields])
        self.stream_schema = None

    def _state_before(self, epoch: int) -> ShopState:
        """The shop tables as left by every batch applied in earlier epochs."""
        orders = self.tables.read("applied_orders", self.order_struct, before=epoch)
        lines = self.tables.read("applied_lines", self.line_struct, before=epoch)
        products = subtract_by_key(self.base.products, lines, "product_id", "stock_qty", "quantity")
        return ShopState(buyers=self.base.buyers, purchases=self.base.purchases.unionByName(orders),
                         purchase_lines=self.base.purchase_lines.unionByName(lines), products=products)

    def decide(self, micro: DataFrame, epoch: int) -> None:
        """``foreachBatch`` body: decide, in order, the batches that are complete."""
        micro = micro.persist()
        try:
            ready, waiting, seen = split_ready(self.tables, micro, epoch, self.horizon,
                                              sources=("order", "line"), source_col="kind")
            # Rows of a batch decided in an earlier epoch arrived too late to count:
            # they are kept aside, never decided a second time.
            decided = self.tables.read("decisions", DECISION_SCHEMA, before=epoch).select("batch_id")
            self.tables.write(ready.join(decided, "batch_id", "left_semi"), "late", epoch)
            ready = ready.join(decided, "batch_id", "left_anti").persist()
            orders = ready.where(F.col("kind") == "order").select("batch_id", "received_at", "order.*")
            lines = ready.where(F.col("kind") == "line").select("batch_id", "received_at", "line.*")
            if ready.isEmpty():
                for name, schema in (("decisions", DECISION_SCHEMA), ("violations", VIOLATION_SCHEMA),
                                     ("applied_orders", self.order_struct), ("applied_lines", self.line_struct)):
                    self.tables.write(empty_frame(self.spark, schema), name, epoch)
            else:
                state = self._state_before(epoch)
                run = apply_order_batches(orders, lines, state, f"{self.out}/engine/epoch={epoch}", self.chunk_rows)
                applied = run.decisions.where("applied").select("batch_id")
                self.tables.write(run.decisions, "decisions", epoch)
                self.tables.write(run.violations, "violations", epoch)
                self.tables.write(orders.join(applied, "batch_id", "left_semi").select(*PURCHASES.column_names),
                                  "applied_orders", epoch)
                self.tables.write(lines.join(applied, "batch_id", "left_semi").select(*PURCHASE_LINES.column_names),
                                  "applied_lines", epoch)
            record_progress(self.tables, epoch, waiting, seen)
            ready.unpersist()
        finally:
            micro.unpersist()

    def start(self, order_dir: str, line_dir: str, order_glob: str = "order_intake.parquet",
              line_glob: str = "line_intake.parquet", max_files: int | None = None,
              available_now: bool = True, processing_time: str | None = None):
        """Start the stream over the order files in ``order_dir`` and the line tables or files
        in ``line_dir`` whose names match the globs."""
        streams = []
        for kind, src, glob in (("order", order_dir.rstrip("/"), order_glob), ("line", line_dir.rstrip("/"), line_glob)):
            schema = self.spark.read.parquet(f"{src}/{glob}").schema
            reader = self.spark.readStream.schema(schema)
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            streams.append(_tagged(reader.parquet(stream_path(src, glob)), kind, self.order_struct, self.line_struct))
        tagged = reduce(lambda a, b: a.unionByName(b), streams)
        self.stream_schema = tagged.schema
        writer = (tagged.writeStream.foreachBatch(lambda df, epoch: self.decide(df, epoch))
                  .option("checkpointLocation", f"{self.out}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
        return writer.start()

    def finish(self) -> None:
        """Decide every batch still waiting; call once the input has ended."""
        self.decide(empty_frame(self.spark, self.stream_schema), END_OF_INPUT)

    def decisions(self) -> DataFrame:
        return self.tables.read("decisions", DECISION_SCHEMA)

    def violations(self) -> DataFrame:
        return self.tables.read("violations", VIOLATION_SCHEMA)

    def new_tables(self) -> ShopState:
        return self._state_before(END_OF_INPUT + 1)


def run_order_stream(spark: SparkSession, source_dir: str, base: ShopState, out_dir: str,
                     max_files: int | None = None, order_glob: str = "order_intake.parquet",
                     line_glob: str = "line_intake.parquet") -> OrderBatchStream:
    """Process all available order and line files, decide what is still waiting,
    and write the new purchases, purchase_lines and products tables."""
    stream = OrderBatchStream(spark, base, out_dir)
    stream.start(source_dir, source_dir, order_glob, line_glob, max_files).awaitTermination()
    stream.finish()
    final = stream.new_tables()
    for name, df in (("purchases", final.purchases), ("purchase_lines", final.purchase_lines),
                     ("products", final.products)):
        df.write.mode("overwrite").parquet(f"{stream.out}/{name}")
    return stream


def stream_order_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The streamed order batch job over ``folder``: one decision per batch."""
    base = ShopState(buyers=read_table(spark, folder, "buyers"), purchases=read_table(spark, folder, "purchases"),
                     purchase_lines=read_table(spark, folder, "purchase_lines"),
                     products=read_table(spark, folder, "products"))
    stream = run_order_stream(spark, folder, base, out_dir or scratch_dir(spark, "order-stream"))
    return stream.decisions()
