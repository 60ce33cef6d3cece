"""Entry of incoming orders under the date on which they are entered."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import scratch_dir
from kirana.sources.tables import PURCHASES, conform, read_table


def enter_orders(incoming: DataFrame, buyers: DataFrame, purchases: DataFrame,
                 as_of: datetime.date | None = None) -> DataFrame:
    """Pending orders dated ``as_of`` (today if not given) for the incoming rows that are valid.

    A valid row has a known customer, a total of at least 0, and an order id that no stored
    order and no other incoming row has."""
    single = incoming.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("customer_id").alias("customer_id"),
        F.first("total_amount").alias("total_amount")).where("_rows = 1 AND total_amount >= 0 AND order_id IS NOT NULL")
    entered = single.join(purchases.select("order_id"), "order_id", "left_anti").join(
        buyers.select("customer_id"), "customer_id", "left_semi")
    return conform(entered.withColumns({"order_date": F.lit(as_of or datetime.date.today()), "status": F.lit("Pending")}), PURCHASES)


def enter_orders_as_of(spark: SparkSession, folder: str, as_of: datetime.date = datetime.date(2025, 4, 1),
                       out_dir: str | None = None) -> DataFrame:
    """Enter the incoming orders as of the day after the first quarter's intake, and write the
    new ``purchases`` table, entered orders included, under ``out_dir``."""
    out = (out_dir or scratch_dir(spark, "entered-orders")).rstrip("/")
    purchases = read_table(spark, folder, "purchases")
    enter_orders(read_table(spark, folder, "order_intake"), read_table(spark, folder, "buyers"), purchases, as_of).write.parquet(f"{out}/entered")
    entered = spark.read.parquet(f"{out}/entered")
    conform(purchases, PURCHASES).unionByName(entered).write.parquet(f"{out}/purchases")
    return entered


ENTERED_ORDERS_SQL = """
SELECT i.order_id, i.customer_id, DATE '2025-04-01' AS order_date, 'Pending' AS status, i.total_amount
FROM order_intake i
WHERE i.total_amount >= 0 AND i.customer_id IN (SELECT customer_id FROM buyers)
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = i.order_id)
  AND (SELECT count(*) FROM order_intake o WHERE o.order_id = i.order_id) = 1
"""
