"""Order batch jobs: apply incoming order batches all or nothing, report stock
after them and the reasons for refused batches, and the unchecked bulk stock
update.

The new purchases, purchase_lines and products tables, and the violations of
refused batches, are written to a new run folder; the input tables are left
as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.batches import BatchRun, ShopState
from kirana.operators.batches import apply_order_batches as apply_batches
from kirana.session import scratch_dir
from kirana.sources.tables import read_table


def shop_state(spark: SparkSession, folder: str) -> ShopState:
    return ShopState(buyers=read_table(spark, folder, "buyers"),
                     purchases=read_table(spark, folder, "purchases"),
                     purchase_lines=read_table(spark, folder, "purchase_lines"),
                     products=read_table(spark, folder, "products"))


def run_order_batches(spark: SparkSession, folder: str, out_dir: str | None = None,
                      chunk_rows: int = 100_000, write_tables: bool = True) -> BatchRun:
    """Decide every batch, write the decisions, the refused batches' violations
    and (with ``write_tables``) the new purchases, purchase_lines and products
    tables under ``out_dir``; return the run with its outputs."""
    out = (out_dir or scratch_dir(spark, "order-batches")).rstrip("/")
    run = apply_batches(read_table(spark, folder, "order_intake"), read_table(spark, folder, "line_intake"),
                        shop_state(spark, folder), f"{out}/work", chunk_rows)
    outputs = {"decisions": run.decisions, "refused_violations": run.violations}
    if write_tables:
        outputs.update(purchases=run.purchases, purchase_lines=run.purchase_lines, products=run.products)
    written = {}
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
    return BatchRun(decisions=written["decisions"], violations=written["refused_violations"],
                    purchases=written.get("purchases", run.purchases),
                    purchase_lines=written.get("purchase_lines", run.purchase_lines),
                    products=written.get("products", run.products), rounds=run.rounds,
                    shortfalls=run.shortfalls)


def apply_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch: applied, orders_added, lines_added, units_taken."""
    return run_order_batches(spark, folder).decisions


def stock_after_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: stock as stored and after every applied batch."""
    run = run_order_batches(spark, folder, write_tables=False)
    old = read_table(spark, folder, "products").select("product_id", F.col("stock_qty").alias("old_stock"))
    new = run.products.select("product_id", F.col("stock_qty").alias("new_stock"))
    return old.join(new, "product_id").select("product_id", "old_stock", "new_stock")


def refused_batch_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per refused batch and failed rule: the number of offending rows."""
    return run_order_batches(spark, folder, write_tables=False).violations


def oversold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of which all incoming lines together ask for more than is in stock, each with the
    batches refused for it, what they asked for and what was left at their turn."""
    run = run_order_batches(spark, folder, write_tables=False)
    asked = read_table(spark, folder, "line_intake").where("quantity > 0").groupBy("product_id").agg(
        F.sum("quantity").alias("requested"))
    products = read_table(spark, folder, "products").select("product_id", "stock_qty")
    over = products.join(asked, "product_id").where("requested > stock_qty")
    return over.join(run.shortfalls, "product_id", "left").select(
        "product_id", "stock_qty", "requested", "batch_id", "batch_quantity", "stock_left")


def reduce_stock_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Unchecked bulk update: stock less the summed requested quantity per product.

    Demand is summed per product before the join, so repeated lines never
    duplicate a product and the hot product is one pre-aggregated row.
    """
    lines = read_table(spark, folder, "line_intake").where(F.col("quantity").isNotNull())
    demand = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("demand"))
    products = read_table(spark, folder, "products").select("product_id", F.col("stock_qty").alias("old_stock"))
    joined = products.join(demand, "product_id", "left").withColumn("demand", F.coalesce("demand", F.lit(0)))
    new = (F.col("old_stock") - F.col("demand")).cast("bigint")
    return joined.select("product_id", "old_stock", "demand", new.alias("new_stock"), (new < 0).alias("oversold"))


REDUCE_STOCK_BY_KEY_SQL = """
SELECT p.product_id, p.stock_qty AS old_stock, coalesce(d.demand, 0)::BIGINT AS demand,
       (p.stock_qty - coalesce(d.demand, 0))::BIGINT AS new_stock, (p.stock_qty - coalesce(d.demand, 0)) < 0 AS oversold
FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS demand FROM line_intake
                           WHERE quantity IS NOT NULL GROUP BY product_id) d ON p.product_id = d.product_id
"""
