"""What orders hold: products bought together, and revenue by category.

Both read the order lines, in which one product may be on a large share of all lines and one
order may have very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.pairs import pair_counts
from kirana.sources.tables import read_table


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two products that share an order, with the orders that hold both and each."""
    found = pair_counts(read_table(spark, folder, "purchase_lines"), "order_id", "product_id")
    return found.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("orders_together"),
                        F.col("groups_a").alias("orders_a"), F.col("groups_b").alias("orders_b"))


def divide_totals(totals: DataFrame, parts: DataFrame, key: str, total: str, part: str, worth: str) -> DataFrame:
    """``part`` and ``share``: each total divided over the parts of its key in proportion to their worth.

    ``parts`` may repeat a part.  A total whose key has no parts, or parts worth nothing in all, goes to
    the null part whole, so the shares add up to the totals.  Parts are added up per key first, so
    a key's list is as long as it has different parts."""
    summed = totals.groupBy(F.col(key).alias("_key")).agg(F.sum(total).cast("double").alias("_total"))
    each = parts.groupBy(F.col(key).alias("_key"), F.col(part).alias("_part")).agg(F.sum(worth).cast("double").alias("_worth"))
    lists = each.where("_worth != 0").groupBy("_key").agg(
        F.collect_list(F.struct("_part", "_worth")).alias("_parts"), F.sum("_worth").alias("_whole"))
    whole = F.array(F.struct(F.lit(None).cast(parts.schema[part].dataType).alias("_part"), F.lit(1.0).alias("_worth")))
    divisible = F.coalesce(F.col("_whole") != 0, F.lit(False))
    joined = summed.join(lists, "_key", "left").select(
        "_total", F.when(divisible, F.col("_whole")).otherwise(1.0).alias("_whole"),
        F.inline(F.when(divisible, F.col("_parts")).otherwise(whole)))
    return joined.select(F.col("_part").alias(part), (F.col("_total") * F.col("_worth") / F.col("_whole")).alias("share"))


def delivered_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue per category, which adds up to the stored totals of all delivered orders.

    A total is divided over the order's lines by their value.  What belongs to no known product
    stands under the null category."""
    products = read_table(spark, folder, "products").select("product_id", "category")
    delivered = read_table(spark, folder, "purchases").where("status = 'Delivered'").select("order_id", "total_amount")
    value = F.col("quantity") * F.col("unit_price") * (100 - F.coalesce("discount_pct", F.lit(0))) / 100
    lines = read_table(spark, folder, "purchase_lines").select("order_id", "product_id", value.alias("worth"))
    shares = divide_totals(delivered, lines.join(products, "product_id", "left"), "order_id", "total_amount", "category", "worth")
    every = products.select("category").distinct().unionAll(spark.range(1).select(F.lit(None).cast("string")))
    return shares.unionByName(every.withColumn("share", F.lit(0.0))).groupBy("category").agg(F.sum("share").alias("revenue"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY product_id),
c AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b
FROM c JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

DELIVERED_REVENUE_BY_CATEGORY_SQL = """
WITH v AS (SELECT order_id, category, sum(quantity * purchase_lines.unit_price * (100 - coalesce(discount_pct, 0))) AS worth
           FROM purchase_lines LEFT JOIN products USING (product_id) GROUP BY ALL),
w AS (SELECT order_id, sum(worth) AS whole FROM v GROUP BY order_id HAVING sum(worth) <> 0),
d AS (SELECT order_id, total_amount, whole FROM purchases LEFT JOIN w USING (order_id) WHERE status = 'Delivered'),
s AS (SELECT category, total_amount::DOUBLE * worth::DOUBLE / whole::DOUBLE AS share FROM d JOIN v USING (order_id) WHERE whole IS NOT NULL
      UNION ALL SELECT NULL, total_amount::DOUBLE FROM d WHERE whole IS NULL
      UNION ALL SELECT DISTINCT category, 0.0::DOUBLE FROM products UNION ALL SELECT NULL, 0.0::DOUBLE)
SELECT category, sum(share) AS revenue FROM s GROUP BY category
"""
