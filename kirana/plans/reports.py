"""Sales and customer reports over the shop tables.

Each report is a function of ``(spark, folder)`` reading the shop's Parquet
tables from ``folder``; the work is plain DataFrame code, so Catalyst pushes
filters and column selections into the scans and chooses join strategies from
runtime sizes (AQE).  Where a report joins a large fact table to a dimension
only to group by a dimension attribute, the fact side is pre-aggregated per key
first: the shuffle then carries one row per key instead of one per order, and
a very active customer or a hot product collapses map-side instead of
overloading one task.

Revenue is always the stored order total (``purchases.total_amount``); it is
never recomputed from lines, which may differ because of shipping fees and
coupons (``order_total_mismatch`` lists where they do).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.pricing import line_value, price_tier
from kirana.sources.tables import read_table

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
WINDOW_FIRST_DAY = dt.date(2024, 8, 10)
WINDOW_LAST_DAY = dt.date(2024, 8, 25)
PRICE_THRESHOLD = 2000
ELECTRONICS = "Electronics"
MAHARASHTRA = "Maharashtra"
JOIN_YEAR = 2024


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- scans, projections, filters

def all_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "buyers")


ALL_BUYERS_SQL = "SELECT * FROM buyers"


def buyer_names_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "buyers").select("first_name", "last_name", "city")


BUYER_NAMES_CITIES_SQL = "SELECT first_name, last_name, city FROM buyers"


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "products").select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM products"


def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "purchases").where(F.col("status") == DELIVERED)


DELIVERED_ORDERS_SQL = "SELECT * FROM purchases WHERE status = 'Delivered'"


def electronics_over_2000(spark: SparkSession, folder: str) -> DataFrame:
    products = _t(spark, folder, "products")
    return products.where((F.col("category") == ELECTRONICS) & (F.col("unit_price") > PRICE_THRESHOLD))


ELECTRONICS_OVER_2000_SQL = "SELECT * FROM products WHERE category = 'Electronics' AND unit_price > 2000"


def maharashtra_joiners_2024(spark: SparkSession, folder: str) -> DataFrame:
    buyers = _t(spark, folder, "buyers")
    return buyers.where((F.col("state") == MAHARASHTRA)
                        & F.col("join_date").between(dt.date(JOIN_YEAR, 1, 1), dt.date(JOIN_YEAR, 12, 31)))


MAHARASHTRA_JOINERS_2024_SQL = ("SELECT * FROM buyers WHERE state = 'Maharashtra' "
                                "AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'")


def open_orders_in_window(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases")
    return orders.where(F.col("order_date").between(WINDOW_FIRST_DAY, WINDOW_LAST_DAY)
                        & (F.col("status") != CANCELLED))


OPEN_ORDERS_IN_WINDOW_SQL = ("SELECT * FROM purchases WHERE order_date BETWEEN DATE '2024-08-10' "
                             "AND DATE '2024-08-25' AND status <> 'Cancelled'")


def joined_in_2024_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year form: readable, but only ``IsNotNull`` reaches the scan."""
    return _t(spark, folder, "buyers").where(F.year("join_date") == JOIN_YEAR)


def joined_in_2024_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open range form: both bounds are pushed to the Parquet scan, so row
    groups outside the year are skipped."""
    buyers = _t(spark, folder, "buyers")
    return buyers.where((F.col("join_date") >= dt.date(JOIN_YEAR, 1, 1))
                        & (F.col("join_date") < dt.date(JOIN_YEAR + 1, 1, 1)))


JOINED_IN_2024_SQL = "SELECT * FROM buyers WHERE year(join_date) = 2024"


# ---------------------------------------------------------------- aggregates

def count_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "purchases").agg(F.count(F.lit(1)).alias("total_orders"))


COUNT_ORDERS_SQL = "SELECT count(*)::BIGINT AS total_orders FROM purchases"


def delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases").where(F.col("status") == DELIVERED)
    return orders.agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))


DELIVERED_REVENUE_SQL = ("SELECT sum(total_amount)::DECIMAL(22,2) AS total_revenue FROM purchases "
                         "WHERE status = 'Delivered'")


def avg_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean list price per category; the decimal average is rounded half up to 6 places."""
    products = _t(spark, folder, "products")
    return products.groupBy("category").agg(
        F.avg("unit_price").cast("decimal(14,6)").alias("average_unit_price"))


# Exact decimal mean rounded half up to 6 places (prices are positive).
_EXACT_AVG_SQL = ("(((sum(unit_price * 100)::HUGEINT * 10000 * 2 + count(unit_price)) "
                  "// (2 * count(unit_price)))::DECIMAL(38,0) / 1000000)::DECIMAL(14,6)")

AVG_PRICE_BY_CATEGORY_SQL = f"SELECT category, {_EXACT_AVG_SQL} AS average_unit_price FROM products GROUP BY category"


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases")
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue")))


REVENUE_BY_STATUS_SQL = ("SELECT status, count(*)::BIGINT AS total_orders, "
                         "sum(total_amount)::DECIMAL(22,2) AS total_revenue FROM purchases "
                         "GROUP BY status ORDER BY total_revenue DESC")


def price_range_by_category(spark: SparkSession, folder: str) -> DataFrame:
    products = _t(spark, folder, "products")
    return products.groupBy("category").agg(F.max("unit_price").alias("highest_price"),
                                            F.min("unit_price").alias("lowest_price"))


PRICE_RANGE_BY_CATEGORY_SQL = ("SELECT category, max(unit_price) AS highest_price, "
                               "min(unit_price) AS lowest_price FROM products GROUP BY category")


def extreme_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The dearest and cheapest product per category, ties to the smallest id.

    One aggregation: max/min over (price, id, name) structs, with the id negated
    for the maximum so that the smallest id wins a tie.  A null price takes no
    part (the struct is null and ignored).
    """
    products = _t(spark, folder, "products")
    priced = F.col("unit_price").isNotNull()
    dearest = F.max(F.when(priced, F.struct(F.col("unit_price").alias("p"), (-F.col("product_id")).alias("k"),
                                            F.col("product_name").alias("n"))))
    cheapest = F.min(F.when(priced, F.struct(F.col("unit_price").alias("p"), F.col("product_id").alias("k"),
                                             F.col("product_name").alias("n"))))
    agg = products.groupBy("category").agg(dearest.alias("d"), cheapest.alias("c"))
    return agg.select("category", (-F.col("d.k")).alias("dearest_id"), F.col("d.n").alias("dearest_name"),
                      F.col("d.p").alias("highest_price"), F.col("c.k").alias("cheapest_id"),
                      F.col("c.n").alias("cheapest_name"), F.col("c.p").alias("lowest_price"))


EXTREME_PRODUCTS_BY_CATEGORY_SQL = """
SELECT category,
       arg_min(product_id, (-unit_price, product_id)) FILTER (WHERE unit_price IS NOT NULL) AS dearest_id,
       arg_min(product_name, (-unit_price, product_id)) FILTER (WHERE unit_price IS NOT NULL) AS dearest_name,
       max(unit_price) AS highest_price,
       arg_min(product_id, (unit_price, product_id)) FILTER (WHERE unit_price IS NOT NULL) AS cheapest_id,
       arg_min(product_name, (unit_price, product_id)) FILTER (WHERE unit_price IS NOT NULL) AS cheapest_name,
       min(unit_price) AS lowest_price
FROM products GROUP BY category
"""


def categories_avg_over_2000(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose exact mean price exceeds the threshold (compared before rounding)."""
    products = _t(spark, folder, "products")
    agg = products.groupBy("category").agg(
        F.avg("unit_price").cast("decimal(14,6)").alias("average_unit_price"),
        F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"))
    return agg.where(F.col("_sum") > F.col("_n") * PRICE_THRESHOLD).select("category", "average_unit_price")


CATEGORIES_AVG_OVER_2000_SQL = (f"SELECT category, {_EXACT_AVG_SQL} AS average_unit_price FROM products "
                                "GROUP BY category HAVING sum(unit_price) > 2000 * count(unit_price)")


def delivered_vs_not(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and other (non-null) statuses counted in one pass."""
    orders = _t(spark, folder, "purchases")
    status = F.col("status")
    return orders.agg(
        F.sum(F.when(status == DELIVERED, 1).otherwise(0)).cast("bigint").alias("delivered_orders"),
        F.sum(F.when(status != DELIVERED, 1).otherwise(0)).cast("bigint").alias("not_delivered_orders"))


DELIVERED_VS_NOT_SQL = ("SELECT sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS delivered_orders, "
                        "sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS not_delivered_orders "
                        "FROM purchases")


def monthly_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases")
    return (orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                           "status")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue")))


MONTHLY_REVENUE_BY_STATUS_SQL = ("SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month, "
                                 "status, count(*)::BIGINT AS total_orders, sum(total_amount)::DECIMAL(22,2) AS total_revenue "
                                 "FROM purchases GROUP BY 1, 2, 3")


def price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    products = _t(spark, folder, "products")
    return products.select("product_id", "product_name", "unit_price",
                           price_tier("unit_price").alias("price_tier"))


PRICE_TIERS_SQL = ("SELECT product_id, product_name, unit_price, CASE WHEN unit_price < 1000 THEN 'Budget' "
                   "WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier "
                   "FROM products")


# ---------------------------------------------------------------- joins

def _buyer_names(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "buyers").select("customer_id", "first_name", "last_name")


def orders_with_buyer_names(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases").alias("o")
    buyers = _buyer_names(spark, folder).alias("b")
    return orders.join(buyers, F.col("o.customer_id") == F.col("b.customer_id"), "inner").select(
        "o.order_id", "o.order_date", "b.first_name", "b.last_name", "o.total_amount")


ORDERS_WITH_BUYER_NAMES_SQL = ("SELECT o.order_id, o.order_date, b.first_name, b.last_name, o.total_amount "
                               "FROM purchases o JOIN buyers b ON o.customer_id = b.customer_id")

_BUYER_ORDER_COLUMNS = ["customer_id", "first_name", "last_name", "order_id", "order_date", "status",
                        "total_amount"]


def _buyer_order_pairs(spark: SparkSession, folder: str, every_buyer: bool = True, every_order: bool = False) -> DataFrame:
    """Buyers with their orders, and those without a match on the side or sides to be kept whole.

    Matches come from an inner join, which Spark can split for a buyer with very many orders
    (it can't where an outer join keeps the buyers); the rest comes from anti joins."""
    columns = ["buyer_id", "first_name", "last_name", "order_id", "order_customer_id", "order_date", "status", "total_amount"]
    buyers = _buyer_names(spark, folder).withColumnRenamed("customer_id", "buyer_id")
    orders = _t(spark, folder, "purchases").withColumnRenamed("customer_id", "order_customer_id")
    same = F.col("buyer_id") == F.col("order_customer_id")
    pairs = buyers.join(orders, same).select(columns)
    if every_buyer:
        ordering = orders.select("order_customer_id").distinct()
        pairs = pairs.unionByName(buyers.join(ordering, same, "left_anti"), allowMissingColumns=True)
    if every_order:
        pairs = pairs.unionByName(orders.join(buyers, same, "left_anti").select(columns[3:]), allowMissingColumns=True)
    return pairs


def buyers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer with each order; order-less buyers once with nulls; by customer_id, order_id."""
    pairs = _buyer_order_pairs(spark, folder).withColumnRenamed("buyer_id", "customer_id")
    return pairs.select(*_BUYER_ORDER_COLUMNS).orderBy("customer_id", "order_id")


BUYERS_WITH_ORDERS_SQL = ("SELECT b.customer_id, b.first_name, b.last_name, o.order_id, o.order_date, o.status, "
                          "o.total_amount FROM buyers b LEFT JOIN purchases o ON b.customer_id = o.customer_id "
                          "ORDER BY b.customer_id")


def orders_right_join_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer with each order, as the orders' right join with the buyers gives them."""
    pairs = _buyer_order_pairs(spark, folder).withColumnRenamed("buyer_id", "customer_id")
    return pairs.select("customer_id", "first_name", "last_name", "order_id", "order_date", "status", "total_amount")


ORDERS_RIGHT_JOIN_BUYERS_SQL = ("SELECT b.customer_id, b.first_name, b.last_name, o.order_id, o.order_date, "
                                "o.status, o.total_amount FROM purchases o RIGHT JOIN buyers b "
                                "ON o.customer_id = b.customer_id")


def buyers_orders_full_join(spark: SparkSession, folder: str) -> DataFrame:
    return _buyer_order_pairs(spark, folder, every_order=True)


BUYERS_ORDERS_FULL_JOIN_SQL = ("SELECT b.customer_id AS buyer_id, b.first_name, b.last_name, o.order_id, "
                               "o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount "
                               "FROM buyers b FULL OUTER JOIN purchases o ON b.customer_id = o.customer_id")


def full_join_by_union(spark: SparkSession, folder: str) -> DataFrame:
    """The full join as the distinct union of a left and a right join (repeated
    order rows collapse, unlike the native full join)."""
    left = _buyer_order_pairs(spark, folder)
    right = _buyer_order_pairs(spark, folder, every_buyer=False, every_order=True)
    return left.unionByName(right).distinct()


FULL_JOIN_BY_UNION_SQL = ("SELECT b.customer_id AS buyer_id, b.first_name, b.last_name, o.order_id, "
                          "o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount "
                          "FROM buyers b LEFT JOIN purchases o ON b.customer_id = o.customer_id "
                          "UNION "
                          "SELECT b.customer_id AS buyer_id, b.first_name, b.last_name, o.order_id, "
                          "o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount "
                          "FROM buyers b RIGHT JOIN purchases o ON b.customer_id = o.customer_id")


def order_line_products(spark: SparkSession, folder: str) -> DataFrame:
    """Orders -> lines -> products; price and discount from the line; by order_id."""
    orders = _t(spark, folder, "purchases").select("order_id")
    lines = _t(spark, folder, "purchase_lines").select("order_id", "product_id", "quantity", "unit_price",
                                                       "discount_pct")
    products = _t(spark, folder, "products").select("product_id", "product_name")
    joined = lines.join(products, "product_id", "inner").join(orders, "order_id", "inner")
    return joined.select("order_id", "product_name", "quantity", "unit_price", "discount_pct").orderBy("order_id")


ORDER_LINE_PRODUCTS_SQL = ("SELECT o.order_id, p.product_name, l.quantity, l.unit_price, l.discount_pct "
                           "FROM purchases o JOIN purchase_lines l ON o.order_id = l.order_id "
                           "JOIN products p ON l.product_id = p.product_id ORDER BY o.order_id")


def buyers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    buyers = _t(spark, folder, "buyers")
    orders = _t(spark, folder, "purchases").select("customer_id")
    return buyers.join(orders, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name", "email", "join_date")


BUYERS_WITHOUT_ORDERS_SQL = ("SELECT customer_id, first_name, last_name, email, join_date FROM buyers b "
                             "WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.customer_id = b.customer_id)")


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from the value of their lines.

    Both sides are aggregated per order_id (the distinct stored totals of an
    order's copies, the count and value of its lines), so each table is
    shuffled once, both by order_id, and the join needs no further exchange.
    """
    orders = _t(spark, folder, "purchases").groupBy("order_id").agg(
        F.collect_set("total_amount").alias("_totals"))
    lines = _t(spark, folder, "purchase_lines")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                              F.sum(line_value()).alias("lines_value"))
    joined = orders.join(per_order, "order_id", "left").select(
        "order_id", F.explode("_totals").alias("total_amount"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("lines_value", F.lit(0)).cast("decimal(22,2)").alias("lines_value"))
    return (joined.where(F.col("total_amount") != F.col("lines_value"))
            .withColumn("difference", (F.col("total_amount") - F.col("lines_value")).cast("decimal(23,2)")))


ORDER_TOTAL_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM purchases),
l AS (SELECT order_id, count(*) AS line_count,
             (sum((quantity::HUGEINT * (unit_price * 100)::HUGEINT
                   * (10000 - (coalesce(discount_pct, 0) * 100)::HUGEINT) + 5000) // 10000)
              ::DECIMAL(38,0) / 100)::DECIMAL(22,2) AS lines_value
      FROM purchase_lines GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(l.line_count, 0)::BIGINT AS line_count,
       coalesce(l.lines_value, 0)::DECIMAL(22,2) AS lines_value,
       (o.total_amount - coalesce(l.lines_value, 0))::DECIMAL(23,2) AS difference
FROM o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.total_amount <> coalesce(l.lines_value, 0)
"""


def lines_below_list_price(spark: SparkSession, folder: str) -> DataFrame:
    lines = _t(spark, folder, "purchase_lines").select("item_id", "product_id",
                                                       F.col("unit_price").alias("line_price"))
    products = _t(spark, folder, "products").select("product_id", F.col("unit_price").alias("list_price"))
    joined = lines.join(products, "product_id", "inner")
    return joined.where(F.col("line_price") != F.col("list_price")).select(
        "item_id", "product_id", "line_price", "list_price")


LINES_BELOW_LIST_PRICE_SQL = ("SELECT l.item_id, l.product_id, l.unit_price AS line_price, p.unit_price AS list_price "
                              "FROM purchase_lines l JOIN products p ON l.product_id = p.product_id "
                              "WHERE l.unit_price <> p.unit_price")


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and revenue per buyer state; orders pre-aggregated per customer."""
    orders = _t(spark, folder, "purchases")
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("total_amount").alias("r"))
    buyers = _t(spark, folder, "buyers").select("customer_id", "state")
    return (per_customer.join(buyers, "customer_id", "inner").groupBy("state")
            .agg(F.sum("n").cast("bigint").alias("total_orders"),
                 F.sum("r").cast("decimal(22,2)").alias("total_revenue")))


REVENUE_BY_STATE_SQL = ("SELECT b.state, count(*)::BIGINT AS total_orders, sum(o.total_amount)::DECIMAL(22,2) "
                        "AS total_revenue FROM purchases o JOIN buyers b ON o.customer_id = b.customer_id "
                        "GROUP BY b.state")


def buyer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(F.col("status") == DELIVERED, F.col("total_amount"))).alias("delivered_revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    buyers = _t(spark, folder, "buyers").select("customer_id", "is_premium")
    joined = buyers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "is_premium",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("delivered_revenue", F.lit(0)).cast("decimal(22,2)").alias("delivered_revenue"),
        "first_order", "last_order")


BUYER_ORDER_SUMMARY_SQL = """
SELECT b.customer_id, b.is_premium, count(o.order_id)::BIGINT AS total_orders,
       coalesce(sum(CASE WHEN o.status = 'Delivered' THEN o.total_amount END), 0)::DECIMAL(22,2) AS delivered_revenue,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM buyers b LEFT JOIN purchases o ON b.customer_id = o.customer_id
GROUP BY b.customer_id, b.is_premium
"""


def units_sold_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units per product; lines are summed per product before the join,
    so the hot product is one pre-aggregated row, not a tenth of all lines."""
    lines = _t(spark, folder, "purchase_lines")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                                  F.sum("quantity").alias("units"))
    products = _t(spark, folder, "products").select("product_id", "category")
    joined = products.join(per_product, "product_id", "left")
    return joined.select("product_id", "category",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


UNITS_SOLD_BY_PRODUCT_SQL = """
SELECT p.product_id, p.category, count(l.item_id)::BIGINT AS lines, coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM products p LEFT JOIN purchase_lines l ON p.product_id = l.product_id
GROUP BY p.product_id, p.category
"""


def premium_vs_regular_revenue(spark: SparkSession, folder: str) -> DataFrame:
    orders = _t(spark, folder, "purchases").where(F.col("status") == DELIVERED)
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("total_amount").alias("r"))
    buyers = _t(spark, folder, "buyers").select("customer_id", "is_premium")
    joined = per_customer.join(buyers, "customer_id", "inner")
    return joined.groupBy("is_premium").agg(
        F.countDistinct("customer_id").alias("buyers"),
        F.sum("n").cast("bigint").alias("total_orders"),
        F.sum("r").cast("decimal(22,2)").alias("total_revenue"))


PREMIUM_VS_REGULAR_REVENUE_SQL = ("SELECT b.is_premium, count(DISTINCT b.customer_id)::BIGINT AS buyers, "
                                  "count(*)::BIGINT AS total_orders, sum(o.total_amount)::DECIMAL(22,2) AS total_revenue "
                                  "FROM purchases o JOIN buyers b ON o.customer_id = b.customer_id "
                                  "WHERE o.status = 'Delivered' GROUP BY b.is_premium")
