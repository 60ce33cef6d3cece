"""Landing the shop exports as typed tables and laying them out for fast filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.layout import land_table, read_clustered, write_clustered
from kirana.operators.two_way import part_bounds, write_two_way
from kirana.plans.reports import WINDOW_FIRST_DAY, WINDOW_LAST_DAY
from kirana.session import scratch_dir
from kirana.sources.tables import PURCHASES, SHOP_TABLES, read_table

SHOP_DATABASE = "shop"


def land_shop_tables(spark: SparkSession, folder: str, database: str = SHOP_DATABASE,
                     location: str | None = None) -> DataFrame:
    """Create the database if absent and write the four shop tables into it with
    their declared types; a rerun replaces the tables.  One row per table with
    the number of rows landed (counted from the landed table)."""
    if not spark.catalog.databaseExists(database):
        where = location or scratch_dir(spark, f"warehouse-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")
    landed = [land_table(read_table(spark, folder, name), spec, database) for name, spec in SHOP_TABLES.items()]
    counts = [spark.table(q).agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(q.split(".")[-1]).alias("table_name"), "rows_written") for q in landed]
    return reduce(lambda a, b: a.unionByName(b), counts)


LAND_SHOP_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_written FROM {name}" for name in SHOP_TABLES)


def cluster_shop_tables(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write purchases by status (date-ordered), buyers by state (city-ordered) and
    products by category.  Returns the path of each copy."""
    out = out_dir.rstrip("/")
    paths = {"purchases": f"{out}/purchases", "buyers": f"{out}/buyers", "products": f"{out}/products"}
    write_clustered(read_table(spark, folder, "purchases"), paths["purchases"], "status", "order_date")
    write_clustered(read_table(spark, folder, "buyers"), paths["buyers"], "state", "city")
    write_clustered(read_table(spark, folder, "products"), paths["products"], "category", "product_id")
    return paths


def clustered_purchases(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lay out the three tables; return the purchases rows read from their copy."""
    paths = cluster_shop_tables(spark, folder, out_dir or scratch_dir(spark, "clustered"))
    return read_clustered(spark, paths["purchases"], PURCHASES.column_names)


CLUSTERED_PURCHASES_SQL = "SELECT * FROM purchases"


def orders_in_window(spark: SparkSession, folder: str, clustered_path: str | None = None) -> DataFrame:
    """Orders placed in the August window, any status, read through the
    date-ordered copy so that the date range is applied at its scan.  Builds the
    copy first when no existing copy is given."""
    path = clustered_path
    if path is None:
        path = scratch_dir(spark, "purchases-by-date")
        write_clustered(read_table(spark, folder, "purchases"), path, "status", "order_date")
    orders = read_clustered(spark, path, PURCHASES.column_names)
    return orders.where(F.col("order_date").between(WINDOW_FIRST_DAY, WINDOW_LAST_DAY))


ORDERS_IN_WINDOW_SQL = "SELECT * FROM purchases WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'"


def two_way_layout(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases so that searches by day alone and by customer alone skip most of them; returns what each part holds."""
    path = out_dir or scratch_dir(spark, "purchases-two-way")
    write_two_way(read_table(spark, folder, "purchases"), path, "order_date", "customer_id")
    return part_bounds(spark, path, "order_date", "customer_id").select(
        "part", "rows", F.col("first_order_date").alias("first_day"), F.col("last_order_date").alias("last_day"),
        F.col("first_customer_id").alias("first_customer"), F.col("last_customer_id").alias("last_customer"))
