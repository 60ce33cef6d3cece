"""Reading the shop tables and their declared schemas.

Each shop table has a ``TableSpec``: the declared column types in stored order,
the primary key, the columns that must be present, the declared text lengths,
the value rules and the column defaults.  Parquet cannot enforce any of these,
so the constraint operators check them in bulk from the spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The four order statuses the shop accepts, compared exactly.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]          # (name, Spark SQL type), stored order
    key: str
    required: tuple[str, ...]                      # NOT NULL columns
    lengths: tuple[tuple[str, int], ...] = ()      # VARCHAR(n) columns
    defaults: tuple[tuple[str, object, str], ...] = ()  # (column, value, type)
    references: tuple[tuple[str, str, str], ...] = ()   # (column, parent table, parent key)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _rules_products() -> dict:
    return {"unit_price": F.col("unit_price") > 0, "stock_qty": F.col("stock_qty") >= 0}


def _rules_orders() -> dict:
    return {"total_amount": F.col("total_amount") >= 0,
            "status": F.col("status").isin(*ORDER_STATUSES)}


def _rules_lines() -> dict:
    return {"quantity": F.col("quantity") > 0,
            "unit_price": F.col("unit_price") > 0,
            "discount_pct": F.col("discount_pct").between(0, 100)}


BUYERS = TableSpec(
    name="buyers",
    columns=(("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("email", "string"), ("city", "string"), ("state", "string"),
             ("join_date", "date"), ("is_premium", "boolean")),
    key="customer_id",
    required=("customer_id", "first_name", "last_name", "email", "city", "state", "join_date"),
    lengths=(("first_name", 50), ("last_name", 50), ("email", 100), ("city", 50), ("state", 50)),
    defaults=(("is_premium", False, "boolean"),),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
             ("brand", "string"), ("unit_price", "decimal(10,2)"), ("stock_qty", "int")),
    key="product_id",
    required=("product_id", "product_name", "category", "brand", "unit_price", "stock_qty"),
    lengths=(("product_name", 100), ("category", 50), ("brand", 50)),
    defaults=(("stock_qty", 0, "int"),),
)

PURCHASES = TableSpec(
    name="purchases",
    columns=(("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
             ("status", "string"), ("total_amount", "decimal(12,2)")),
    key="order_id",
    required=("order_id", "customer_id", "order_date", "status", "total_amount"),
    lengths=(("status", 20),),
    defaults=(("status", "Pending", "string"),),
    references=(("customer_id", "buyers", "customer_id"),),
)

PURCHASE_LINES = TableSpec(
    name="purchase_lines",
    columns=(("item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
             ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("discount_pct", "decimal(5,2)")),
    key="item_id",
    required=("item_id", "order_id", "product_id", "quantity", "unit_price"),
    defaults=(("discount_pct", 0, "decimal(5,2)"),),
    references=(("order_id", "purchases", "order_id"), ("product_id", "products", "product_id")),
)

SHOP_TABLES = {spec.name: spec for spec in (BUYERS, PRODUCTS, PURCHASES, PURCHASE_LINES)}


def value_rules(table: str) -> dict[str, Column]:
    """The CHECK rules of a shop table as Columns that must hold (NULL passes)."""
    if table == "products":
        return _rules_products()
    if table == "purchases":
        return _rules_orders()
    if table == "purchase_lines":
        return _rules_lines()
    return {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in declared order, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
