"""How much of each product will be ordered next month, and what will run short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.staging import staged
from kirana.sources.tables import read_table

MONTH = 31   # days
YEAR = 365


def _units_between(start: dt.date, end: dt.date) -> F.Column:
    """Units ordered from ``start`` up to, but not on, ``end``."""
    inside = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).cast("bigint")


def restock_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Per product: units ordered in the 31 days before ``cutoff`` (``previous``) and from it on (``actual``),
    the ``forecast`` for the latter, and how far stock falls short of it.

    One month of one product is mostly chance, so its forecast is a share of the whole shop's: the share
    it had in the year before the cutoff.  The shop's next month is its last one, changed as the same two
    months changed a year earlier (not changed, if there were no orders then).  Only orders before the
    cutoff are used.  Repeated order rows count once; lines of unknown orders don't count.
    """
    month, year = dt.timedelta(MONTH), dt.timedelta(YEAR)
    orders = (read_table(spark, folder, "purchases")
              .where((F.col("order_date") >= F.lit(cutoff - year - month)) & (F.col("order_date") < F.lit(cutoff + month)))
              .groupBy("order_id").agg(F.min("order_date").alias("order_date")))
    lines = read_table(spark, folder, "purchase_lines").select("order_id", "product_id", "quantity")
    units = staged(lines.join(orders, "order_id").groupBy("product_id").agg(
        _units_between(cutoff - month, cutoff).alias("previous"), _units_between(cutoff, cutoff + month).alias("actual"),
        _units_between(cutoff - year, cutoff).alias("year_units"),
        _units_between(cutoff - year - month, cutoff - year).alias("before_then"),
        _units_between(cutoff - year, cutoff - year + month).alias("after_then")), "units-ordered")

    shop = units.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("previous", "year_units", "before_then", "after_then")]).first()
    season = shop["after_then"] / shop["before_then"] if shop["after_then"] and shop["before_then"] else 1.0
    per_unit = shop["previous"] * season / shop["year_units"] if shop["year_units"] else 0.0

    products = read_table(spark, folder, "products").select("product_id", "stock_qty")
    known = products.join(units.select("product_id", "previous", "actual", "year_units"), "product_id", "left").na.fill(
        0, ["previous", "actual", "year_units"])
    forecast = F.greatest(F.col("year_units") * F.lit(float(per_unit)), F.lit(0.0))
    return known.select("product_id", "stock_qty", "previous", forecast.alias("forecast"), "actual",
                        F.greatest(forecast - F.coalesce("stock_qty", F.lit(0)), F.lit(0.0)).alias("shortfall"))
