"""How many different buyers order in a day, week, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators.distinct_counts import add_days, distinct_in_spans
from kirana.session import scratch_dir
from kirana.sources.tables import read_table

SPANS = {"active_1": 1, "active_7": 7, "active_30": 30, "active_365": 365}


def active_buyers(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """For every day with orders, about how many different buyers ordered in the spans that end with it.
    Daily summaries are kept in ``store``, to which later days can be added by themselves."""
    store = store or scratch_dir(spark, "daily-buyers")
    add_days(read_table(spark, folder, "purchases"), "order_date", "customer_id", store)
    return distinct_in_spans(spark, store, SPANS)
