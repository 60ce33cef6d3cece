"""The nightly load and the signup append against plain loops, and the restock forecast."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import table_folder
from kirana.operators.first_come import later_claims
from kirana.plans import nightly, restock


def _one_by_one(rows, keys):
    """Row numbers taken in order of receipt; a taken row's values are gone for the others."""
    gone, taken = set(), []
    for i, r in rows.sort_values(["received_at", "batch_id"], kind="stable").iterrows():
        values = {(k, f(r)) for k, f in keys.items()}
        if not values & gone:
            gone |= values
            taken.append(i)
    return taken


def _accepted(spark, query, folder, table):
    """The rows of ``table`` that ``query`` accepts (those it accepts have an id of their own in their batch)."""
    key = "customer_id" if table == "buyer_signups" else "product_id"
    good = {(r["batch_id"], r[key]) for r in query(spark, folder).where("accepted").collect()}
    rows = pd.read_parquet(f"{folder}/{table}.parquet")
    return rows[[(b, k) in good for b, k in zip(rows.batch_id, rows[key])]]


SIGNUP_KEYS = {"customer_id": lambda r: r.customer_id, "email": lambda r: r.email.lower()}


def test_chain_of_claims_is_settled_in_order(spark):
    # Made-up signups: 2 loses to 1, so 3 (which shares only with 2) is taken, and 4 loses to 3.
    rows = [(1, 10, "a"), (2, 10, "b"), (3, 11, "b"), (4, 11, "c"), (5, 12, "c"), (6, 13, None), (7, 14, None)]
    df = spark.createDataFrame(rows, "batch int, id int, email string")
    late = later_claims(df, ["batch"], ["batch"], {"id": F.col("id"), "email": F.col("email")})
    assert sorted(r["batch"] for r in late.collect()) == [2, 4]
    assert later_claims(df.where("batch = 1"), ["batch"], ["batch"], {"id": F.col("id")}).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_month(spark, name):
    rows = restock.restock_forecast(spark, table_folder(name)).toPandas()
    assert len(rows) == len(pd.read_parquet(f"{table_folder(name)}/products.parquet"))
    assert (rows.forecast - rows.actual).abs().sum() < 0.8 * (rows.previous - rows.actual).abs().sum()
    assert ((rows.forecast - rows.stock_qty).clip(lower=0) - rows.shortfall).abs().max() < 1e-9


def test_forecast_uses_earlier_orders_only(spark, scratch):
    # Made-up orders: product 1 sold 4 last month, product 2 sold 12; nothing is known of the year before.
    day = dt.date(2024, 12, 1)
    orders = [(1, day - dt.timedelta(1)), (1, day - dt.timedelta(1)), (2, day - dt.timedelta(31)), (3, day), (4, day + dt.timedelta(31))]
    lines = [(1, 1, 4), (2, 2, 12), (3, 1, 5), (4, 1, 7), (99, 1, 50)]

    def forecast(kept, label):
        folder = f"{scratch}/{label}"
        spark.createDataFrame([o for o in orders if kept(o)], "order_id bigint, order_date date").write.parquet(f"{folder}/purchases.parquet")
        spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int").write.parquet(f"{folder}/purchase_lines.parquet")
        spark.createDataFrame([(1, 1), (2, 20), (3, 0)], "product_id bigint, stock_qty int").write.parquet(f"{folder}/products.parquet")
        return sorted(tuple(r) for r in restock.restock_forecast(spark, folder, day).collect())

    assert forecast(lambda o: True, "all") == [(1, 1, 4, 4.0, 5, 3.0), (2, 20, 12, 12.0, 0, 0.0), (3, 0, 0, 0.0, 0, 0.0)]
    assert forecast(lambda o: o[1] < day, "early") == [(1, 1, 4, 4.0, 0, 3.0), (2, 20, 12, 12.0, 0, 0.0), (3, 0, 0, 0.0, 0, 0.0)]
    assert forecast(lambda o: False, "none") == [(1, 1, 0, 0.0, 0, 0.0), (2, 20, 0, 0.0, 0, 0.0), (3, 0, 0, 0.0, 0, 0.0)]
