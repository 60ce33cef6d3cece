"""Constraint checks and intake validation on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.operators import constraints as K
from kirana.sources.tables import BUYERS, PURCHASE_LINES, PURCHASES

BUYER_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, city string, state string, "
                "join_date date, is_premium boolean")
D = dt.date(2024, 1, 1)


def _buyers(spark):
    # Made-up people and addresses for the test.
    return spark.createDataFrame([(1, "Asha", "Rao", "asha@example.com", "Pune", "Maharashtra", D, True),
                                  (2, "Ravi", "Iyer", "Ravi@Example.com", "Goa", "Goa", D, None)], BUYER_SCHEMA)


def _signups(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, " + BUYER_SCHEMA + ", received_at timestamp")


def test_check_helpers(spark):
    lines = spark.createDataFrame([(1, 10, 100, 0, Decimal(5), None), (1, 10, 100, 2, Decimal(-1), Decimal(120)),
                                   (None, 11, 101, 1, Decimal(5), Decimal(50))],
                                  "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                  "unit_price decimal(10,2), discount_pct decimal(5,2)")
    keys = {(r["key_value"], r["row_count"]) for r in K.key_violations(lines, "l", "item_id").collect()}
    assert keys == {(None, 1), (1, 2)}
    rules = {r["rule"]: r["violations"] for r in K.rule_counts(lines, "l", {
        "q": F.col("quantity") > 0, "p": F.col("unit_price") > 0, "d": F.col("discount_pct").between(0, 100)}).collect()}
    assert rules == {"q": 1, "p": 1, "d": 1}
    assert K.count_rows_with_bad_key(lines, "item_id").first()[0] == 3
    nulls = {r["column_name"]: r["null_rows"] for r in K.null_counts(lines, "l", PURCHASE_LINES.required).collect()}
    assert nulls["item_id"] == 1 and nulls["quantity"] == 0


def test_defaults_fill_only_omitted_columns(spark):
    present = spark.createDataFrame([(1, None), (2, "Shipped")], "order_id bigint, status string")
    assert K.apply_defaults(present, PURCHASES).collect() == present.collect()
    omitted = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    assert [r["status"] for r in K.apply_defaults(omitted, PURCHASES).collect()] == ["Pending", "Pending"]
    buyers = K.apply_defaults(spark.createDataFrame([(1,)], "customer_id bigint"), BUYERS)
    assert buyers.first()["is_premium"] is False
    lines = K.apply_defaults(spark.createDataFrame([(1,)], "item_id bigint"), PURCHASE_LINES)
    assert str(lines.first()["discount_pct"]) == "0.00"
    assert dict(lines.dtypes)["discount_pct"] == "decimal(5,2)"


def test_lengths_count_code_points(spark):
    df = spark.createDataFrame([("é" * 50,), ("é" * 51,), (" " * 51,), (None,)], "first_name string")
    assert K.length_counts(df, "t", [("first_name", 50)]).first()["too_long"] == 2
