"""Reports on a shop small enough to work out every answer by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kirana.plans import reports

# The names and addresses are made up for the test.
BUYERS = [(101, "Maharashtra", "2024-01-15"), (102, "Gujarat", "2024-02-20"), (103, "Delhi", "2024-03-10"), (104, "Telangana", "2024-04-05"),
          (105, "Rajasthan", "2024-05-12"), (106, "Tamil Nadu", "2024-06-18"), (107, "Maharashtra", "2024-07-22"), (108, "Kerala", "2024-08-30")]
PRODUCTS = [(201, "Electronics", 1499), (202, "Clothing", 799), (203, "Electronics", 2999), (204, "Clothing", 4599),
            (205, "Electronics", 3499), (206, "Home", 1299), (207, "Electronics", 899), (208, "Home", 599)]
ORDERS = [(1001, 101, "2024-08-01", "Delivered", 4498), (1002, 102, "2024-08-03", "Delivered", 799), (1003, 103, "2024-08-05", "Shipped", 7498),
          (1004, 101, "2024-08-10", "Delivered", 3499), (1005, 104, "2024-08-12", "Cancelled", 2999), (1006, 105, "2024-08-15", "Delivered", 5898),
          (1007, 106, "2024-08-18", "Pending", 1299), (1008, 103, "2024-08-20", "Delivered", 899), (1009, 107, "2024-08-25", "Shipped", 6098),
          (1010, 108, "2024-08-28", "Delivered", 1598)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    day = dt.date.fromisoformat
    tables = {
        "buyers": ([(i, f"First{i}", f"Last{i}", f"{i}@example.org", "Town", state, day(joined), True) for i, state, joined in BUYERS],
                   "customer_id bigint, first_name string, last_name string, email string, city string, state string, join_date date, is_premium boolean"),
        "products": ([(i, f"Thing {i}", category, "Brand", Decimal(price), 100) for i, category, price in PRODUCTS],
                     "product_id bigint, product_name string, category string, brand string, unit_price decimal(10,2), stock_qty int"),
        "purchases": ([(i, buyer, day(date), status, Decimal(total)) for i, buyer, date, status, total in ORDERS],
                      "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report, key, expected", [
    (reports.all_buyers, "customer_id", range(101, 109)),
    (reports.delivered_orders, "order_id", [1001, 1002, 1004, 1006, 1008, 1010]),
    (reports.electronics_over_2000, "product_id", [203, 205]),
    (reports.maharashtra_joiners_2024, "customer_id", [101, 107]),
    (reports.open_orders_in_window, "order_id", [1004, 1006, 1007, 1008, 1009]),
    (reports.joined_in_2024_by_year, "customer_id", range(101, 109)),
    (reports.joined_in_2024_by_range, "customer_id", range(101, 109)),
    (reports.orders_with_buyer_names, "order_id", range(1001, 1011)),
    (reports.buyers_with_orders, "order_id", range(1001, 1011)),
])
def test_rows_found(spark, shop, report, key, expected):
    assert sorted(r[key] for r in report(spark, shop).collect()) == list(expected)


@pytest.mark.parametrize("report, expected", [
    (reports.distinct_categories, {("Electronics",), ("Clothing",), ("Home",)}),
    (reports.count_orders, {(10,)}),
    (reports.delivered_revenue, {(17191,)}),
    (reports.avg_price_by_category, {("Electronics", 2224), ("Clothing", 2699), ("Home", 949)}),
    (reports.categories_avg_over_2000, {("Electronics", 2224), ("Clothing", 2699)}),
    (reports.delivered_vs_not, {(6, 4)}),
])
def test_figures(spark, shop, report, expected):
    assert {tuple(r) for r in report(spark, shop).collect()} == expected


def test_statuses_by_revenue(spark, shop):
    assert [tuple(r) for r in reports.revenue_by_status(spark, shop).collect()] == [
        ("Delivered", 6, 17191), ("Shipped", 2, 13596), ("Cancelled", 1, 2999), ("Pending", 1, 1299)]


def test_price_ranges(spark, shop):
    found = {r["category"]: sorted(v for k, v in r.asDict().items() if k != "category") for r in reports.price_range_by_category(spark, shop).collect()}
    assert found == {"Electronics": [899, 3499], "Clothing": [799, 4599], "Home": [599, 1299]}


def test_price_tiers(spark, shop):
    tiers = {}
    for row in reports.price_tiers(spark, shop).collect():
        price = next(v for v in row if isinstance(v, Decimal))
        tier = next(v for v in row if v in ("Budget", "Mid-Range", "Premium"))
        tiers.setdefault(tier, set()).add(int(price))
    assert tiers == {"Budget": {799, 899, 599}, "Mid-Range": {1499, 2999, 1299}, "Premium": {4599, 3499}}
