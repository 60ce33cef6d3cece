"""One consistent shop from broken exports, on rows whose verdicts are known."""

from __future__ import annotations

import datetime
from decimal import Decimal

from conftest import table_folder
from kirana.plans.consistency import IN_ORDER, enforce
from kirana.sources.tables import BUYERS, PRODUCTS, PURCHASE_LINES, PURCHASES, read_table

DAY = datetime.date(2024, 5, 1)


def _tables(spark, buyers, products, orders, lines) -> dict:
    schema = lambda spec: ", ".join(f"{c} {t}" for c, t in spec.columns)
    rows = {
        "buyers": [(i, "Asha", name, mail, "Pune", "Maharashtra", DAY, None) for i, name, mail in buyers],
        "products": [(i, "Lamp", "Home", "Dia", Decimal(price), stock) for i, price, stock in products],
        "purchases": [(i, buyer, DAY, status, Decimal(total)) for i, buyer, status, total in orders],
        "purchase_lines": [(i, order, product, n, Decimal("5"), off if off is None else Decimal(off)) for i, order, product, n, off in lines]}
    return {spec.name: spark.createDataFrame(rows[spec.name], schema(spec)) for spec in (BUYERS, PRODUCTS, PURCHASES, PURCHASE_LINES)}


def _reasons(done, table) -> dict:
    spec = {s.name: s for s in IN_ORDER}[table]
    return {r[spec.key]: r["reasons"] for r in done[f"{table}:judged"].collect()}


def test_refusals_travel_down_the_references(spark, scratch):
    tables = _tables(
        spark,
        # Made-up people: 2 shares an address with 1; 4 would share one with 3, but 3 breaks a rule of its own.
        buyers=[(1, "Rao", "A@x.in"), (2, "Rao", "a@X.in"), (3, "R" * 51, "b@x.in"), (4, "Rao", "b@x.in"), (1, "Rao", "A@x.in")],
        products=[(10, "9.99", 0), (11, "0", 3), (12, "1", -1)],
        orders=[(100, 1, "Shipped", "5"), (101, 2, "Shipped", "5"), (102, 3, "Pending", "5"), (103, 4, "pending", "5"), (104, 4, "Delivered", "-1"),
                (105, 99, "Delivered", "1"), (106, 4, "Delivered", "0")],
        lines=[(1000, 100, 10, 1, None), (1001, 100, 11, 1, "0"), (1002, 101, 10, 1, "100"), (1003, 106, 10, 0, "101"), (1004, 777, 12, 2, None)])
    done = enforce(tables, f"{scratch}/shop")
    assert _reasons(done, "buyers") == {1: None, 2: "email", 3: "length", 4: None}
    assert _reasons(done, "products") == {10: None, 11: "unit_price", 12: "stock_qty"}
    assert _reasons(done, "purchases") == {100: None, 101: "customer_id_missing", 102: "customer_id_missing", 103: "status",
                                           104: "total_amount", 105: "customer_id_missing", 106: None}
    assert _reasons(done, "purchase_lines") == {1000: None, 1001: "product_id_missing", 1002: "order_id_missing", 1003: "discount_pct,quantity",
                                                1004: "order_id_missing,product_id_missing"}
    assert {r.customer_id: r.copies for r in done["buyers:judged"].collect()} == {1: 2, 2: 1, 3: 1, 4: 1}


def test_of_different_rows_with_one_key_one_stays(spark, scratch):
    tables = _tables(spark, [(1, "Rao", "a@x.in"), (1, "Roy", "b@x.in"), (2, "Iyer", None), (None, "Sen", "c@x.in")], [], [], [])
    done = enforce(tables, f"{scratch}/shop")
    assert sorted(r.reasons or "" for r in done["buyers:judged"].collect()) == ["", "key", "not_null", "not_null"]
    assert done["buyers"].count() == 1


def test_a_consistent_shop_stays_as_it_is(spark, scratch):
    for name in ("sf0.001", "odd"):
        first = enforce({s.name: read_table(spark, table_folder(name), s.name) for s in IN_ORDER}, f"{scratch}/{name}")
        again = enforce({s.name: first[s.name] for s in IN_ORDER}, f"{scratch}/{name}-again")
        for spec in IN_ORDER:
            assert again[f"{spec.name}:judged"].where("NOT kept OR copies > 1").count() == 0
            assert again[spec.name].exceptAll(first[spec.name]).count() == 0
            assert again[spec.name].count() == first[spec.name].count() > 0
