"""The order batch job against a one-batch-at-a-time brute-force model."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd
import pytest

from sequential_model import simulate, simulate_folder
from conftest import table_folder
from kirana.operators.batches import ShopState, apply_order_batches
from kirana.plans import orders


def _outcome(run):
    decisions = sorted(tuple(r) for r in run.decisions.collect())
    violations = sorted(tuple(r) for r in run.violations.collect())
    stock = {r["product_id"]: r["stock_qty"] for r in run.products.collect()}
    return decisions, violations, stock


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sequential_model(spark, scratch, folder):
    run = orders.run_order_batches(spark, table_folder(folder), scratch)
    decisions, violations, stock = _outcome(run)
    exp_decisions, exp_violations, exp_stock = simulate_folder(table_folder(folder))
    assert decisions == sorted(exp_decisions)
    assert violations == sorted(exp_violations)
    assert stock == exp_stock


def test_chunked_running_sums_give_the_same_outcome(spark, scratch):
    folder = table_folder("sf0.001")
    whole = _outcome(orders.run_order_batches(spark, folder, f"{scratch}/a"))
    chunked = _outcome(orders.run_order_batches(spark, folder, f"{scratch}/b", chunk_rows=2))
    assert whole == chunked


T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def _money(x):
    return decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


def _scenario():
    """Batches that depend on each other through stock, order ids and lines."""
    buyers = pd.DataFrame({"customer_id": [1, 2], "first_name": ["A", "B"], "last_name": ["X", "Y"],
                           "email": ["a@x", "b@x"], "city": ["Pune", "Goa"], "state": ["MH", "GA"],
                           "join_date": [dt.date(2024, 1, 1)] * 2, "is_premium": [True, None]})
    products = pd.DataFrame({"product_id": [10, 11, 12], "product_name": ["p", "q", "r"], "category": ["c"] * 3,
                             "brand": ["b"] * 3, "unit_price": [_money("10")] * 3, "stock_qty": [5, 3, 100]})
    purchases = pd.DataFrame({"order_id": [100], "customer_id": [1], "order_date": [dt.date(2024, 5, 1)],
                              "status": ["Delivered"], "total_amount": [_money("10")]})
    purchase_lines = pd.DataFrame({"item_id": [1000], "order_id": [100], "product_id": [12], "quantity": [1],
                                   "unit_price": [_money("10")], "discount_pct": [None]})
    o = []
    li = []

    def order(batch, oid, minutes, customer=1, status="Pending", total="5"):
        o.append((batch, oid, customer, dt.date(2025, 1, 1), status, _money(total), T0 + dt.timedelta(minutes=minutes)))

    def line(batch, item, oid, product, qty, minutes, discount=None):
        li.append((batch, item, oid, product, qty, _money("10"), discount, T0 + dt.timedelta(minutes=minutes)))

    # 1 and 2 each fit the stock of product 10 (5) but not together: 1 applies, 2 is refused.
    order(1, 201, 0); line(1, 2001, 201, 10, 3, 0)
    order(2, 202, 10); line(2, 2002, 202, 10, 3, 10)
    # 3 is refused (unknown customer), so 4 may reuse its order id and applies.
    order(3, 203, 20, customer=99); line(3, 2003, 203, 11, 1, 20)
    order(4, 203, 30); line(4, 2004, 203, 11, 1, 30)
    # 5 adds order 205; 6 (later) adds a line for it: fine once 5 applied.
    order(5, 205, 40); line(5, 2005, 205, 12, 1, 40)
    line(6, 2006, 205, 12, 1, 50)
    # 8 adds order 208 but arrives after 7, whose line points at 208: refused.
    line(7, 2007, 208, 12, 1, 60)
    order(8, 208, 70); line(8, 2008, 208, 12, 1, 70)
    # 9 takes the rest of product 11 (3 - 1 = 2) and applies; 10 then oversells.
    order(9, 209, 80); line(9, 2009, 209, 11, 2, 80)
    order(10, 210, 90); line(10, 2010, 210, 11, 1, 90)
    # 11 repeats an order id of 1 (applied): refused.  12 repeats 2's (refused): applies.
    order(11, 201, 100); line(11, 2011, 201, 12, 1, 100)
    order(12, 202, 110); line(12, 2012, 202, 12, 1, 110)
    # 13 reuses item id 2001 (applied in 1): refused.  14: bad discount and status.
    order(13, 213, 120); line(13, 2001, 213, 12, 1, 120)
    order(14, 214, 130, status="Returned"); line(14, 2014, 214, 12, 1, 130, discount=_money("120"))
    # 15 arrives late: received before 1, so it is taken first and gets product 10's stock.
    order(15, 215, -30); line(15, 2015, 215, 10, 2, -30)
    order_intake = pd.DataFrame(o, columns=["batch_id", "order_id", "customer_id", "order_date", "status",
                                            "total_amount", "received_at"])
    line_intake = pd.DataFrame(li, columns=["batch_id", "item_id", "order_id", "product_id", "quantity",
                                            "unit_price", "discount_pct", "received_at"])
    return dict(order_intake=order_intake, line_intake=line_intake, purchases=purchases,
                purchase_lines=purchase_lines, products=products, buyers=buyers)


SCHEMAS = {
    "buyers": "customer_id bigint, first_name string, last_name string, email string, city string, state string, "
              "join_date date, is_premium boolean",
    "products": "product_id bigint, product_name string, category string, brand string, unit_price decimal(10,2), "
                "stock_qty int",
    "purchases": "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)",
    "purchase_lines": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
                      "discount_pct decimal(5,2)",
    "order_intake": "batch_id bigint, order_id bigint, customer_id bigint, order_date date, status string, "
                    "total_amount decimal(12,2), received_at timestamp",
    "line_intake": "batch_id bigint, item_id bigint, order_id bigint, product_id bigint, quantity int, "
                   "unit_price decimal(10,2), discount_pct decimal(5,2), received_at timestamp",
}


def _plain(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (decimal.Decimal, dt.date)):
        return v.item()
    return v


def _frames(spark, tables):
    return {name: spark.createDataFrame([tuple(_plain(v) for v in row) for row in df.astype(object).values.tolist()],
                                        SCHEMAS[name])
            for name, df in tables.items()}


@pytest.mark.parametrize("chunk_rows", [100_000, 3])
def test_dependent_batches(spark, scratch, chunk_rows):
    tables = _scenario()
    f = _frames(spark, tables)
    state = ShopState(buyers=f["buyers"], purchases=f["purchases"], purchase_lines=f["purchase_lines"],
                      products=f["products"])
    run = apply_order_batches(f["order_intake"], f["line_intake"], state, f"{scratch}/w", chunk_rows)
    decisions, violations, stock = _outcome(run)
    exp_decisions, exp_violations, exp_stock = simulate(**tables)
    assert decisions == sorted(exp_decisions)
    assert violations == sorted(exp_violations)
    assert stock == exp_stock
    applied = {d[0] for d in decisions if d[1]}
    assert applied == {15, 1, 4, 5, 6, 8, 9, 12}
    assert run.purchases.count() == 1 + 7
    assert run.purchase_lines.count() == 1 + 8


def test_long_chain_of_batches_reads_less_each_round(spark, scratch):
    # Made-up batches: each adds an order and a line for the order of the batch before it, so each
    # can be decided only after that one.  Batch 6 asks for more than is in stock, and all after it fall.
    tables = _scenario()
    orders_in = [(b, 300 + b, 1, dt.date(2025, 1, 1), "Pending", _money("5"), T0 + dt.timedelta(minutes=b)) for b in range(1, 11)]
    lines_in = [(b, 3000 + b, 300 + b - 1 if b > 1 else 301, 12, 200 if b == 6 else 1, _money("10"), None,
                 T0 + dt.timedelta(minutes=b)) for b in range(1, 11)]
    tables["order_intake"] = pd.DataFrame(orders_in, columns=tables["order_intake"].columns)
    tables["line_intake"] = pd.DataFrame(lines_in, columns=tables["line_intake"].columns)
    f = _frames(spark, tables)
    run = apply_order_batches(f["order_intake"], f["line_intake"],
                              ShopState(f["buyers"], f["purchases"], f["purchase_lines"], f["products"]), f"{scratch}/w")
    decisions, violations, stock = _outcome(run)
    exp_decisions, exp_violations, exp_stock = simulate(**tables)
    assert (decisions, violations, stock) == (sorted(exp_decisions), sorted(exp_violations), exp_stock)
    assert [d[1] for d in decisions] == [True] * 5 + [False] * 5
    read = [spark.read.parquet(f"{scratch}/w/order-events{f'-{r}' if r else ''}").count() for r in range(run.rounds)]
    assert run.rounds > 3 and all(later < earlier for earlier, later in zip(read, read[1:]))


def test_known_orders_are_read_once_for_orders_and_lines(spark, scratch):
    frames = _frames(spark, _scenario())
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    known = frames["purchases"]
    state = ShopState(buyers=frames["buyers"], purchases=known.mapInArrow(counted, known.schema),
                      purchase_lines=frames["purchase_lines"], products=frames["products"])
    apply_order_batches(frames["order_intake"], frames["line_intake"], state, f"{scratch}/once")
    assert read.value == known.count()
