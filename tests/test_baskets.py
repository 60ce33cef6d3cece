"""Products bought together and revenue by category, on orders with known answers."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from conftest import duck_for, table_folder
from kirana.operators import pairs
from kirana.operators.pairs import pair_counts
from kirana.plans import baskets, reports


def test_pairs_with_one_very_large_order(spark):
    orders = {1: list(range(2300)), 2: [5, 3, 3, 9], 3: [3], 4: [9, 5], 5: [5, None]}
    rows = [(o, p) for o, items in orders.items() for p in items] + [(None, 1), (None, 2)]
    got = pair_counts(spark.createDataFrame(rows, "o long, p long").repartition(4), "o", "p", piece=400)
    expected = Counter(pair for items in orders.values() for pair in combinations(sorted({p for p in items if p is not None}), 2))
    assert got.count() == len(expected)
    found = {(r.item_a, r.item_b): (r.together, r.groups_a, r.groups_b) for r in got.where("together > 1 OR item_b < 12").collect()}
    held = Counter(p for items in orders.values() for p in set(items))
    assert found == {(a, b): (n, held[a], held[b]) for (a, b), n in expected.items() if n > 1 or b < 12}
    assert found[(5, 9)] == (3, 4, 3)


def test_tasks_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TASK_ROWS", 500)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.range(6000).selectExpr("id DIV 4 AS o", "id AS p")
    got = pair_counts(rows, "o", "p")
    assert got.count() == 1500 * 6 and got.where("together != 1 OR groups_a != 1 OR groups_b != 1").isEmpty()
    assert len(got.inputFiles()) > 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_totals_are_divided_by_worth(spark):
    totals = spark.createDataFrame([(1, 90.0), (1, 90.0), (2, 50.0), (3, 7.0), (None, 4.0)], "k long, total double")
    parts = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (1, "b", 4.0), (1, None, 3.0), (2, "a", 0.0), (9, "a", 5.0)], "k long, part string, worth double")
    shares = baskets.divide_totals(totals, parts, "k", "total", "part", "worth").groupBy("part").sum("share")
    assert {r[0]: r[1] for r in shares.collect()} == pytest.approx({"a": 40.0, "b": 80.0, None: 60.0 + 50.0 + 7.0 + 4.0})


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_category_revenue_adds_up(spark, name):
    folder = table_folder(name)
    got = {r.category: r.revenue for r in baskets.delivered_revenue_by_category(spark, folder).collect()}
    assert got == pytest.approx(dict(duck_for(folder).sql(baskets.DELIVERED_REVENUE_BY_CATEGORY_SQL).fetchall()))
    assert sum(got.values()) == pytest.approx(float(reports.delivered_revenue(spark, folder).first()[0]))
