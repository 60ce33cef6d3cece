"""As-of join, stored distinct counts and the difference of table versions, against plain loops."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from kirana.operators.asof import last_before
from kirana.operators.distinct_counts import add_days, distinct_in_spans
from kirana.operators.versions import apply_changes, version_changes


def test_last_before_equals_a_plain_loop(spark):
    rng = random.Random(4)
    pick = lambda: rng.choice([1, 1, 1, 2, 3, 4, None])  # one user holds nearly half of the rows
    when = lambda: rng.choice([None, *range(40), *range(40)])
    asked = [(i, pick(), when(), "own") for i in range(300)] + [(7, 1, 20, "own")] * 2
    known = [(i, pick(), when()) for i in range(300)]
    rows = spark.createDataFrame(asked, "id long, user long, t long, match string").withColumnRenamed("match", "note").repartition(3)
    others = spark.createDataFrame(known, "id long, user long, t long").repartition(5)
    for chunk in (10, 100_000):
        got = last_before(rows, others, "user", "t", "id", chunk_rows=chunk).collect()
        plain = []
        for i, user, t, note in asked:
            before = [(s, k) for k, u, s in known if None not in (user, t, s) and u == user and s < t]
            plain.append((i, user, t, note, max(before)[1] if before else None))
        assert Counter((r.id, r.user, r.t, r.note, r.match.id if r.match else None) for r in got) == Counter(plain)


def test_distinct_counts_grow_by_days(spark, scratch):
    day = lambda n: datetime.date(2024, 2, 20) + datetime.timedelta(days=n)
    rows = [(day(d), buyer) for d in (0, 1, 5, 12) for buyer in range(d * 40, d * 40 + 100)] * 2 + [(None, 5)]
    df = spark.createDataFrame(rows, "day date, buyer long")
    add_days(df.where(df["day"] <= day(1)), "day", "buyer", f"{scratch}/store")
    add_days(df.where(df["day"] > day(1)), "day", "buyer", f"{scratch}/store")
    add_days(df.where(df["day"] == day(5)), "day", "buyer", f"{scratch}/store")  # a day summed up again changes nothing
    got = {r.day: (r.one, r.week) for r in distinct_in_spans(spark, f"{scratch}/store", {"one": 1, "week": 7}).collect()}
    assert set(got) == {day(0), day(1), day(5), day(12)}
    for end, found in got.items():
        for count, span in zip(found, (1, 7)):
            exact = len({b for d, b in rows if d and end - datetime.timedelta(days=span) < d <= end})
            assert abs(count - exact) <= max(1, 0.05 * exact)


def test_changes_turn_the_old_version_into_the_new(spark, scratch):
    old = [(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "c", 3), (4, "d", 4), (None, "n", 0), (6, "x", 1), (6, "y", 2)]
    new = [(1, "a", 1), (2, "b", 2), (3, "c", 3), (5, "e", 5), (None, "m", 0), (6, "y", 1), (6, "x", 2)]
    schema = "k long, name string, n int"
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {r.k: (r.removed, r.added, r.changed_columns) for r in version_changes(before, after, "k", scratch).collect()}
    # Key 6 keeps its sets of values although its rows differ.
    assert got == {1: (1, 0, ""), 2: (1, 1, "n"), 4: (1, 0, None), 5: (0, 1, None), None: (1, 1, "name"), 6: (2, 2, "")}
    applied = apply_changes(before, spark.read.parquet(f"{scratch}/changes"))
    assert Counter(map(tuple, applied.collect())) == Counter(new)
