"""Dense positions and chunked running sums against plain Python."""

from __future__ import annotations

import random

import pytest

from kirana.operators.sequencing import dense_positions, exclusive_running_sums


def test_dense_positions_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r["id"]: r["pos"] for r in dense_positions(df, ["t", "id"], ranges=7).collect()}
    expected = {id_: p for p, (t, id_) in enumerate(sorted((t, i) for i, t in rows))}
    assert got == expected


@pytest.mark.parametrize("chunk_rows", [4, 1000, 1])
def test_exclusive_running_sums(spark, chunk_rows):
    from pyspark.sql import functions as F
    rng = random.Random(2)
    # key 0 is hot: it holds about a third of the rows
    rows = [(0 if rng.random() < 0.33 else rng.randint(1, 9), p, rng.randint(-3, 9)) for p in range(300)]
    df = spark.createDataFrame(rows, "k long, pos long, v long")
    out = exclusive_running_sums(df, "k", "pos", {"s": F.col("v"), "c": F.lit(1)}, chunk_rows)
    got = {(r["k"], r["pos"]): (r["s_before"], r["c_before"]) for r in out.collect()}
    expected = {}
    for k, p, _ in rows:
        earlier = [v for k2, p2, v in rows if k2 == k and p2 < p]
        expected[(k, p)] = (sum(earlier), len(earlier))
    assert got == expected
