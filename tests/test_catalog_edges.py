"""Catalog cleaning on small hand-built listings, including awkward rows."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from kirana.operators import imputation, profiling
from kirana.plans import catalog
from kirana.sources.csv import read_csv_text, write_csv

COLUMNS = ["listing_code", "title", "category", "initial_price", "final_price", "discount", "rating",
           "ratings_count", "what_customers_said", "seller_name", "videos", "seller_information", "variations",
           "currency", "captured_at"]


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def _row(code, **kw):
    base = dict(listing_code=code, title="Kurta", category="Women", initial_price="1299", final_price="999",
                discount="20", rating="4.0", ratings_count="12", what_customers_said="nice",
                seller_name="Shop", videos="[]", seller_information="{}", variations="[]",
                currency="INR", captured_at="2024-05-01 10:00:00")
    base.update(kw)
    return tuple(base[c] for c in COLUMNS)


def test_missing_tokens_are_exact(spark):
    rows = [_row("a", title="NA"), _row("b", title=" NA"), _row("c", title="Not Available"),
            _row("d", title=""), _row("e", title=None), _row("f", title="n/a"), _row("g", title="NaN ")]
    typed = catalog.type_catalog(_raw(spark, rows))
    got = dict(typed.select("listing_code", "title").collect())
    assert got == {"a": None, "b": " NA", "c": "Not Available", "d": None, "e": None, "f": None, "g": "NaN "}


def test_numbers_parse_and_nan_is_missing(spark):
    rows = [_row("a", initial_price="1299.0", ratings_count="1299.0"), _row("b", initial_price="NaN", ratings_count="-NaN"),
            _row("c", rating="4", ratings_count="9000000000000"), _row("d", rating="abc", ratings_count="7.5")]
    typed = catalog.type_catalog(_raw(spark, rows)).select("listing_code", "initial_price", "rating", "ratings_count")
    got = {r[0]: tuple(r[1:]) for r in typed.collect()}
    assert got["a"] == (1299.0, 4.0, 1299)
    assert got["b"] == (None, 4.0, None)
    assert got["c"] == (1299.0, 4.0, 9000000000000)
    assert got["d"] == (1299.0, None, None)
    totals = catalog.with_total_amount(typed).where("listing_code = 'c'").first()["total_amount"]
    assert totals == 1299.0 * 9000000000000


def test_median_even_odd_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "d double")
    assert imputation.exact_median(df, "d") == 2.5
    assert imputation.exact_median(df.where("d <> 10"), "d") == 2.0
    assert imputation.exact_median(df.where("d is null"), "d") is None


def test_banded_median_matches_direct_median(spark):
    rng = random.Random(7)
    values = [(float(rng.randint(0, 5000)),) for _ in range(3001)] + [(42.0,)] * 500
    df = spark.createDataFrame(values, "d double")
    direct = imputation.exact_median(df, "d")
    banded = imputation.exact_median(df, "d", band_values=10)
    ordered = sorted(v for (v,) in values)
    n = len(ordered)
    expected = (ordered[(n - 1) // 2] + ordered[n // 2]) / 2
    assert direct == banded == expected
    even = df.union(spark.createDataFrame([(99999.0,)], "d double"))
    ordered = sorted(ordered + [99999.0])
    assert imputation.exact_median(even, "d", band_values=10) == (ordered[1750] + ordered[1751]) / 2


def test_approx_median_rank_error(spark):
    rng = random.Random(3)
    values = sorted(rng.random() * 1000 for _ in range(20000))
    df = spark.createDataFrame([(v,) for v in values], "d double")
    m = imputation.approx_median(df, "d", relative_error=0.001).first()[0]
    below = sum(1 for v in values if v < m)
    above = sum(1 for v in values if v > m)
    n = len(values)
    assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n
    assert m in set(values)


def test_cleaning_fills_and_keeps_rows(spark):
    rows = [_row("a", discount="NA", seller_name=None), _row("a", discount="NA", seller_name=None),
            _row("b", discount="10"), _row("c", discount="30", videos="N/A"), _row("d", discount=None)]
    job = catalog.clean_catalog_job(_raw(spark, rows))
    cleaned = job.cleaned
    assert cleaned.count() == 5
    assert cleaned.columns == COLUMNS + ["total_amount"]
    assert job.discount_median == 20.0
    got = {r["listing_code"]: r for r in cleaned.collect()}
    assert got["a"]["discount"] == 20.0 and got["a"]["seller_name"] == "Not Available"
    assert got["c"]["videos"] == "Not Available"
    assert got["b"]["discount"] == 10.0
    # two rows equal only after filling count as one repeat
    assert job.duplicate_rows == 1
    assert cleaned.dropDuplicates().count() == 4


def test_all_missing_discount_stays_missing(spark):
    rows = [_row("a", discount="NA"), _row("b", discount=None)]
    typed = catalog.type_catalog(_raw(spark, rows))
    assert imputation.exact_median(typed, "discount") is None
    filled = catalog.fill_catalog(typed, None)
    assert filled.where("discount is null").count() == 2
    report = {r["column_name"]: r for r in catalog.profile_report(typed, None).collect()}
    assert report["discount"]["missing_after"] == 2
    assert report["videos"]["missing_after"] == 0


def test_profile_of_empty_table(spark):
    empty = _raw(spark, [])
    assert profiling.shape(empty).first() == (0, 15)
    assert profiling.duplicate_count(empty).first()[0] == 0
    assert {r["missing"] for r in profiling.missing_counts(empty).collect()} == {0}


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up review text for the test: commas, doubled quotes, line breaks, edge spaces, emoji.
    awkward = ['good, "really" good', "line one\nline two\r\nline three", "  padded  ", "emoji \U0001F600 é ñ",
               '"', "ends with quote\"", "", None, "NA", "a\\b", "#N/A"]
    rows = [_row(f"x{i}", what_customers_said=t, title=t) for i, t in enumerate(awkward)]
    raw = _raw(spark, rows)
    path = os.path.join(scratch, "csv")
    write_csv(raw, path)
    back = read_csv_text(spark, path, COLUMNS)
    assert back.count() == len(rows)
    typed_back = {r["listing_code"]: r["what_customers_said"] for r in catalog.type_catalog(back).collect()}
    typed_orig = {r["listing_code"]: r["what_customers_said"] for r in catalog.type_catalog(raw).collect()}
    assert typed_back == typed_orig


def test_well_rated_keeps_exactly_four(spark):
    rows = [_row("a", rating="4"), _row("b", rating="4.0"), _row("c", rating="3.99"), _row("d", rating="NaN"),
            _row("e", rating=None), _row("f", rating="5")]
    typed = catalog.type_catalog(_raw(spark, rows))
    kept = typed.where(F.col("rating") >= catalog.WELL_RATED_AT_LEAST).select("listing_code").collect()
    assert sorted(r[0] for r in kept) == ["a", "b", "f"]


def test_preview_order_and_rank(spark):
    rows = [_row("b"), _row("a", captured_at="2024-05-02 00:00:00"), _row("a"), _row(None), _row("c"), _row("d")]
    job = catalog.clean_catalog_job(_raw(spark, rows))
    top = catalog.preview(job.cleaned).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["listing_code"] for r in top] == [None, "a", "a", "b", "c"]
    assert not math.isnan(top[1]["total_amount"])
