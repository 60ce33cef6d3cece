"""Type checks of raw exports, dated order entry, and products that batches oversold."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import canon, duck_for, table_folder
from kirana.plans import entry, exports, orders

# (declared type, text, value; None where the text does not fit)
FIELDS = [
    ("bigint", "2.0", 2), ("bigint", " 1.2E+04 ", 12000), ("bigint", "1.5", None), ("bigint", "9223372036854775807", 2**63 - 1),
    ("bigint", "9223372036854775808", None), ("bigint", "1E-30", None), ("bigint", "1,200", None), ("bigint", "12\n", None),
    ("int", "2147483648", None), ("int", "-3", -3), ("int", "5.", 5), ("int", " ", None),
    ("decimal(10,2)", ".99", Decimal("0.99")), ("decimal(10,2)", "0.125", Decimal("0.13")), ("decimal(10,2)", "-0.125", Decimal("-0.13")),
    ("decimal(10,2)", "99999999.994", Decimal("99999999.99")), ("decimal(10,2)", "99999999.995", None), ("decimal(10,2)", "Rs 5", None),
    ("decimal(5,2)", "1000", None), ("number", "1e3", 1000.0), ("number", "Infinity", None), ("number", "5d", None),
    ("date", "2024-02-29", datetime.date(2024, 2, 29)), ("date", "2023-02-29", None), ("date", "2024-2-9", None),
    ("timestamp", "2024-03-31 02:30:00", datetime.datetime(2024, 3, 31, 2, 30)), ("timestamp", "2024-03-31 24:00:00", None),
    ("timestamp", "2024-03-31", None),
]


def test_text_fits_its_type_or_counts_as_misfit(spark):
    raw = spark.createDataFrame([tuple(text for _, text, _ in FIELDS), ("NA",) * len(FIELDS), (None,) * len(FIELDS)],
                                ", ".join(f"c{i} string" for i in range(len(FIELDS))))
    types = {f"c{i}": t for i, (t, _, _) in enumerate(FIELDS)}
    values = raw.limit(1).select(*[exports.typed_value(c, t).alias(c) for c, t in types.items()]).first()
    assert list(values) == [value for _, _, value in FIELDS]
    counts = {r.column_name: (r.present, r.misfits) for r in exports.count_misfits(raw, "t", types).collect()}
    assert counts == {f"c{i}": (1, int(value is None)) for i, (_, _, value) in enumerate(FIELDS)}


def test_typed_rows_and_misfits_add_up(spark, scratch):
    folder = table_folder("sf0.001")
    counts = exports.check_declared_types(spark, folder, f"{scratch}/out")
    aside = spark.read.parquet(f"{scratch}/out/misfits")
    assert counts.count() == 12
    assert counts.agg(F.sum("misfits")).first()[0] == aside.count() > 0
    partner = aside.where("table_name = 'partner_lines'").select("row_key").distinct().count()
    stored = spark.read.parquet(f"{scratch}/out/partner_lines")
    assert stored.count() + partner == spark.read.parquet(f"{folder}/partner_lines.parquet").count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_entered_orders_match_sql(spark, scratch, name):
    folder = table_folder(name)
    got = entry.enter_orders_as_of(spark, folder, out_dir=f"{scratch}/{name}")
    assert canon(got.collect()) == canon(duck_for(folder).sql(entry.ENTERED_ORDERS_SQL).fetchall())
    before = spark.read.parquet(f"{folder}/purchases.parquet").count()
    assert spark.read.parquet(f"{scratch}/{name}/purchases").count() == before + got.count()


def test_every_stock_refusal_names_its_products(spark):
    folder = table_folder("sf0.001")
    found = orders.oversold_products(spark, folder).cache()
    assert found.where("requested <= stock_qty OR batch_quantity <= stock_left").count() == 0
    short = found.where("batch_id IS NOT NULL").groupBy("batch_id").count()
    refused = orders.refused_batch_violations(spark, folder).where("rule = 'stock'").select("batch_id", "rows")
    assert canon(short.collect()) == canon(refused.collect())
