"""Medians per group, the two-way layout, hot keys in flags, and the cleaning report."""

from __future__ import annotations

import csv
import glob
import statistics

from pyspark.sql import functions as F

from conftest import table_folder
from kirana.operators import imputation
from kirana.operators.constraints import flag_in_parent, flag_repeated
from kirana.operators.group_medians import fill_group_medians, group_medians
from kirana.plans import catalog, storage
from kirana.sources.tables import read_table


def test_group_medians_are_exact(spark):
    values = {"big": [float(x * 7 % 901) for x in range(901)], "even": [1.0, 2.0, 4.0, 9.0], "one": [5.0], "none": [None], None: [1000.0]}
    rows = [(g, v, None) for g, found in values.items() for v in found]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    got = {(r.whole, r.g): (r.v, r.w) for r in group_medians(df, "g", ["v", "w"], chunk_rows=50).collect()}
    median = lambda found: statistics.median(v for v in found if v is not None)
    expected = {(False, g): (median(values[g]), None) for g in ("big", "even", "one")}
    assert got == expected | {(True, None): (median(v for f in values.values() for v in f), None)}
    filled = fill_group_medians(spark.createDataFrame([("even", None, 1.0), ("none", None, None), ("none", 3.0, None)], "g string, v double, w double"), "g", ["v", "w"])
    assert sorted(tuple(r) for r in filled.collect()) == [("even", 3.0, 1.0), ("none", 3.0, 1.0), ("none", 3.0, 1.0)]


def test_a_search_by_day_or_customer_reads_little(spark, scratch):
    orders = read_table(spark, table_folder("sf0.01"), "purchases")
    parts = storage.two_way_layout(spark, table_folder("sf0.01"), f"{scratch}/laid-out").collect()
    written = spark.read.parquet(f"{scratch}/laid-out").select(*orders.columns)
    assert written.exceptAll(orders).count() == 0 and sum(p.rows for p in parts) == orders.count()
    for column, low, high in (("order_date", "first_day", "last_day"), ("customer_id", "first_customer", "last_customer")):
        for value, own in orders.groupBy(column).count().collect():
            assert sum(p.rows for p in parts if p[low] <= value <= p[high]) - own <= orders.count() / 4


def test_a_key_on_half_the_rows_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    kept = {k: spark.conf.get(k, None) for k in settings}
    rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    parent = spark.range(20_000).select(F.col("id").alias("k"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for flagged, hits in ((flag_in_parent(rows, F.col("k"), parent, F.col("k"), "hit"), 40_000), (flag_repeated(rows, [F.col("k")], "hit"), 30_001)):
            found = flagged.select("k", "pad", "hit")
            assert found.where("hit").count() == hits
            found.write.format("noop").mode("overwrite").save()
            found.collect()
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def _csv(folder: str) -> list[dict]:
    return [row for path in glob.glob(f"{folder}/*.csv") for row in csv.DictReader(open(path))]


def test_cleaning_writes_its_report(spark, scratch, monkeypatch):
    raw = read_table(spark, table_folder("sf0.001"), "fashion_listings")
    job = catalog.clean_catalog_job(raw, f"{scratch}/csv")
    columns = {r["column_name"]: r for r in _csv(f"{scratch}/csv-report/columns")}
    assert len(columns) == len(raw.columns) + 1 and columns["videos"]["missing_after"] == "0" != columns["videos"]["missing_before"]
    assert _csv(f"{scratch}/csv-report/totals") == [{"rows": str(job.rows), "columns": "16", "duplicate_rows": str(job.duplicate_rows),
                                                     "missing_cells": str(job.missing_cells)}]
    # If a fill is left out, the report shows the gaps that it leaves.
    monkeypatch.setattr(imputation, "fill_text", lambda df, columns, value: df)
    broken = {r.column_name: r for r in catalog.profile_report(catalog.type_catalog(raw), 10.0).collect()}
    assert broken["videos"].missing_after == broken["videos"].missing_before > 0 == broken["discount"].missing_after
