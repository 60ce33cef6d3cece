"""Plan shape: filters reach the scan, layouts prune, outputs are ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import canon, table_folder
from kirana.operators.layout import read_clustered, write_clustered
from kirana.plans import catalog, reports
from kirana.sources.tables import PURCHASES, read_table

FOLDER = table_folder("sf0.001")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_year_range_is_pushed_but_year_function_is_not(spark, capsys):
    by_range = _plan(reports.joined_in_2024_by_range(spark, FOLDER), capsys)
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in by_range and "LessThan(join_date,2025-01-01)" in by_range
    by_year = _plan(reports.joined_in_2024_by_year(spark, FOLDER), capsys)
    assert "GreaterThanOrEqual(join_date" not in by_year
    assert canon(reports.joined_in_2024_by_range(spark, FOLDER).collect()) == \
        canon(reports.joined_in_2024_by_year(spark, FOLDER).collect())


def test_clustered_copy_prunes_status_and_pushes_dates(spark, scratch, capsys):
    path = f"{scratch}/purchases"
    write_clustered(read_table(spark, FOLDER, "purchases"), path, "status", "order_date")
    copy = read_clustered(spark, path, PURCHASES.column_names)
    delivered = copy.where(F.col("status") == "Delivered")
    plan = _plan(delivered, capsys)
    pruning = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "= Delivered)" in pruning
    window = copy.where(F.col("order_date").between("2024-08-10", "2024-08-25"))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in _plan(window, capsys)
    original = read_table(spark, FOLDER, "purchases")
    assert canon(copy.collect()) == canon(original.collect())
    assert canon(delivered.collect()) == canon(original.where(F.col("status") == "Delivered").collect())


def test_projection_reads_only_needed_columns(spark, capsys):
    plan = _plan(catalog.catalog_price_columns(spark, FOLDER), capsys)
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<title:string,category:string,initial_price:string,final_price:string>"


def test_sorted_outputs(spark):
    rev = [r["total_revenue"] for r in reports.revenue_by_status(spark, FOLDER).collect()]
    assert rev == sorted(rev, reverse=True)
    ids = [r["customer_id"] for r in reports.buyers_with_orders(spark, FOLDER).collect()]
    assert ids == sorted(ids)
    orders = [r["order_id"] for r in reports.order_line_products(spark, FOLDER).collect()]
    assert orders == sorted(orders)


def test_results_do_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = canon(reports.buyer_order_summary(spark, FOLDER).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = canon(reports.buyer_order_summary(spark, FOLDER).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_hot_keys_are_aggregated_before_the_join(spark, capsys):
    plan = _plan(reports.units_sold_by_product(spark, FOLDER), capsys)
    assert "partial_count" in plan and "partial_sum" in plan
