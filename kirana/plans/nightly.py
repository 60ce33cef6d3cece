"""The nightly load: everything that has arrived since the last one, taken into the shop in one run.

Signups come first, then products, then order batches, so an order may name a buyer, and a line a
product, that arrived the same night.  The run writes a whole new shop folder and touches nothing
of the old one:

* ``buyers.parquet``, ``products.parquet``, ``purchases.parquet``, ``purchase_lines.parquet``: the new
  tables, stored as the old ones are, so that the next night can start from them;
* ``quarantine/<intake>``: the rows not taken in, with ``reasons``;
* ``account``: the counts per table.  It is written last, so a folder without it is a run that broke
  off and is to be ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.batches import BatchRun, ShopState, apply_order_batches
from kirana.operators.changes import append_rows
from kirana.operators.constraints import lower_email
from kirana.operators.first_come import later_claims
from kirana.operators.intake import validate_products, validate_signups
from kirana.operators.staging import staged
from kirana.session import scratch_dir
from kirana.sources.tables import BUYERS, PRODUCTS, PURCHASE_LINES, PURCHASES, read_table

INTAKES = {"buyers": "buyer_signups", "products": "product_intake",
           "purchases": "order_intake", "purchase_lines": "line_intake"}
COUNTS = ["rows_before", "arrived", "added", "rows_after"]


def settle(validated: DataFrame, key: str, unique: dict[str, Column]) -> DataFrame:
    """Validated rows of many batches with ``added``: accepted, and no row added before holds the same
    value of ``unique``.  Accepted rows that come too late get the reason ``added_before``."""
    validated = staged(validated, "validated")
    late = later_claims(validated.where("accepted"), ["batch_id", key], ["received_at", "batch_id"], unique)
    joined = validated.join(staged(late.withColumn("_late", F.lit(True)), "late-rows"), ["batch_id", key], "left")
    why = F.coalesce("reasons", F.when(F.col("_late"), F.lit("added_before")))
    return staged(joined.withColumns({"reasons": why, "added": why.isNull()}).drop("_late", "accepted"), "settled")


def settle_signups(signups: DataFrame, buyers: DataFrame) -> DataFrame:
    """Signups with ``added`` and ``reasons``; a missing ``is_premium`` becomes false."""
    settled = settle(validate_signups(signups, buyers), "customer_id",
                     {"customer_id": F.col("customer_id"), "email": lower_email()})
    return settled.withColumn("is_premium", F.coalesce("is_premium", F.lit(False)))


def _refused_rows(intake: DataFrame, run: BatchRun) -> DataFrame:
    """Rows of refused batches with the rules that their batch broke."""
    why = run.violations.groupBy("batch_id").agg(F.array_join(F.array_sort(F.collect_set("rule")), ",").alias("reasons"))
    return intake.join(why, "batch_id")


def _account(tables: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per table its four counts, each taken from the rows themselves."""
    counted = [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(what).alias("what"), "n")
               for name, parts in tables.items() for what, rows in parts.items()]
    wide = reduce(DataFrame.unionAll, counted).groupBy("table_name").pivot("what", COUNTS).sum("n")
    return wide.select("table_name", "rows_before", "arrived", "added", (F.col("arrived") - F.col("added")).alias("refused"), "rows_after")


def load_arrivals(old: dict[str, DataFrame], arrived: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Take the rows ``arrived`` for each shop table into the ``old`` tables, writing under ``out_dir``."""
    out = out_dir.rstrip("/")

    def write(rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(f"{out}/{path}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{path}")

    signups = settle_signups(arrived["buyers"], old["buyers"])
    goods = settle(validate_products(arrived["products"], old["products"]), "product_id", {"product_id": F.col("product_id")})
    buyers = write(append_rows(old["buyers"].select(*BUYERS.column_names), signups.where("added")), "buyers.parquet")
    products = staged(append_rows(old["products"].select(*PRODUCTS.column_names), goods.where("added")), "stocked-products")

    state = ShopState(buyers=buyers, products=products, purchases=old["purchases"].select(*PURCHASES.column_names),
                      purchase_lines=old["purchase_lines"].select(*PURCHASE_LINES.column_names))
    run = apply_order_batches(arrived["purchases"], arrived["purchase_lines"], state, scratch_dir(buyers.sparkSession, "nightly-batches"))
    new = {"buyers": buyers, "products": write(run.products, "products.parquet"),
           "purchases": write(run.purchases, "purchases.parquet"),
           "purchase_lines": write(run.purchase_lines, "purchase_lines.parquet")}

    applied = run.decisions.where("applied").select("batch_id")
    added = {"buyers": signups.where("added"), "products": goods.where("added"),
             "purchases": arrived["purchases"].join(applied, "batch_id", "left_semi"),
             "purchase_lines": arrived["purchase_lines"].join(applied, "batch_id", "left_semi")}
    refused = {"buyers": signups.where("NOT added").drop("added"), "products": goods.where("NOT added").drop("added"),
               "purchases": _refused_rows(arrived["purchases"], run),
               "purchase_lines": _refused_rows(arrived["purchase_lines"], run)}
    for name, rows in refused.items():
        write(rows, f"quarantine/{INTAKES[name]}")
    return write(_account({name: dict(zip(COUNTS, (old[name], arrived[name], added[name], new[name]))) for name in INTAKES}), "account")


def nightly_shop_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per shop table: rows before, arrived, added, refused and after the run."""
    return load_arrivals({name: read_table(spark, folder, name) for name in INTAKES},
                         {name: read_table(spark, folder, intake) for name, intake in INTAKES.items()},
                         out_dir or scratch_dir(spark, "nightly-load"))
