"""Data-quality checks of the shop tables and the incoming batches.

The shop's declared constraints (keys, NOT NULL, CHECK rules, foreign keys,
text lengths, unique emails) are checked in bulk; each report is one or a few
aggregations per table, so its cost is a scan, not a per-row lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import constraints as K
from kirana.sources.tables import (BUYERS, ORDER_STATUSES, PRODUCTS, PURCHASE_LINES, PURCHASES, SHOP_TABLES,
                                   read_table, value_rules)

# Required columns of each incoming batch table.
INTAKE_REQUIRED = {
    "buyer_signups": BUYERS.required,
    "product_intake": PRODUCTS.required,
    "order_intake": PURCHASES.required,
    "line_intake": PURCHASE_LINES.required,
}

# Declared text lengths checked on incoming rows.
INTAKE_LENGTHS = {
    "buyer_signups": (("first_name", 50), ("last_name", 50), ("city", 50), ("state", 50), ("email", 100)),
    "product_intake": PRODUCTS.lengths,
    "order_intake": PURCHASES.lengths,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def intake_rules() -> dict[str, dict]:
    """The value rules checked on incoming rows, by table and rule name."""
    return {
        "product_intake": {"price_positive": F.col("unit_price") > 0,
                           "stock_non_negative": F.col("stock_qty") >= 0},
        "order_intake": {"total_non_negative": F.col("total_amount") >= 0,
                         "status_known": F.col("status").isin(*ORDER_STATUSES)},
        "line_intake": {"quantity_positive": F.col("quantity") > 0,
                        "price_positive": F.col("unit_price") > 0,
                        "discount_range": F.col("discount_pct").between(0, 100)},
    }


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _union([K.key_violations(read_table(spark, folder, name), name, spec.key)
                   for name, spec in SHOP_TABLES.items()])


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {spec.key} AS key_value, count(*)::BIGINT AS row_count FROM {name} "
    f"GROUP BY {spec.key} HAVING count(*) > 1 OR {spec.key} IS NULL" for name, spec in SHOP_TABLES.items())


def check_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    signups = read_table(spark, folder, "buyer_signups")
    buyers = read_table(spark, folder, "buyers")
    df = K.flag_in_parent(signups, K.lower_email(), buyers, K.lower_email(), "in_table")
    df = K.flag_repeated(df, [F.col("batch_id"), K.lower_email()], "in_batch")
    return df.where(F.col("in_table") | F.col("in_batch")).select(
        "batch_id", "customer_id", "email", "in_table", "in_batch")


CHECK_UNIQUE_EMAILS_SQL = """
WITH s AS (SELECT *, lower(email) AS le FROM buyer_signups),
t AS (SELECT DISTINCT lower(email) AS le FROM buyers WHERE email IS NOT NULL),
b AS (SELECT batch_id, le, count(*) AS n FROM s WHERE le IS NOT NULL GROUP BY 1, 2)
SELECT s.batch_id, s.customer_id, s.email, (t.le IS NOT NULL) AS in_table, coalesce(b.n > 1, false) AS in_batch
FROM s LEFT JOIN t ON s.le = t.le LEFT JOIN b ON s.batch_id = b.batch_id AND s.le = b.le
WHERE t.le IS NOT NULL OR coalesce(b.n > 1, false)
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _union([K.null_counts(read_table(spark, folder, t), t, cols) for t, cols in INTAKE_REQUIRED.items()])


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {t}"
    for t, cols in INTAKE_REQUIRED.items() for c in cols)


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _union([K.rule_counts(read_table(spark, folder, t), t, rules)
                   for t, rules in intake_rules().items()])


_INTAKE_RULES_SQL = {
    "product_intake": {"price_positive": "unit_price > 0", "stock_non_negative": "stock_qty >= 0"},
    "order_intake": {"total_non_negative": "total_amount >= 0",
                     "status_known": "status IN ('Pending','Shipped','Delivered','Cancelled')"},
    "line_intake": {"quantity_positive": "quantity > 0", "price_positive": "unit_price > 0",
                    "discount_range": "discount_pct BETWEEN 0 AND 100"},
}

CHECK_BUSINESS_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE NOT ({cond}))::BIGINT AS violations FROM {t}"
    for t, rules in _INTAKE_RULES_SQL.items() for r, cond in rules.items())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "purchases")
    lines = read_table(spark, folder, "purchase_lines")
    return _union([
        K.orphans(orders, "order_id", "customer_id", read_table(spark, folder, "buyers"), "customer_id",
                  "order_customer"),
        K.orphans(lines, "item_id", "order_id", orders, "order_id", "line_order"),
        K.orphans(lines, "item_id", "product_id", read_table(spark, folder, "products"), "product_id",
                  "line_product"),
    ])


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'order_customer' AS relation, order_id AS child_key, customer_id AS missing_value FROM purchases o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL
SELECT 'line_order', item_id, order_id FROM purchase_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'line_product', item_id, product_id FROM purchase_lines l
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _union([K.length_counts(read_table(spark, folder, t), t, lengths)
                   for t, lengths in INTAKE_LENGTHS.items()])


CHECK_TEXT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n})::BIGINT AS too_long FROM {t}"
    for t, lengths in INTAKE_LENGTHS.items() for c, n in lengths)


def _rule_row(table: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                          F.col("violations").cast("bigint"))


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations"))


def shop_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table and rule for the four shop tables, 0 included."""
    t = {name: read_table(spark, folder, name) for name in SHOP_TABLES}
    parts = []
    for name, spec in SHOP_TABLES.items():
        df = t[name]
        parts.append(_rule_row(name, "primary_key", K.count_rows_with_bad_key(df, spec.key)))
        parts.append(_rule_row(name, "not_null", _count_where(df, K.any_null(spec.required))))
        rules = value_rules(name)
        if rules:
            failing = reduce(lambda a, b: a | b, [K.fails(r) for r in rules.values()])
            parts.append(_rule_row(name, "check", _count_where(df, failing)))
        if spec.references:
            flagged = df
            missing = []
            for i, (fk, parent, pk) in enumerate(spec.references):
                flagged = K.flag_in_parent(flagged, F.col(fk), t[parent], F.col(pk), f"_has{i}")
                missing.append(F.col(fk).isNotNull() & ~F.col(f"_has{i}"))
            parts.append(_rule_row(name, "foreign_key",
                                   _count_where(flagged, reduce(lambda a, b: a | b, missing))))
        if spec.lengths:
            parts.append(_rule_row(name, "length", _count_where(df, K.any_too_long(spec.lengths))))
    buyers = t["buyers"]
    per_email = (buyers.where(F.col("email").isNotNull()).groupBy(K.lower_email().alias("_e"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    shared = per_email.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))
    parts.append(_rule_row("buyers", "unique_email", shared))
    return _union(parts)


def _quality_sql() -> str:
    parts = []
    checks = {"products": "unit_price > 0 AND stock_qty >= 0",
              "purchases": "total_amount >= 0 AND status IN ('Pending','Shipped','Delivered','Cancelled')",
              "purchase_lines": "quantity > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 100"}
    fks = {"purchases": "(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL))",
           "purchase_lines": "((order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)) "
                             "OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))"}
    for name, spec in SHOP_TABLES.items():
        k = spec.key
        parts.append(f"SELECT '{name}' AS table_name, 'primary_key' AS rule, count(*)::BIGINT AS violations FROM {name} x "
                     f"WHERE {k} IS NULL OR (SELECT count(*) FROM {name} y WHERE y.{k} = x.{k}) > 1")
        parts.append(f"SELECT '{name}', 'not_null', count(*) FILTER (WHERE "
                     + " OR ".join(f"{c} IS NULL" for c in spec.required) + f")::BIGINT FROM {name}")
        if name in checks:
            parts.append(f"SELECT '{name}', 'check', count(*) FILTER (WHERE NOT coalesce({checks[name]}, true))::BIGINT FROM {name}")
        if name in fks:
            parts.append(f"SELECT '{name}', 'foreign_key', count(*) FILTER (WHERE {fks[name]})::BIGINT FROM {name}")
        if spec.lengths:
            parts.append(f"SELECT '{name}', 'length', count(*) FILTER (WHERE "
                         + " OR ".join(f"length({c}) > {n}" for c, n in spec.lengths) + f")::BIGINT FROM {name}")
    parts.append("SELECT 'buyers', 'unique_email', coalesce(sum(n), 0)::BIGINT FROM "
                 "(SELECT lower(email) AS e, count(*) AS n FROM buyers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    return " UNION ALL ".join(parts)


SHOP_QUALITY_REPORT_SQL = _quality_sql()
