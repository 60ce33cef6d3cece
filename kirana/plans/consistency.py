"""From the four shop exports to one consistent shop.

Exports hold orders of unknown customers, lines of unknown orders and values that the shop
forbids.  The job keeps the rows that obey every declared constraint and sets the others
aside with their reasons, and with them all rows that depend on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kirana.operators.constraints import lower_email
from kirana.operators.enforcement import account, judge, write_judged
from kirana.session import scratch_dir
from kirana.sources.tables import BUYERS, PRODUCTS, PURCHASE_LINES, PURCHASES, conform, read_table

# Parents before the tables that refer to them.
IN_ORDER = (BUYERS, PRODUCTS, PURCHASES, PURCHASE_LINES)


def enforce(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Judge the four tables and write them under ``out_dir``; returns the kept ones and, under
    ``<table>:judged``, all rows with their verdicts."""
    done = {}
    for spec in IN_ORDER:
        unique = ("email", lower_email()) if spec is BUYERS else None
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        judged = judge(conform(tables[spec.name], spec), spec, done, unique)
        write_judged(judged, path)
        judged = judged.sparkSession.read.schema(judged.schema).parquet(path)
        done[f"{spec.name}:judged"] = judged
        done[spec.name] = judged.where("kept").select(*spec.column_names)
    return done


def enforce_shop_constraints(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per table: rows read, repeats, refused and kept rows.  The tables are written under ``out_dir``."""
    done = enforce({s.name: read_table(spark, folder, s.name) for s in IN_ORDER}, out_dir or scratch_dir(spark, "consistent-shop"))
    return reduce(DataFrame.unionAll, [account(done[f"{s.name}:judged"], s.name) for s in IN_ORDER])


# The same result as DuckDB SQL, for tables whose required columns hold no null and whose keys
# stand for one row each.
ENFORCED_SHOP_SQL = """
WITH b AS (SELECT DISTINCT * FROM buyers), p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * FROM purchases), l AS (SELECT DISTINCT * FROM purchase_lines),
sound AS (SELECT * FROM b WHERE length(first_name) <= 50 AND length(last_name) <= 50 AND length(city) <= 50
            AND length(state) <= 50 AND length(email) <= 100),
kb AS (SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY customer_id) = 1),
kp AS (SELECT * FROM p WHERE unit_price > 0 AND stock_qty >= 0 AND length(product_name) <= 100
         AND length(category) <= 50 AND length(brand) <= 50),
ko AS (SELECT * FROM o WHERE total_amount >= 0 AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
         AND customer_id IN (SELECT customer_id FROM kb)),
kl AS (SELECT * FROM l WHERE quantity > 0 AND unit_price > 0 AND (discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100)
         AND order_id IN (SELECT order_id FROM ko) AND product_id IN (SELECT product_id FROM kp)),
n AS (SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS r, (SELECT count(*) FROM b) AS d, (SELECT count(*) FROM kb) AS k
      UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p), (SELECT count(*) FROM kp)
      UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM o), (SELECT count(*) FROM ko)
      UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines), (SELECT count(*) FROM l), (SELECT count(*) FROM kl))
SELECT table_name, r AS rows_in, r - d AS repeats, d - k AS refused, k AS kept FROM n
"""
