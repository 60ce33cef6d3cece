"""What users did before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.asof import last_before
from kirana.sources.tables import read_table


def purchase_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase event with the same user's last click before it, to credit sales to clicks."""
    events = read_table(spark, folder, "events")
    of = lambda kind: events.where(F.col("event_type") == kind).select("event_id", "user_id", "ts")
    return last_before(of("purchase"), of("click"), "user_id", "ts", "event_id").select(
        "event_id", "user_id", "ts", F.col("match.event_id").alias("click_id"), F.col("match.ts").alias("click_ts"))


# The same result as DuckDB SQL.
PURCHASE_LAST_CLICK_SQL = """
WITH c AS (SELECT user_id, ts, max(event_id) AS click_id FROM events WHERE event_type = 'click' GROUP BY ALL)
SELECT p.event_id, p.user_id, p.ts, c.click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts > c.ts
"""
