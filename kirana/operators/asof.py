"""As-of join: each row with the last row of another table before it in time.

Both tables are sorted together by key and time, so no two rows are ever compared.  The sorted rows
are taken in chunks, each carrying its last match on: a key that holds a large share of all
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.staging import staged

CHUNK_ROWS = 100_000


def last_before(rows: DataFrame, others: DataFrame, key: str, time: str, tie: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows`` with ``match``, the row of ``others`` (as a struct) with the same ``key`` and the latest ``time``
    strictly before; of equally late ones, that of the highest ``tie``.  Without any, or with
    a null key or time, ``match`` is null; no row is lost."""
    own, other = F.struct(*[F.col(c) for c in rows.columns]), F.struct(*[F.col(c) for c in others.columns])
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(usable).select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(None).cast(others.schema[tie].dataType).alias("_tie"),
                                      own.alias("_own"), F.lit(None).cast(others.schema).alias("_other"))
    known = others.where(usable).select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.col(tie).alias("_tie"),
                                        F.lit(None).cast(rows.schema).alias("_own"), other.alias("_other"))
    # At equal times the asking rows come first, so that they don't see the others.
    both = asked.unionByName(known).orderBy("_k", "_t", F.col("_own").isNull(), F.col("_tie").asc_nulls_first())
    both = staged(both.withColumn("_at", F.monotonically_increasing_id()), "as-of-rows").withColumn("_chunk", F.floor(F.col("_at") / chunk_rows))
    before = lambda *parts: Window.partitionBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy("_k", "_chunk").agg(F.max_by("_other", F.when(F.col("_other").isNotNull(), F.col("_at"))).alias("_end"))
    # Only keys that go on in a further chunk have anything to carry.
    carried = chunks.withColumn("_carried", F.last("_end", ignorenulls=True).over(before("_k").orderBy("_chunk"))).where(
        "_carried IS NOT NULL").select("_k", "_chunk", "_carried")
    within = both.withColumn("_last", F.last("_other", ignorenulls=True).over(before("_k", "_chunk").orderBy("_at"))).where("_own IS NOT NULL")
    found = within.join(carried, ["_k", "_chunk"], "left").select("_own.*", F.coalesce("_last", "_carried").alias("match"))
    return found.unionByName(rows.where(~usable).withColumn("match", F.lit(None).cast(others.schema)))
