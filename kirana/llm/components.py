"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.tables import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Each round first links every node's larger neighbours to its smallest one, then its
    smaller neighbours and itself to the smallest (large star, small star), until all
    components are stars.  Both are one aggregation and one join; a node with very many
    links is pre-aggregated, and its links stay rows.  Rounds grow with the logarithm of
    the longest path; each is written out, so a lost executor repeats one round at most."""
    edges = saved(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                edges.select("low", "low").distinct())
        seen = tuple(state)
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
        large = both.where(F.col("other") > F.col("node")).join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).where("high != low").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high")
        edges = saved(small.select(F.col("low").alias("high"), F.col("least").alias("low")).unionAll(
            smallest.select("high", F.col("least").alias("low"))).where("high != low").distinct(), "links")
