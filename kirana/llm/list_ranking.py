"""Ranking a linked list that is stored as a table: how many elements follow each one.

While the list is long, it is contracted: every element draws heads or tails from a hash of its
number, and a tail that follows a head is bridged, the head taking over its link and length.
About a quarter of the elements go each time, in one join of the rows concerned.  What is
left, at most ``SOLO`` elements of three numbers, is ranked by one task, and the bridged
elements then find their ranks from their successors, last ones first.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.tables import saved

SOLO = 1 << 17


def _tail(element: Column, turn: int) -> Column:
    """A null element, after the end, is none."""
    return element.isNotNull() & (F.xxhash64(element, F.lit(turn)) % 2 != 0)


def _rank_alone(table: pa.Table) -> pa.Table:
    """Ranks of a whole list by doubling the distance that each element looks ahead."""
    element, follows, steps = (table.column(c).fill_null(-1).to_numpy() for c in ("element", "next", "steps"))
    order = np.argsort(element)
    element, steps = element[order], np.append(steps[order], 0)
    # Position len(element) stands for "after the end".
    at = np.append(np.where(follows[order] < 0, len(element), np.searchsorted(element, follows[order])), len(element))
    for _ in range(len(element).bit_length()):
        steps, at = steps + steps[at], at[at]
    return pa.table({"element": element, "rank": steps[:-1]})


def list_ranks(links: DataFrame, solo: int = SOLO) -> DataFrame:
    """``element`` and ``rank``: the number of elements from it to the end, itself included.
    ``links`` holds each ``element``, a number from 0 on, and its ``next`` (null for the last)."""
    left, bridged = saved(links.withColumn("steps", F.lit(1).cast("long")), "list-links"), []
    while left.count() > solo:
        turn = len(bridged)
        element, follows = F.col("element"), F.col("next")
        heads = left.where(~_tail(element, turn) & _tail(follows, turn))
        heads = heads.select(F.col("next").alias("element"), F.col("element").alias("_head"), F.col("steps").alias("_steps"))
        tails = left.where(_tail(element, turn)).join(heads, "element", "left")
        over = F.struct(F.col("_head").alias("element"), F.col("next"), (F.col("_steps") + F.col("steps")).alias("steps"), F.lit(False).alias("gone"))
        own = F.struct("element", "next", "steps", F.col("_head").isNotNull().alias("gone"))
        others = left.where(~_tail(element, turn) & ~_tail(follows, turn)).withColumn("gone", F.lit(False))
        both = saved(tails.select(F.inline(F.when(F.col("_head").isNull(), F.array(own)).otherwise(F.array(own, over)))).unionByName(others), "list-links")
        left = both.where(~F.col("gone")).drop("gone")
        bridged.append(both.where("gone").drop("gone"))
    ranks = [saved(left.groupBy().applyInArrow(_rank_alone, "element bigint, rank bigint"), "list-ranks")]
    for gone in reversed(bridged):
        known = reduce(DataFrame.unionAll, ranks).select(F.col("element").alias("next"), "rank")
        ranks.append(saved(gone.join(known, "next", "left").select(
            "element", (F.col("steps") + F.coalesce("rank", F.lit(0))).alias("rank")), "list-ranks"))
    return reduce(DataFrame.unionAll, ranks)
