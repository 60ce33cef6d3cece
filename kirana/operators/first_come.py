"""Unique values claimed by rows of several batches: first come, first served."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.staging import staged

CLAIM = ["_rule", "_value"]


def later_claims(rows: DataFrame, row_key: list[str], order: list[str], unique: dict[str, Column]) -> DataFrame:
    """``row_key`` of the rows that lose when rows are taken one by one by ``order``.

    A row loses if a row taken before it has the same value in one of ``unique``; a row that lost
    stands in no other row's way.  Null values never clash.  Rows equal in ``order`` must not clash.

    Only rows with a shared value are looked at, and all of them at once: in each round those that
    come first in every value they hold are taken, and those that share a value with them lose.  The
    first row left is always taken, so rounds end; most chains of clashes are two or three rows long.
    """
    claims = F.array(*[F.struct(F.lit(name).alias("_rule"), value.cast("string").alias("_value"))
                       for name, value in unique.items()])
    held = rows.select(*row_key, F.struct(*order).alias("_turn"), F.inline(claims)).where("_value IS NOT NULL")
    shared = staged(held.groupBy(*CLAIM).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "shared-values")
    undecided = staged(held.join(shared, CLAIM, "left_semi"), "claims")
    lost = [undecided.select(*row_key).where(F.lit(False))]
    while not undecided.isEmpty():
        firsts = staged(undecided.groupBy(*CLAIM).agg(F.min("_turn").alias("_first")), "first-claims")
        wins = undecided.join(firsts, CLAIM).groupBy(*row_key).agg(F.bool_and(F.col("_turn") == F.col("_first")).alias("_won"))
        judged = staged(undecided.join(wins, row_key), "judged-claims")
        rest = judged.where("NOT _won").drop("_won")
        losers = staged(rest.join(judged.where("_won").select(*CLAIM), CLAIM, "left_semi").select(*row_key).distinct(), "lost-claims")
        lost.append(losers)
        undecided = staged(rest.join(losers, row_key, "left_anti"), "claims")
    return reduce(DataFrame.unionAll, lost)
