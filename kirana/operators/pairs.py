"""Counting pairs of items that occur in the same group.

A group's items are gathered in lists of at most about ``piece`` items, and pairs are formed within a
list without any join.  A group with more items is cut into several lists; each two of
them meet under a key of their own, so the pairs of one very large group are formed by many tasks.
Pairs are counted where they are formed before they are shuffled.  The number of tasks follows from the
rows and the pairs, so that the memory of one task stays the same as the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.staging import staged, staged_in_tasks

PIECE = 500
#: Rows or pairs that one task handles.
TASK_ROWS = 1_000_000
#: More tasks than this cost more than they save; each then sorts in parts on disk.
MOST_TASKS = 5_000


def pair_counts(rows: DataFrame, group: str, item: str, piece: int = PIECE) -> DataFrame:
    """``item_a`` < ``item_b``, ``together`` (groups that hold both), ``groups_a`` and ``groups_b`` (that hold each).
    An item counts once per group; rows without a group or an item don't count."""
    held = rows.select(F.col(group).alias("_group"), F.col(item).alias("_item")).dropna()
    few = held.count() // TASK_ROWS + 1
    # Nearly all of these keys differ: they are dealt to tasks first, since gathering them where they are read takes much memory.
    held = staged(held.repartition(few, "_group", "_item").distinct(), "group-items")
    sizes = staged(held.select("_group").repartition(few, "_group").groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "group-sizes")
    many = few + int(sizes.agg(F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2)).first()[0] or 0) // TASK_ROWS
    large = staged(sizes.select("_group", F.ceil(F.col("_n") / piece).cast("int").alias("_pieces")).where("_pieces > 1"), "large-groups")
    placed = held.join(large, "_group", "left").withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
    lists = placed.groupBy("_group", "_pieces", F.pmod(F.xxhash64("_item"), F.col("_pieces")).cast("int").alias("_piece")).agg(
        F.collect_list("_item").alias("_items"))
    within = lists.where(F.size("_items") > 1).select("_items", F.posexplode("_items").alias("_at", "x")).select(
        "x", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("y"))
    # Lists of one large group: numbers of two of them form the key under which they meet.
    meeting = lists.where("_pieces > 1").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).where("_other != _piece")
    key = ["_group", "_low", "_high"]
    meeting = meeting.withColumns({"_low": F.least("_piece", "_other"), "_high": F.greatest("_piece", "_other")})
    lower = meeting.where("_piece = _low").select(*key, "_items")
    upper = meeting.where("_piece = _high").select(*key, F.col("_items").alias("_others"))
    across = lower.join(upper, key).select(F.explode("_items").alias("x"), "_others").select("x", F.explode("_others").alias("y"))
    pairs = within.unionByName(across).groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(
        F.count(F.lit(1)).alias("together"))
    totals = staged_in_tasks(held.groupBy("_item").agg(F.count(F.lit(1)).alias("_groups")), "item-groups", few)
    of = lambda side: totals.select(F.col("_item").alias(f"item_{side}"), F.col("_groups").alias(f"groups_{side}"))
    counted = pairs.join(of("a"), "item_a").join(of("b"), "item_b").select("item_a", "item_b", "together", "groups_a", "groups_b")
    return staged_in_tasks(counted, "pair-counts", min(many, MOST_TASKS))
