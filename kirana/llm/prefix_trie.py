"""The trie of conversation beginnings, measured by an Euler tour.

Every distinct sequence of first turns is a node; conversations that begin alike share nodes, and so
could share the work of reading them.  A beginning is told by the sum of its turns' hashes, each
taken with its place, so prefixes come from running sums that are split over tasks
even where one conversation is very long.

The tree is then walked without recursion: each node has an arc that enters it and one that leaves
it, and every arc is linked to the one after it in a walk around the tree.  The list of arcs is
ranked in Spark (``list_ranking``).  Along the ranked tour, running sums of leaves
and of savings are taken, and a subtree's total is what the sum gains between its two arcs.

Defined results: a null role or text is empty; turns without a number come first; turns of equal number are
taken in an order fixed by their content; rows without a conversation are left out; repeated
rows are turns of their own.  An empty table has no nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.list_ranking import SOLO, list_ranks
from kirana.llm.tables import given_back, saved, words
from kirana.operators.sequencing import dense_positions, exclusive_running_sums


def _name(first, second):
    """One value for a prefix, from two sums of hashes."""
    return F.struct(F.xxhash64(first.cast("decimal(38,0)")).alias("a"), F.xxhash64(F.lit(1), second.cast("decimal(38,0)")).alias("b"))


def prefixes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conversation``, ``depth`` (from 1), ``node`` and ``parent`` (names of the prefixes with
    and without this turn), and ``turn_words``."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("_turn"), F.xxhash64(*said).alias("_h"),
        F.xxhash64(F.lit(7), *reversed(said)).alias("_g"), F.size(words(F.col(text))).cast("long").alias("turn_words"))
    # After the sort, row numbers grow with the order within and between conversations.
    rows = saved(rows.orderBy("conversation", F.col("_turn").asc_nulls_first(), "_h", "_g").withColumn("_at", F.monotonically_increasing_id()), "ordered-turns")
    rows = exclusive_running_sums(rows, "conversation", "_at", {"_one": F.lit(1).cast("long")}).withColumn("depth", F.col("_one_before") + 1)
    placed = {k: F.xxhash64("depth", k).cast("decimal(20,0)") for k in ("_h", "_g")}
    rows = saved(rows.select("conversation", "_at", "depth", "turn_words", placed["_h"].alias("_p"), placed["_g"].alias("_q")), "placed-turns")
    sums = exclusive_running_sums(rows, "conversation", "_at", {"_s": F.col("_p"), "_t": F.col("_q")})
    return saved(sums.select("conversation", "depth", "turn_words", _name(F.col("_s_before") + F.col("_p"), F.col("_t_before") + F.col("_q")).alias("node"),
                             _name(F.col("_s_before"), F.col("_t_before")).alias("parent")), "prefixes")


def nodes_of(found: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node, numbered so that children of one parent have numbers in a row (the root has 0)."""
    each = found.groupBy("node", "parent", "depth").agg(
        F.min("conversation").alias("first_member"), F.count(F.lit(1)).alias("n_convs"), F.min("turn_words").alias("turn_words"))
    zero = F.lit(0)
    root = conversations.agg(F.min("conversation").alias("first_member"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _name(zero, zero).alias("node"), F.lit(None).cast(found.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"),
        "first_member", "n_convs", F.lit(0).cast("long").alias("turn_words"))
    numbered = dense_positions(root.unionByName(each), ["parent", "node"], "number")
    children = numbered.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), F.max("number").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    own = saved(numbered.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    above = own.where("n_children > 0").select(F.col("node").alias("parent"), F.col("number").alias("above"), F.col("first_member").alias("parent_first_member"),
                                               F.col("last_child").alias("last_sibling"), F.col("n_children").alias("_fan"))
    top = own.where(F.col("parent").isNull()).withColumns({
        "above": F.lit(None).cast("long"), "parent_first_member": F.lit(None).cast(above.schema["parent_first_member"].dataType),
        "last_sibling": F.lit(None).cast("long")})
    below = given_back(own.where(F.col("parent").isNotNull()), saved(above, "trie-parents"), "parent", "_fan").drop("_fan")
    return saved(below.unionByName(top), "linked-nodes")


def subtree_totals(nodes: DataFrame, values: dict, solo: int = SOLO) -> DataFrame:
    """``number`` and, for each of ``values``, its total over the node's subtree, from an Euler tour."""
    number = F.col("number")
    enter, leave = number * 2, number * 2 + 1
    # The root has both arcs, too, so that its subtree is measured like any other.
    after_enter = F.coalesce(F.col("first_child") * 2, leave)
    after_leave = F.when(number < F.col("last_sibling"), (number + 1) * 2).otherwise(F.col("above") * 2 + 1)
    arcs = nodes.select(F.inline(F.array(F.struct(enter.alias("element"), after_enter.alias("next")), F.struct(leave.alias("element"), after_leave.alias("next")))))
    ranks = list_ranks(arcs, solo)
    worth = nodes.select("number", *[v.cast("long").alias(k) for k, v in values.items()])
    # Ranks count from the end, so a node's leaving arc comes before its entering one.
    tour = ranks.withColumns({"number": F.floor(F.col("element") / 2), "_enters": F.col("element") % 2 == 0}).join(worth, "number")
    gains = {f"_{k}": F.when(F.col("_enters"), F.col(k)).otherwise(0) for k in values}
    along = exclusive_running_sums(tour.withColumn("_tour", F.lit(0)), "_tour", "rank", gains)
    return along.groupBy("number").agg(*[
        (F.max(F.when(F.col("_enters"), F.col(f"_{k}_before") + F.col(k))) - F.max(F.when(~F.col("_enters"), F.col(f"_{k}_before")))).alias(f"{k}_below")
        for k in values])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", solo: int = SOLO) -> tuple[DataFrame, DataFrame]:
    """The nodes and where conversations end.

    Nodes: ``node``, ``parent``, ``depth``, ``first_member`` (the smallest conversation that begins so),
    ``parent_first_member``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (words that need no
    second reading, in the whole subtree).  Ends: ``conversation`` and the ``node`` of all its turns.
    ``conversations`` names those without any turn as well."""
    found = prefixes(turns, conversation, turn, role, text)
    known = found.select("conversation")
    if conversations is not None:
        known = known.unionAll(conversations.select(F.col(conversation)).where(F.col(conversation).isNotNull()))
    last = found.groupBy("conversation").agg(F.max_by("node", "depth").alias("_last"))
    ends = saved(known.distinct().join(last, "conversation", "left").select(
        "conversation", F.coalesce("_last", _name(F.lit(0), F.lit(0))).alias("node")), "conversation-ends")
    nodes = nodes_of(found, ends)
    totals = subtree_totals(nodes, {"n_leaves": F.col("n_children") == 0, "saved_tokens": (F.col("n_convs") - 1) * F.col("turn_words")}, solo)
    return nodes.join(totals, "number").select(
        "node", "parent", "depth", "first_member", "parent_first_member", "n_convs", "n_children",
        F.col("n_leaves_below").alias("n_leaves"), F.col("saved_tokens_below").alias("saved_tokens")), ends
