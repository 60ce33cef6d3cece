"""Near-duplicate documents by an exact similarity join on word n-grams.

A document's set holds the hashes of its distinct word n-grams, and the order of the
hashes is the global order.  Two sets link if they share at least ``percent`` % of
their union.  The join cuts the global order into fragments and works on these:

1. *Candidates.*  Linked sets of n elements or more differ in few elements, at most
   d = n * (100 - percent) / percent.  Of the first d + 1 fragments in which one of them
   has elements, at least one is the same in both.  So each set gives a key, a hash of
   the elements, for that many fragments, and only sets with a key in common can link.
   The number of fragments is a power of two that follows from n; sets near a boundary
   use both numbers.
2. *Groups.*  Of the sets that share a key, the smallest is the key's pivot; all others
   are listed with it, once per pivot.  That is one row per set, not one per pair.
3. *Sketches.*  A set's sketch has one byte per fragment.  Each of the d elements in which linked sets
   can differ spoils one fragment at most, so sets with fewer equal bytes cannot link.  Sets that
   may link form new, smaller groups, named by their smallest set.  Only for these are texts moved.
4. *Overlaps.*  Each group is compared block by block, but for pairs that links already connect.  For each of ``FRAGMENTS`` ranges
   of the global order the overlaps of all pairs in a block are counted separately, and
   summed per pair.  Only the links that join parts of a block are returned.

Documents with equal sets are one class from the start, so copies are never compared.
Components of the links, then, give every document its group of near duplicates.

Defined results: null and wordless texts have an empty set and are linked with nothing;
texts with fewer words than n have their whole sequence as only element; repeated
rows fall into one class; of equal ids, the text decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.llm.shingles import scramble, text_shingles
from kirana.llm.tables import joined_in_turns, offered, saved
from kirana.sources.tables import read_table

WORDS = 3
PERCENT = 90
FRAGMENTS = 8
#: Elements of all sets in a block of a group that is compared at once.
BLOCK_ELEMENTS = 1_000_000
#: Sets that are compared with all others of their block in one turn.
BATCH_SETS = 256


def set_signature(elements: np.ndarray) -> int:
    """One number for a whole set."""
    if not len(elements):
        return 0
    total = scramble(elements + np.uint64(11)).sum(dtype=np.uint64, keepdims=True)
    return int(scramble(total + np.uint64(len(elements))).view(np.int64)[0])


def fragment_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys for the first fragments of a sorted set, for each number of fragments that it uses."""
    keys, n = [], len(elements)
    if not n:
        return np.zeros(0, np.int64)
    needed = _differences(n, percent) + 1
    for level in _levels(n, percent):
        fragment = elements >> np.uint64(64 - level) if level else np.zeros(n, np.uint64)
        starts = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1]))
        held = np.add.reduceat(scramble(elements ^ np.uint64(0x5851F42D4C957F2D)), starts)
        keys.append(scramble(held + fragment[starts] * np.uint64(64) + np.uint64(level))[:needed])
        if len(starts) < needed:
            # Rare: all fragments in common may be empty ones, so those count as keys, too.
            missing = np.setdiff1d(np.arange(1 << level, dtype=np.uint64), fragment[starts])
            keys.append(scramble(missing * np.uint64(64) + np.uint64(level) + np.uint64(2**60)))
    return np.concatenate(keys).view(np.int64)


def fragment_sketch(elements: np.ndarray, percent: int) -> bytes:
    """One byte for each fragment of a sorted set, 0 for an empty one, for each number of fragments that it uses."""
    parts = []
    for level in _levels(len(elements), percent) if len(elements) else []:
        fragment = (elements >> np.uint64(64 - level) if level else np.zeros(len(elements), np.uint64)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1]))
        held = scramble(np.add.reduceat(scramble(elements ^ np.uint64(0x2545F4914F6CDD1D)), starts))
        part = np.zeros(1 << level, np.uint8)
        part[fragment[starts]] = held % np.uint64(255) + np.uint64(1)
        parts.append(part.tobytes())
    return b"".join(parts)


def possible_groups(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[np.ndarray]:
    """Indexes of sets that may link, directly or over others, in groups of two or more."""
    levels = [_levels(int(n), percent) for n in sizes]
    own = np.array([x[-1] for x in levels])
    tables, row = {}, {}
    for level in sorted({x for some in levels for x in some}):
        there = [i for i, some in enumerate(levels) if level in some]
        starts = [0 if levels[i][0] == level else 1 << levels[i][0] for i in there]
        tables[level] = np.stack([np.frombuffer(sketches[i], np.uint8, 1 << level, start) for i, start in zip(there, starts)])
        row[level] = np.full(len(sizes), -1)
        row[level][there] = np.arange(len(there))
    found, open_ = [], np.arange(len(sizes))
    while len(open_) > 1:
        group, at, open_ = [open_[0]], 0, open_[1:]
        while at < len(group) and len(open_):
            x, at = group[at], at + 1
            smaller, larger = np.minimum(sizes[open_], sizes[x]), np.maximum(sizes[open_], sizes[x])
            near = np.zeros(len(open_), bool)
            for level in levels[x]:
                some = np.flatnonzero((100 * smaller >= percent * larger) & (np.minimum(own[open_], own[x]) == level))
                equal = np.count_nonzero(tables[level][row[level][open_[some]]] == tables[level][row[level][x]], axis=1)
                near[some] = equal >= (1 << level) - _differences(smaller[some], percent)
            group.extend(open_[near])
            open_ = open_[~near]
        if len(group) > 1:
            found.append(np.array(group))
    return found


def _levels(n: int, percent: int) -> list[int]:
    """The levels of all pairs that a set of ``n`` can be in."""
    return sorted({_level(-(-n * percent // 100), percent), _level(n, percent)})


def _differences(n: int, percent: int) -> int:
    """The most elements in which a set of ``n`` can differ from one that it links with."""
    return n * (100 - percent) // percent


def _level(n: int, percent: int) -> int:
    """Binary logarithm of the number of fragments for pairs whose smaller set has ``n``: over
    half as many again as can differ, so that enough of them hold an element."""
    most = _differences(n, percent)
    return (most + most // 2 + 2).bit_length() if most else 0


def describe_sets(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """``key``, ``n_shingles``, ``signature``, ``keys`` and ``sketch`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, keys, sketches = [], [], [], []
            for found in text_shingles(batch.column(1), words):
                elements = np.unique(found)
                sizes.append(len(elements))
                signatures.append(set_signature(elements))
                keys.append(fragment_keys(elements, percent))
                sketches.append(fragment_sketch(elements, percent))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), lists, pa.array(sketches, pa.binary())],
                names=[key, "n_shingles", "signature", "keys", "sketch"])

    schema = docs.select(key).withColumns({
        "n_shingles": F.lit(0).cast("long"), "signature": F.lit(0).cast("long"), "keys": F.array(F.lit(0).cast("long")),
        "sketch": F.lit(b"")}).schema
    return docs.select(key, text).mapInArrow(run, schema)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Elements in common for all pairs of both lists of sorted sets: counted in each range of
    the global order separately, then summed."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for k in range(FRAGMENTS):
        low, high = np.uint64(k * 2**64 // FRAGMENTS), np.uint64((k + 1) * 2**64 // FRAGMENTS - 1)
        parts = [[s[np.searchsorted(s, low): np.searchsorted(s, high, side="right")] for s in side] for side in (left, right)]
        shared = np.intersect1d(*(np.unique(np.concatenate(side)) for side in parts), assume_unique=True)
        for first in range(0, len(shared), 4096):
            some = shared[first: first + 4096]
            there = []
            for side in parts:
                table = np.zeros((len(side), len(some)), dtype=np.float32)
                row = np.repeat(np.arange(len(side)), [len(s) for s in side])
                flat = np.concatenate(side)
                at = np.minimum(np.searchsorted(some, flat), len(some) - 1)
                found = some[at] == flat
                table[row[found], at[found]] = 1
                there.append(table)
            total += there[0] @ there[1].T
    return total


def joining_links(sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Links, by index, that hold together whatever all links would.  With ``split``, the first
    ``split`` sets are only compared with the others, and those only with the first.

    Sets that earlier links already connect need no comparison.  Each turn takes sets of the
    largest connected part first, so a family of near copies is soon one part and costs little
    more than its size, while sets without links are all compared."""
    part, first_side = np.arange(len(sets)), np.arange(len(sets)) < split
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    links, open_ = [], np.arange(len(sets))
    while len(open_):
        names, counts = np.unique(part[open_], return_counts=True)
        largest = part[open_] == names[counts.argmax()]
        rows = np.concatenate([open_[largest], open_[~largest]])
        rows = rows[first_side[rows] == first_side[rows[0]]][:BATCH_SETS]
        others = open_[first_side[open_] != first_side[rows[0]]] if split else open_
        if (part[rows] == part[rows[0]]).all():
            others = others[part[others] != part[rows[0]]]
        for start in range(0, len(others), 2048):
            some = others[start: start + 2048]
            common = _overlaps([sets[x] for x in rows], [sets[y] for y in some]).astype(np.int64)
            linked = 100 * common >= percent * (sizes[rows, None] + sizes[some] - common)
            for x, near in zip(rows, linked):
                apart = some[near & (part[some] != part[x])]
                if len(apart):
                    joined, one_of = np.unique(part[apart], return_index=True)
                    links += [(int(x), int(y)) for y in apart[one_of]]
                    part[np.isin(part, joined)] = part[x]
        open_ = np.setdiff1d(open_, rows, assume_unique=True)
    return links


def in_blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets of each group, cut into blocks by its size: every two blocks, ``_low`` and ``_high``, meet once."""
    blocks = members.join(classes, "signature").groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).alias("_blocks"))
    placed = members.join(blocks, "pivot").withColumn("_own", F.pmod(F.xxhash64("signature"), F.col("_blocks")))
    placed = placed.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return placed.select("pivot", "signature", "_own", F.least("_own", "_with").alias("_low"), F.greatest("_own", "_with").alias("_high"))


def link_sets(docs: DataFrame, sets: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between signatures that hold all linked classes together."""
    keyed = sets.where("n_shingles > 0").select("signature", F.explode("keys").alias("fragment"))
    shared = keyed.groupBy("fragment").agg(F.min("signature").alias("pivot"), F.max("signature").alias("_last")).where("pivot != _last")
    shared = saved(shared.select("fragment", "pivot"), "shared-fragments")
    members = joined_in_turns(keyed, shared, "fragment", ["pivot", "signature"])
    members = saved(members.distinct(), "candidate-groups")
    # One document stands for each class.
    chosen = sets.join(members.select("signature").distinct(), "signature", "left_semi").groupBy("signature", "n_shingles").agg(
        F.min(key).alias(key), F.first("sketch").alias("sketch"))
    chosen = saved(chosen, "candidate-classes")

    def sift(table: pa.Table) -> pa.Table:
        names = table.column("signature").to_numpy()
        groups = possible_groups(table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist(), percent)
        pivots = [np.full(len(group), names[group].min()) for group in groups]
        none = [np.zeros(0, np.int64)]
        return pa.table({"pivot": np.concatenate(pivots or none), "signature": np.concatenate([names[group] for group in groups] or none)})

    sketched = in_blocks(members, chosen).join(chosen.select("signature", "n_shingles", "sketch"), "signature")
    sifted = sketched.select("pivot", "_low", "_high", "signature", "n_shingles", "sketch").groupBy("pivot", "_low", "_high").applyInArrow(
        sift, "pivot bigint, signature bigint")
    members = saved(sifted.distinct(), "sifted-groups")
    chosen = saved(chosen.drop("sketch").join(members.select("signature").distinct(), "signature", "left_semi"), "sifted-classes")
    placed = in_blocks(members, chosen)
    texts = docs.select(key, text).join(offered(chosen.select(key, "signature")), key)

    def compare(table: pa.Table) -> pa.Table:
        found = {}
        for signature, elements in zip(table.column("signature").to_pylist(), text_shingles(table.column(text).combine_chunks(), words)):
            elements = np.unique(elements)
            if set_signature(elements) == signature:  # of texts under one repeated id, the right one
                found[signature] = elements
        own = dict(zip(table.column("signature").to_pylist(), table.column("_own").to_pylist()))
        low, high = table.column("_low")[0].as_py(), table.column("_high")[0].as_py()
        order = sorted(found, key=lambda s: own[s] != low)
        split = sum(own[s] == low for s in order) if low != high else 0
        links = joining_links([found[s] for s in order], percent, split) if low == high or split else []
        return pa.table({"a": pa.array([order[x] for x, _ in links], pa.int64()), "b": pa.array([order[y] for _, y in links], pa.int64())})

    return placed.join(texts, "signature").groupBy("pivot", "_low", "_high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links."""
    # Documents without a key hold groups together like others, so rows need one that is never null.
    own = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    groups = _groups_by_key(docs.select(own.alias("_row"), text), "_row", text, words, percent)
    return groups.select(F.col("_row.key").alias(key), "n_shingles", F.col("component_id.key").alias("component_id"))


def _groups_by_key(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The groups of documents of which none has a null key."""
    sets = saved(describe_sets(docs, key, text, words, percent), "ngram-sets")
    links = saved(link_sets(docs, sets, key, text, words, percent), "ngram-links")
    roots = connected_components(links)
    classes = sets.where("n_shingles > 0").groupBy("signature").agg(F.min(key).alias("_least"))
    classes = classes.join(roots.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.coalesce("component", "signature"))
    least = classes.groupBy("component").agg(F.min("_least").alias("component_id"))
    known = saved(classes.join(least, "component").select("signature", "component_id"), "ngram-classes")
    alone = F.col("n_shingles") == 0
    return sets.select(key, "n_shingles", "signature").join(known, "signature", "left").select(
        key, "n_shingles", F.when(alone, F.col(key)).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest key.

    A document is told by its key (null: after all others) and its text, so that repeated
    keys don't stand for each other; exact repeats of a row are one document.  All
    documents without words stay."""
    last = F.lit(2**63 - 1)
    placed = docs.withColumn("_place", F.struct(F.coalesce(F.col(key), last).alias("key"), F.xxhash64(text).alias("text")))
    groups = _groups_by_key(placed, "_place", text, words, percent)
    removed = saved(groups.where(F.col("_place") != F.col("component_id")).select("_place").distinct(), "later-of-groups")
    repeated = saved(groups.groupBy("_place").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_place"), "repeated-rows")
    left = placed.join(offered(removed), "_place", "left_anti")
    once = left.join(offered(repeated), "_place", "left_anti")
    again = left.join(offered(repeated), "_place", "left_semi").dropDuplicates(["_place"])
    return once.unionByName(again).drop("_place")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
