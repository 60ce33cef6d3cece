"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set if over half of the hashes of the text's word shingles have
it set.  Two fingerprints link if they differ in at most ``RADIUS`` bits.  Two numbers that
differ in r bits differ by at most r in how many bits they have set.  So the distinct
fingerprints are laid out by that count: a band holds ``RADIUS + 1`` neighbouring counts, and only
a band and the next can hold links.  Bands are cut into tiles of about ``TILE`` fingerprints,
each stored as one row, and every pair of tiles that can hold links is one group for a task.  In it,
numpy takes the exclusive or of all pairs and counts the bits, part by part, and leaves out
parts whose counts of set bits are too far apart.

Equal fingerprints are one from the start.  Of the links found, a task returns only those that
join what earlier ones had not joined, so a family of near copies yields no more links than it has
members.  Components of the links are the groups.  The comparisons, not the rows, grow with the
square of the number of different fingerprints.

Defined results: null and wordless texts have fingerprint zero, linked like any other; texts with
fewer words than a shingle have their whole sequence as only one; rows without an id hold groups
together like others, but give them no name; repeated rows are each returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.llm.tables import given_back, saved
from kirana.sources.tables import read_table

RADIUS = 4
SHINGLE_WORDS = 4
HASH_SEED = 42
TILE = 1 << 17
#: Words that are hashed at once.
PART_WORDS = 100_000
# Bits of each byte value, and where the counts of each of a hash's eight bytes begin.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACES = np.arange(8, dtype=np.int64) * 256


def _word_parts(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in parts that share ``overlap`` words.  Splitting bytes without a
    separator splits at the six ASCII white-space characters."""
    before: list[bytes] = []
    while text:
        words = text.split(None, PART_WORDS)
        text = words.pop() if len(words) > PART_WORDS else b""
        words = before + words
        yield words
        before = words[-overlap:] if overlap else []


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number."""
    counts, n = np.zeros(2048, dtype=np.int64), 0
    for words in _word_parts(text.lower(), size - 1):
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        if n == 0 and 0 < len(words) < size:
            first, last = [0], [len(joined)]
        else:
            first, last = np.append(0, ends + 1)[: max(0, len(words) - size + 1)].tolist(), ends[size - 1:].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], dtype=np.uint64)
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048)
        n += len(hashes)
    often = (counts.reshape(8, 256) @ BITS).ravel() * 2 > n
    return int(np.packbits(often, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` by ``out``, its fingerprint as a signed number."""
    kept = [c for c in docs.columns if c not in (text, out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py() or b"", size) for t in batch.column(len(kept))), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(len(kept))), pa.array(prints.view(np.int64))], names=[*kept, out])

    schema = docs.select(kept).withColumn(out, F.lit(0).cast("long")).schema
    return docs.select(*kept, F.col(text).cast("binary").alias(text)).mapInArrow(run, schema)


class _Parts:
    """Which numbers are joined; remembers the links that did it."""

    def __init__(self, n: int):
        self.of, self.links = np.arange(n), []

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            apart = self.of[left] != self.of[right]
            left, right = left[apart], right[apart]
            if not len(left):
                return
            for k in np.unique(self.of[left], return_index=True)[1]:
                a, b = int(left[k]), int(right[k])
                if self.of[a] != self.of[b]:
                    self.links.append((a, b))
                    self.of[self.of == self.of[b]] = self.of[a]


def joining_links(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Pairs of fingerprints, one of ``left`` and one of ``right`` (or both of ``left``), that differ in at
    most ``radius`` bits and together join whatever all such pairs would."""
    left = left[np.argsort(np.bitwise_count(left), kind="stable")]
    right = left if right is None else right[np.argsort(np.bitwise_count(right), kind="stable")]
    own = right is left
    parts, shift = _Parts(len(left) + (0 if own else len(right))), 0 if own else len(left)
    left_set, right_set = np.bitwise_count(left).astype(np.int64), np.bitwise_count(right).astype(np.int64)
    for i in range(0, len(left), 64):
        some = left[i: i + 64]
        low = max(i if own else 0, int(np.searchsorted(right_set, left_set[i] - radius)))
        high = int(np.searchsorted(right_set, left_set[i + len(some) - 1] + radius, side="right"))
        for j in range(low, high, 2048):
            near = np.bitwise_count(some[:, None] ^ right[j: min(j + 2048, high)]) <= radius
            if near.any():
                a, b = np.nonzero(near)
                parts.join(a + i, b + j + shift)
    values = left if own else np.concatenate([left, right])
    return [(int(values[a]), int(values[b])) for a, b in parts.links]


def link_fingerprints(prints: DataFrame, fingerprint: str = "fingerprint", radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that hold together all of the distinct fingerprints that are near enough."""
    banded = prints.select(F.col(fingerprint).alias("print")).withColumn("band", F.floor(F.bit_count("print") / (radius + 1)).cast("int"))
    sizes = {row["band"]: row["n"] for row in banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = [-(-sizes.get(band, 0) // tile) for band in range(64 // (radius + 1) + 2)]
    of = lambda band: F.get(F.array(*[F.lit(p) for p in pieces]), band)
    tiles = saved(banded.withColumn("piece", F.pmod(F.xxhash64("print"), of(F.col("band"))).cast("int"))
                  .groupBy("band", "piece").agg(F.collect_list("print").alias("prints")), "fingerprint-tiles")
    # Every tile meets those of its own band, itself included, and those of the bands beside it.
    pair = lambda low, a, high, b: F.struct(low.alias("low"), a.alias("a"), high.alias("high"), b.alias("b"))
    band, piece = F.col("band"), F.col("piece")
    numbers = lambda of_band: F.when(of(of_band) > 0, F.sequence(F.lit(0), of(of_band) - 1)).otherwise(F.array().cast("array<int>"))
    meets = F.concat(F.transform(numbers(band), lambda p: pair(band, F.least(piece, p), band, F.greatest(piece, p))),
                     F.transform(numbers(band + 1), lambda p: pair(band, piece, band + 1, p)),
                     F.when(band > 0, F.transform(numbers(band - 1), lambda p: pair(band - 1, p, band, piece))).otherwise(F.array()))
    pairs = sum(p * (p + 1) // 2 + p * q for p, q in zip(pieces, pieces[1:] + [0]))

    def compare(table: pa.Table) -> pa.Table:
        sides = [np.array(x.values.to_numpy().view(np.uint64)) for x in table.column("prints")]
        alone = table.column("meets")[0].as_py()
        links = []
        if len(sides) == 2 or (alone["low"], alone["a"]) == (alone["high"], alone["b"]):
            links = joining_links(sides[0], sides[1] if len(sides) == 2 else None, radius)
        ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    # The rows are few and large in work, so they get tasks by their number, not by their bytes.
    spread = tiles.select(F.explode(meets).alias("meets"), "prints").repartition(max(1, 2 * pairs), "meets")
    return spread.groupBy("meets").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS, size: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable by links."""
    prints = saved(add_fingerprints(docs.select(key, text), text, "fingerprint", size), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("_least"), F.count(F.lit(1)).alias("_copies")), "distinct-fingerprints")
    roots = connected_components(saved(link_fingerprints(classes, radius=radius), "fingerprint-links"))
    classes = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("_least").alias("component_id"))
    known = saved(classes.join(least, "component").select("fingerprint", "component_id", "_copies"), "fingerprint-groups")
    return given_back(prints, known, "fingerprint", "_copies").select(key, "fingerprint", "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and group of every document of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
