"""Byte-level BPE encoding and decoding by replaying merges over many texts at once.

Texts are split by the tokenizer's pattern, and only distinct words are encoded.  The
words of a block of texts form one byte sequence with an inverted index from merge
rank to the positions where that pair stands.  Merges are applied in rank order, each
to all its positions at once; only the pairs next to a merged one are looked up again
and entered in the index.  A block is a few megabytes of the texts that a task is handed, so memory is
bounded by the block, and each can be computed again on its own.

Defined results: a null text encodes to no tokens, like an empty one; special tokens
are ordinary text; bytes that are not UTF-8 survive the round trip.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer splits text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 400_000
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 1 << 22
NONE = np.int64(1 << 40)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class MergeTable:
    """Ranks of all pairs of tokens whose bytes together are a token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        found = [(self.rank[t[:k]] * len(tokens) + self.rank[t[k:]], i) for i, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in self.rank and t[k:] in self.rank]
        found.sort()
        self.pairs = np.array([p for p, _ in found] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.merged = np.array([r for _, r in found] + [NONE], dtype=np.int64)
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it doesn't merge."""
        wanted = left * len(self.tokens) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)


def encode_alone(word: bytes, table: MergeTable) -> list[int]:
    """One word by repeatedly merging its leftmost pair of lowest rank."""
    parts = [bytes([b]) for b in word]
    while len(parts) > 1:
        rank, at = min((table.rank.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NONE:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [table.rank[p] for p in parts]


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and where each word's ids begin (one more at the end)."""
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends, n = np.cumsum(lengths), len(data)
    # Position n stands for "no neighbour".
    token = np.append(table.of_byte[data], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[lengths > 0] - 1] = n
    before[(ends - lengths)[lengths > 0]] = n
    current = np.full(n + 1, NONE)
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []
    odd_words: set[int] = set()

    def enter(at: np.ndarray) -> np.ndarray:
        """Look up the pairs that begin at ``at`` and index them; returns their ranks."""
        ranks = np.where(after[at] == n, NONE, table.ranks(token[at], token[after[at]]))
        current[at] = ranks
        order = np.argsort(ranks, kind="stable")
        order = order[: np.searchsorted(ranks[order], NONE)]
        if len(order):
            of = ranks[order]
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            for rank, places in zip(of[starts].tolist(), np.split(at[order], starts[1:])):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(places)
        return ranks

    enter(np.arange(n))
    while waiting:
        rank = heapq.heappop(waiting)
        places = index.pop(rank)
        at = np.unique(np.concatenate(places)) if len(places) > 1 else places[0]
        at = at[current[at] == rank]
        if not len(at):
            continue
        # Of pairs that overlap in a row, the first, third, ... merge.
        apart = np.append(True, after[at[:-1]] != at[1:])
        if not apart.all():
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(apart, number, 0))) % 2 == 0]
        gone = after[at]
        token[at], current[gone], token[gone] = rank, NONE, -1
        after[at] = after[gone]
        before[after[at]] = at
        previous = before[at]
        touched = np.unique(np.concatenate([at, previous[previous != n]]))
        early = touched[enter(touched) < rank]
        if len(early):  # a pair that should have come first: such words are encoded alone
            odd_words.update(np.searchsorted(ends, early, side="right").tolist())
    alive = token[:n] >= 0
    counts = np.append(0, np.cumsum(alive))
    starts = counts[np.append(0, ends)]
    ids = token[:n][alive].astype(np.int32)
    if odd_words:
        parts = np.split(ids, starts[1:-1])
        for k in odd_words:
            parts[k] = np.array(encode_alone(words[k], table), dtype=np.int32)
        ids, starts = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
    return ids, starts


class _Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _gather(ids: np.ndarray, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given words in a row, and how many each word has."""
    counts = starts[words + 1] - starts[words]
    ends = np.cumsum(counts)
    return ids[np.repeat(starts[words] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], counts


class Encoder:
    """Encodes texts in slices of a few megabytes; words met before are only looked up."""

    def __init__(self, tokens: list[bytes]):
        self.table, self.split = MergeTable(tokens), regex.compile(SPLIT_PATTERN)
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.starts = _Words(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, text: bytes) -> np.ndarray:
        """The number of every word of a text, in order; the words of a long one are never held together."""
        text = text.decode("utf-8", "surrogateescape")
        found = self.split.findall(text) if len(text) < SLICE_BYTES else map(regex.Match.group, self.split.finditer(text))
        return np.fromiter(map(self.known.__getitem__, found), dtype=np.int32)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first text, after the last, the token ids of those texts in a row, where each text's begin and end)."""
        first = 0
        while first < len(texts):
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            numbered, size, last, before = [], 0, first, len(self.known)
            while last < len(texts) and size < SLICE_BYTES:
                text = texts[last].as_py() or b""
                numbered.append(self._numbers(text))
                size, last = size + len(text), last + 1
            new = [w.encode("utf-8", "surrogateescape") for w in islice(self.known, before, None)]
            if new:
                more, places = replay_merges(new, self.table)
                self.ids, self.starts = np.concatenate([self.ids, more]), np.concatenate([self.starts, places[1:] + self.starts[-1]])
            ids, counts = _gather(self.ids, self.starts, np.concatenate(numbered))
            yield first, last, ids, np.append(0, np.cumsum(counts))[np.append(0, np.cumsum([len(x) for x in numbered]))]
            first = last


def encode(df: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Replace ``text`` by ``out``, the array of its token ids."""
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for batch in batches:
            for first, last, ids, ends in encoder.slices(batch.column(len(kept))):
                column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(first, last - first) for k in range(len(kept))] + [column], names=[*kept, out])

    schema = df.select(kept).withColumn(out, F.array(F.lit(0))).schema
    return df.select(*kept, F.col(text).cast("binary").alias(text)).mapInArrow(run, schema)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Replace ``ids`` by ``out``, the bytes that the tokens stand for."""
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in df.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_joined(x.values.to_numpy(), tokens.value, b"") if x.is_valid else b"" for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in range(len(kept))] + [pa.array(found, pa.binary())], names=[*kept, out])

    return df.select(*kept, ids).mapInArrow(run, df.select(kept).withColumn(out, F.lit(b"")).schema)


def _joined(ids: np.ndarray, pieces: list[bytes], between: bytes) -> bytes:
    return between.join(map(pieces.__getitem__, ids.tolist()))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the text decoded from them.

    Each slice of texts is encoded, decoded and digested before the next, so ids and decoded texts
    never leave the task that makes them."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, as_text = Encoder(tokens.value), [b"%d" % i for i in range(len(tokens.value))]
        for batch in batches:
            for first, last, ids, ends in encoder.slices(batch.column(1)):
                each = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                digests = [[hashlib.sha256(_joined(x, pieces, between)).hexdigest() for x in each]
                           for pieces, between in ((as_text, b" "), (tokens.value, b""))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.diff(ends)), *map(pa.array, digests)],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.select("doc_id").withColumns({"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}).schema
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(read_table(spark, folder, "documents"), ranks)
