"""Document fingerprints by one-permutation MinHash with optimal densification.

Each five-word shingle is hashed once; part of the hash names one of ``BINS`` bins and
the bin keeps its smallest value.  An empty bin takes the value of a filled one, found
by going through the bins in an order that depends only on the empty bin's number, so that
similar documents fill theirs alike.  Of every value only the lowest ``BITS`` bits are
stored: one hexadecimal digit per bin.

``likeness`` estimates the share of shingles in common (Jaccard).  Unrelated bins agree
by chance once in 2 ** BITS, which the estimate corrects for.  With 512 bins its
standard error is at most 0.025.

Defined results: null and wordless texts have an empty fingerprint, fully like each
other and unlike all else; texts of under five words have one shingle.  Equal texts
have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kirana.llm.shingles import chunks, scramble, shingle_hashes, word_hashes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
EMPTY = np.uint64(2**64 - 1)
# For each bin, all bins in a pseudorandom order, and the turn of each in that order.
DONORS = np.argsort(scramble(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
TURNS = np.argsort(DONORS, axis=1)
# Copied values get other digits in other bins, so that chance agreement stays independent.
SALTS = scramble(np.arange(BINS, dtype=np.uint64) + np.uint64(2**40))


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row (a row with none filled stays empty): bin c tries
    donors in the order ``DONORS[c]`` until one is filled."""
    bins, filled = bins.copy(), bins != EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for attempt in range(24):
        donor = DONORS[column, attempt]
        hit = filled[row, donor]
        bins[row[hit], column[hit]] = bins[row[hit], donor[hit]]
        row, column = row[~hit], column[~hit]
    # Short texts fill few bins; the first of those in a bin's order is found directly.
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else []
    for r, columns in zip(row[starts], np.split(column, starts[1:])) if len(row) else ():
        donors = np.flatnonzero(filled[r])
        bins[r, columns] = bins[r, donors[TURNS[columns[:, None], donors].argmin(axis=1)]]
    return bins


def bin_minima(shingles: np.ndarray, counts: np.ndarray, n_bins: int = BINS) -> np.ndarray:
    """One row per text with the smallest hash in each bin."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = text * n_bins + (shingles >> np.uint64(48)).astype(np.int64) % n_bins
    bins = np.full(len(counts) * n_bins, EMPTY)
    np.minimum.at(bins, place, shingles & np.uint64(2**48 - 1))
    return bins.reshape(-1, n_bins)


def _fingerprints(column: pa.Array) -> list[str]:
    digits, out = np.frombuffer(b"0123456789abcdef", dtype=np.uint8), []
    for first, last, data, ends in chunks(column):
        shingles, counts = shingle_hashes(*word_hashes(data, ends), SHINGLE_WORDS)
        for start in range(0, last - first, 1024):
            own = counts[start:start + 1024]
            begin = int(counts[:start].sum())
            dense = densify(bin_minima(shingles[begin: begin + int(own.sum())], own))
            codes = digits[(scramble(dense ^ SALTS) & np.uint64(2**BITS - 1)).astype(np.int64)]
            out += [bytes(c).decode() if n else "" for c, n in zip(codes, own)]
    return out


def fingerprint(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace the text columns that ``texts`` maps from by the fingerprint columns it maps to."""
    kept = [c for c in df.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array(_fingerprints(batch.column(len(kept) + k)), pa.string()) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in range(len(kept))] + prints, names=[*kept, *texts.values()])

    schema = df.select(kept).withColumns({out: F.lit("") for out in texts.values()}).schema
    return df.select(*kept, *texts).mapInArrow(run, schema)


def estimate(left: str, right: str) -> float:
    """Estimated Jaccard similarity of two fingerprints, chance agreement taken off."""
    if not left or not right:
        return float(left == right)
    same = np.mean(np.frombuffer(left.encode(), np.uint8) == np.frombuffer(right.encode(), np.uint8))
    chance = 2.0 ** -BITS
    return float(min(1.0, max(0.0, (same - chance) / (1 - chance))))


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """``estimate`` for columns; null fingerprints count as empty."""
    return pd.Series([estimate(a, b) for a, b in zip(left.fillna(""), right.fillna(""))])
