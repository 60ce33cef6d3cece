"""Hashes of word shingles for whole batches of texts at once, with numpy.

A word is a run of anything but ASCII white space; A-Z count as a-z.  A text's
shingles are its runs of ``size`` words; a text with fewer words has its whole
sequence as its only shingle, and one without words has none.  Words and shingles are
64-bit hashes that depend on nothing but their bytes, so they agree across executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], dtype=np.uint64)
#: Texts are hashed in groups of about this many bytes.
CHUNK_BYTES = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse, as far as they have been needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.ones(max(n, CHUNK_BYTES), dtype=np.uint64)
            steps[1:] = _BASE
            self.up = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie in a row in ``data``; number of words of each."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    word = ~_IS_SPACE[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[ends] = border[0] = True
    begin = np.flatnonzero(word & (border[:-1] | np.append(True, ~word[:-1])))
    end = np.flatnonzero(word & (border[1:] | np.append(~word[1:], True)))
    up, down = _POWERS.upto(len(data))
    sums = np.cumsum(_BYTE[data] * up)
    hashes = (sums[end] - sums[begin] + _BYTE[data[begin]] * up[begin]) * down[begin]
    return scramble(hashes), np.diff(np.append(0, np.searchsorted(begin, ends)))


def shingle_hashes(hashes: np.ndarray, n_words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and the number of each text's shingles."""
    counts = np.where(n_words > 0, np.maximum(1, n_words - size + 1), 0)
    ends, word_ends = np.cumsum(counts), np.cumsum(n_words)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(ends[-1] if len(ends) else 0) + (word_ends - n_words - ends + counts)[text]
    total = np.zeros(len(first), dtype=np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for k in range(size):
        part = padded[first + k] * _PLACE[k]
        if k:  # texts with fewer words end earlier
            part[first + k >= word_ends[text]] = 0
        total += part
    return scramble(total), counts


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, after the last text, their bytes, where each ends) of a string column;
    null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first + 1: last + 1] - offsets[first]
        first = last


def text_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text of a column, in order, the hashes of its shingles, repeats included."""
    for _, _, data, ends in chunks(column):
        found, counts = shingle_hashes(*word_hashes(data, ends), size)
        yield from np.split(found, np.cumsum(counts)[:-1])
