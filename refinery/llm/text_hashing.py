"""Vectorised hashing of words and byte strings over whole Arrow batches of text.

The functions work on the raw UTF-8 bytes of a batch, laid end to end, so that
one NumPy expression serves every document at once. Hashes are polynomials over
random 64-bit byte values, modulo 2**64; the values come from a fixed seed, so
every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20250711))
BYTE_VALUES = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 8: its powers repeat as late as possible
WORD_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WORD_SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; ``size - 1`` fewer values than bytes.

    Hashes of neighbouring strings combine into those of longer ones, so the
    work grows with the logarithm of ``size``. Apply ``mix`` before using parts of a hash.
    """
    if len(data) < size:
        return np.zeros(0, np.uint64)
    part, width, out, done = BYTE_VALUES[data], 1, None, 0
    while True:
        shift = np.uint64(pow(int(BASE), width, 2**64))
        if size & width:
            out = part if out is None else out[: len(part) - done] * shift + part[done:]
            done += width
        if done == size:
            return out[: len(data) - size + 1]
        part = part[:-width] * shift + part[width:]
        width *= 2


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and its n + 1 offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` text bytes each; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes without ASCII white space; runs never cross rows."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    solid = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """One 64-bit hash for each word; ``lower`` folds A-Z to a-z first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    letters = data[np.repeat(starts, lengths) + within]
    if lower:
        letters = _LOWER[letters]
    terms = BYTE_VALUES[letters] * powers(BASE, int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, in ascending order: ``(values, n + 1 offsets)``.

    A text with fewer than ``size`` words gives its whole word sequence as one
    shingle; a text without words gives none.
    """
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.bincount(rows, minlength=len(column)) if len(rows) else np.zeros(len(column), np.int64)
    first = np.cumsum(counts) - counts
    n = len(hashes)
    value, alive = np.zeros(n, np.uint64), np.ones(n, bool)
    position = np.arange(n) - np.repeat(first, counts)
    left = np.repeat(counts, counts) - position
    for k in range(size):
        here = left > k
        shifted = np.append(hashes[k:], np.zeros(min(k, n), np.uint64))
        value = np.where(here, mix(value * BASE + shifted + np.uint64(k)), value)
        alive &= here | (position == 0)
    value, row = value[alive], rows[alive]
    cuts = np.searchsorted(row, np.arange(len(column) + 1))
    for start, stop in pairwise(cuts.tolist()):
        value[start:stop].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[fresh], np.append(0, np.cumsum(fresh))[cuts]
