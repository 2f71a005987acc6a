"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A text is read as UTF-8 bytes. A table says which bytes belong to words and what
each byte counts as, so ASCII letters can be lower-cased on the way. Bytes beyond
ASCII always belong to words, hence no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of a batch that Spark hands to a worker, unless the session has a limit; a longer row comes alone.
BATCH_BYTES = 8_000_000
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def limit_batches(spark: SparkSession) -> None:
    """Bounds batches by bytes as well as rows, since rows hold whole texts."""
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, str(BATCH_BYTES))


class Words(NamedTuple):
    """Words of consecutive texts; text i has words `first[i]` to `first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def spaced() -> np.ndarray:
    """Word bytes: all but the space and the control characters from tab to carriage return."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def alphanumeric() -> np.ndarray:
    """Word bytes: ASCII letters and digits, and everything beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[128:] = True
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)):
        inside[low : high + 1] = True
    return inside


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]
_powers: list[np.ndarray] = []


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash's base, and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, _INVERSE):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            both.append(np.multiply.accumulate(powers))
        if size > SLICE_BYTES + 1:
            return both[0], both[1]
        _powers[:] = both
    return _powers[0], _powers[1]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... (counts[i] of them) for every i, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of `data[begin[i]:end[i]]`, from one running sum over all bytes."""
    powers, inverses = powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = values[data]
    terms *= powers[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[end] - sums[begin]) * inverses[begin])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes in all."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, min(stop, n)
        start = min(stop, n)


def hashed_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, values: np.ndarray = FOLDED) -> Words:
    """Words of the texts in `data[offsets[0]:offsets[-1]]`, with A-Z read as a-z unless `values` is EXACT."""
    low = int(offsets[0])
    data, offsets = data[low : int(offsets[-1])], offsets - low
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), empty, empty)
    within = inside[data]
    starts = within.copy()
    starts[1:] &= ~within[:-1]
    cuts = offsets[:-1][offsets[:-1] < n]
    starts[cuts] = within[cuts]
    ends = within.copy()
    ends[:-1] &= ~within[1:]
    before = offsets[1:][offsets[1:] > 0] - 1
    ends[before] = within[before]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, begin, end, values)
    return Words(hashes, np.searchsorted(begin, offsets), begin + low, end + low)


def each_words(column: pa.Array | pa.ChunkedArray, inside: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first text, last text + 1, their words) for slices of a batch, in order."""
    data, offsets = text_bytes(column)
    for start, stop in slices(offsets):
        yield start, stop, hashed_words(data, offsets[start : stop + 1], inside)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words within a text, and the first shingle of each text.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    n = np.diff(words.first)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(n)), counts)
    at = np.arange(first[-1]) - first[owner] + words.first[owner]
    last = words.first[owner + 1]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < last
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else total
        total = mixed(total * _BASE + np.where(there, word, np.uint64(k + 1)))
    return total, first
