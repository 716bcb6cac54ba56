"""Splitting Arrow batches of text into words, and hashing words, with numpy.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage
return).  Texts of a batch are handled as one byte array, half a megabyte
at a time, so the cost per text is small and memory stays bounded however
many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 512 << 10

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_EMPTY = np.zeros(0, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(256, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n + 1, _BASE, dtype=np.uint64)
    down = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Texts:
    """Some texts of a batch: rows ``first`` to ``first + count``, their bytes
    one after another, and where each begins (``offsets``, one more than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte range and hash of each, and the position of
    each text's first word (``first``, one more than texts)."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def texts(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column (null as empty), about ``limit`` bytes at
    a time; a longer text comes alone."""
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lowered(chunk: Texts) -> Texts:
    """``chunk`` with A-Z and the accented capitals of Latin-1 in lower case."""
    data = _LOWER[chunk.data]
    # In UTF-8 those capitals are C3 80 to C3 9E, and their small letters lie 20 higher.
    high = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[high] += 32
    return Texts(chunk.first, data, chunk.offsets)


def split_words(chunk: Texts, fold_case: bool = False, blank: np.ndarray = SPACE, hashed: bool = True) -> Words:
    """Find and hash the words of ``chunk``; ``fold_case`` reads A-Z as a-z,
    and ``blank`` tells which bytes stand between words."""
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, _EMPTY, np.zeros(len(offsets), dtype=np.int64))
    inside = ~blank[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < n)]
    starts[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(begin, offsets)
    if not hashed:
        return Words(begin, end, _EMPTY, first)
    size = max(CHUNK_BYTES, n)
    up, down = _powers(size)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    return Words(begin, end, hashes, first)


def windows(words: Words, width: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each text's first run.

    A text with fewer words has no run, or with ``whole`` its whole word
    sequence as one run.
    """
    count = np.diff(words.first)
    runs = np.maximum(count - width + 1, 0)
    first = np.concatenate([[0], np.cumsum(np.where((runs == 0) & (count > 0), 1, runs) if whole else runs)])
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(first[-1], dtype=np.uint64)
    if len(out) == 0:
        return out, first
    per_text = np.diff(first)
    start = np.arange(len(out)) + np.repeat(words.first[:-1] - first[:-1], per_text)
    length = np.repeat(np.minimum(count, width), per_text)
    last = len(words.hashes) - 1
    for j in range(width):
        part = words.hashes[np.minimum(start + j, last)] * weights[j]
        out += np.where(length > j, part, np.uint64(0)) if whole else part
    return mix(out + length.astype(np.uint64)), first


def joined(chunk: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text joined and closed by single spaces.

    Returns the bytes, led by one extra space, and where each text begins.
    """
    rank = np.zeros(len(chunk.data) + 1, dtype=np.int8)
    np.add.at(rank, words.begin, 1)
    np.add.at(rank, words.end, -1)
    keep = np.cumsum(rank[:-1], dtype=np.int8) > 0
    last = np.zeros(len(words.end), dtype=bool)
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    gaps = words.end[~last]
    keep[gaps] = True
    source = chunk.data.copy()
    source[gaps] = 32
    before = np.concatenate([[0], np.cumsum(keep)])[chunk.offsets]
    begins = before + np.arange(len(before)) + 1
    out = np.full(begins[-1], 32, dtype=np.uint8)
    place = np.ones(len(out), dtype=bool)
    place[0] = False
    place[begins[1:] - 1] = False
    out[place] = source[keep]
    return out, begins


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each stretch from one position of ``first`` to the next."""
    total = np.concatenate([np.zeros(1, dtype=np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


class Tally:
    """Counts of 64-bit keys, held as sorted arrays."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, values: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            values = np.sort(values)
            edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
            values, counts = values[edges], np.diff(np.append(edges, len(values)))
        self.waiting.append((values, counts))
        self.held += len(values)
        if self.held > max(1_000_000, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        if len(keys):
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            keys, counts = keys[edges], np.add.reduceat(counts, edges)
        self.keys, self.counts, self.waiting, self.held = keys, counts, [], 0


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
