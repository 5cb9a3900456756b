"""Vectorised word and word-window hashes of Arrow string columns.

A word is a maximal run of bytes outside space and \\x09-\\x0D. All functions work
on the column's byte buffer in slices of a few megabytes, so memory stays bounded
by the longest single text, and equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, step in (("up", self.base), ("down", self.inverse)):
                row = np.full(size, step, dtype=np.uint64)
                row[0] = 1
                setattr(self, name, np.multiply.accumulate(row))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0xD6E8FEB86659FD93)
_WORD_POWERS = _Powers(0xA24BAED4963EE407)


@dataclass
class Words:
    """Word hashes of consecutive texts: text i owns hashes[first[i]:first[i + 1]]."""

    row: int
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Yield the word hashes of a string column, slice by slice; null counts as empty.

    `row` is the position of a slice's first text in the column. With `lower`,
    the letters A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield _hash_words(at, data[ends[at]:ends[upto]], ends[at:upto + 1] - ends[at], lower)
        at = upto


def _hash_words(row: int, data: np.ndarray, ends: np.ndarray, lower: bool) -> Words:
    n = len(data)
    if not n:
        return Words(row, np.zeros(0, np.uint64), np.zeros(len(ends), np.int64))
    solid = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[ends] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
    after = np.concatenate((solid[1:], [False])) & ~edge[1:]
    start, stop = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    up, down = _BYTE_POWERS(n)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_LOWER_BYTES if lower else _BYTES)[data] * up)))
    hashes = mix((total[stop] - total[start]) * down[start])
    return Words(row, hashes, np.searchsorted(start, ends).astype(np.int64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; entry i covers words i to i + size - 1."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS(n)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    return mix((total[size:] - total[:n - size + 1]) * down[:n - size + 1] + np.uint64(size))


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of `size` words lie inside one text, for texts bounded by `first`."""
    n = int(first[-1])
    if n < size:
        return np.zeros(0, dtype=bool)
    end_of = np.repeat(first[1:], np.diff(first))
    return end_of[:n - size + 1] >= np.arange(n - size + 1) + size
