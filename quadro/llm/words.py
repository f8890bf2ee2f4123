"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space. Texts are taken from
Arrow arrays in slices of about `SLICE_BYTES`, so memory follows the slice
(or the longest single text) and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, 0 to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(n + 1, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts. Text i has words `first[i]:first[i + 1]`;
    word j has bytes `start[j]:end[j]` of `data` and the 64-bit `hash[j]`."""

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of k words, and whether word j starts one that
        ends within its text."""
        n = len(self.hash)
        inside = np.zeros(n, bool)
        if n < k:
            return np.zeros(n, np.uint64), inside
        total = np.zeros(n - k + 1, np.uint64)
        for i in range(k):
            total = total * np.uint64(_BASE) + self.hash[i:n - k + 1 + i]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        inside[:n - k + 1] = text[:n - k + 1] == text[k - 1:]
        return np.concatenate([mix(total), np.zeros(k - 1, np.uint64)]), inside


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text; a longer text stands alone."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0).cast(pa.int64()))
    begin = taken = 0
    for i, size in enumerate(sizes.tolist()):
        if taken and taken + size > SLICE_BYTES:
            yield begin, i
            begin, taken = i, 0
        taken += size + 1
    if begin < len(sizes):
        yield begin, len(sizes)


def split(texts: pa.Array, fold_case: bool) -> Words:
    """The words of every text; NULL counts as empty. With `fold_case`,
    hashes treat A-Z as a-z."""
    col = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(col.buffers()[1], np.int64, len(col) + 1, col.offset * 8)
    raw = col.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    at = offsets - offsets[0]
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends[:-1] &= ~word[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_FOLDED if fold_case else _BYTE)[data] * power[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, at, np.searchsorted(start, at), start, end, hashes)
