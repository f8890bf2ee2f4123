"""Wavelet matrix: a token sequence in bit-planes with rank support.

Each plane holds one bit of every value, highest bit first; after a plane the
values with a 0 move before those with a 1, order kept otherwise. Counts of
ones per block of 512 bits let `access`, `rank` and `select` answer in a
number of steps that depends on the bits of a value and not on the length.

A file holds a header, the documents' ids and ends, then the planes:
``magic, planes, documents, tokens | id and end of each document | for each
plane: zeros, ones before each block, packed bits``. Numbers are little-endian
64-bit integers, ones before a block 32-bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAGIC = 0x31584D5741435551
BLOCK_BITS = 512


def _smallest(bits: int) -> type:
    return np.uint8 if bits <= 8 else np.uint16 if bits <= 16 else np.uint32


@dataclass
class Plane:
    zeros: int
    before: np.ndarray     # ones before each block
    bits: np.ndarray       # packed, lowest bit first

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1

    def ones(self, at: np.ndarray | int) -> np.ndarray:
        """Ones before each position."""
        at = np.atleast_1d(np.asarray(at, np.int64))
        out = self.before[at // BLOCK_BITS].astype(np.int64)
        first = at // BLOCK_BITS * (BLOCK_BITS // 8)
        for i, (lo, hi, rest) in enumerate(zip(first, at >> 3, at & 7)):
            out[i] += int(np.bitwise_count(self.bits[lo:hi]).sum())
            if rest:
                out[i] += int(self.bits[hi] & ((1 << int(rest)) - 1)).bit_count()
        return out


@dataclass
class WaveletMatrix:
    length: int
    planes: list[Plane]

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """From a sequence of unsigned integers."""
        planes, width = [], max(int(values.max(initial=0)).bit_length(), 1)
        values = values.astype(_smallest(width))
        for bit in reversed(range(width)):
            one = (values & values.dtype.type(1 << bit)) != 0
            bits = np.packbits(one, bitorder="little")
            padded = np.zeros(-(-(len(values) + 1) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            padded[:len(bits)] = bits
            per_block = np.bitwise_count(padded).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint32)
            zeros = len(one) - int(np.count_nonzero(one))
            planes.append(Plane(zeros, (np.cumsum(per_block) - per_block).astype(np.uint32), padded))
            if bit:
                # Planes below need only the lower bits.
                values = values.astype(_smallest(bit), copy=False)
                values = np.concatenate([values[~one], values[one]])
        return cls(len(one), planes)

    def access(self, at: int) -> int:
        """The value at one position."""
        value, i = 0, at
        for plane in self.planes:
            bit = int(plane.get(np.array([i]))[0])
            ones = int(plane.ones(i)[0])
            i = plane.zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, lo: int, hi: int) -> tuple[int, int]:
        """Where the occurrences between two positions end up below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for k, plane in enumerate(self.planes):
            a, b = plane.ones([lo, hi]).tolist()
            lo, hi = (plane.zeros + a, plane.zeros + b) if value >> (len(self.planes) - 1 - k) & 1 else (lo - a, hi - b)
        return lo, hi

    def rank(self, value: int, at: int) -> int:
        """Occurrences of `value` before a position."""
        lo, hi = self._range(value, 0, at)
        return hi - lo

    def select(self, value: int, k: int) -> int:
        """Position of occurrence k of `value`, from 0; -1 if there are fewer."""
        lo, hi = self._range(value, 0, self.length)
        if k >= hi - lo:
            return -1
        i = lo + k
        for depth, plane in reversed(list(enumerate(self.planes))):
            if value >> (len(self.planes) - 1 - depth) & 1:
                i = _search(lambda x: int(plane.ones(x)[0]), i - plane.zeros, self.length)
            else:
                i = _search(lambda x: x - int(plane.ones(x)[0]), i, self.length)
        return i

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane upwards."""
        out = np.zeros(self.length, np.uint8)
        for shift, plane in enumerate(reversed(self.planes)):
            out = out.astype(_smallest(shift + 1), copy=False)
            one = np.unpackbits(plane.bits, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~one] = out[:plane.zeros]
            above[one] = out[plane.zeros:] | out.dtype.type(1 << shift)
            out = above
        return out


def _search(count_before, k: int, length: int) -> int:
    """The position whose bit is number k: the last with k such bits before."""
    lo, hi = 0, length
    while hi - lo > 1:
        middle = (lo + hi) // 2
        lo, hi = (middle, hi) if count_before(middle) <= k else (lo, middle)
    return lo


def to_bytes(tokens: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One shard as a file; document i has the tokens from ends[i - 1] to ends[i]."""
    matrix = WaveletMatrix.build(tokens)
    parts = [np.array([MAGIC, len(matrix.planes), len(doc_ids), len(tokens)], "<i8"),
             np.asarray(doc_ids, "<i8"), np.asarray(ends, "<i8")]
    for plane in matrix.planes:
        parts += [np.array([plane.zeros], "<i8"), plane.before.astype("<u4"), plane.bits]
    return b"".join(p.tobytes() for p in parts)


def from_bytes(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix, the documents' ids and their ends of a shard."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    magic, planes, docs, length = take("<i8", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a token shard")
    doc_ids, ends = take("<i8", docs), take("<i8", docs)
    blocks = -(-(length + 1) // BLOCK_BITS)
    out = [Plane(int(take("<i8", 1)[0]), take("<u4", blocks), take("u1", blocks * BLOCK_BITS // 8)) for _ in range(planes)]
    return WaveletMatrix(length, out), doc_ids, ends
