"""Whitening of embeddings from exact integer statistics.

Vectors are turned into integers, so their cross-products can be counted and
not estimated: the values of each dimension, less the smallest, are cut into
bit planes, each plane holding one bit of 64 rows a word. The product of two
dimensions is the number of bits that two planes share, weighted by both
bits' places. Sums over tasks are whole numbers and do not depend on their
order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.sources.scratch import save

STEPS = 64          # integer steps per unit of an entry
ORIGIN = 1_000_000  # the integer that stands for zero
MAX_STEPS = 1 << 40
BLOCK_ENTRIES = 1 << 21
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass
class Whitening:
    """What `fit` learned: `n` distinct vectors with the sums `total` per
    dimension; the columns of `axes` are unit eigenvectors of their
    covariance, by falling `variance`; `trace` is the whole variance."""

    n: int
    total: list[int]
    axes: np.ndarray
    variance: np.ndarray
    trace: float

    @property
    def scale(self) -> np.ndarray:
        """1 / sqrt(variance); NaN for directions in which nothing varies."""
        noise = self.trace * len(self.total) * np.finfo(float).eps
        return 1 / np.sqrt(np.where(self.variance > noise, self.variance, np.nan))

    def project(self, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened coordinates of the integer vectors `x`, one a row, and
        their squared distances from the mean times n^2 (None beyond a long)."""
        low = np.array([s // self.n for s in self.total])
        rest = np.array([s % self.n for s in self.total])
        near = x - low
        centred = near - rest / self.n
        size = float(self.n) ** 2 * (centred ** 2).sum(axis=1)
        exact = ((near * self.n - rest) ** 2).sum(axis=1)   # right modulo 2^64
        fits = (size < 2.0 ** 63 * (1 + 1e-9)) & (exact >= 0)
        return centred @ self.axes * self.scale, [d if ok else None for d, ok in zip(exact.tolist(), fits.tolist())]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): each entry c of `embedding` as floor(64 c) + 1,000,000.

    Left out are vectors that are NULL or empty, hold NULL, NaN or infinite
    entries, or miss entries, having another length than most. Entries beyond
    2^34 count as 2^34."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        (F.size("embedding") > 0) & finite)
    width = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(MAX_STEPS))),
                                                                  F.lit(-float(MAX_STEPS)))) + ORIGIN)
    return whole.filter(F.size("embedding") == (width["width"] if width else 0)).select("vec_id", steps.alias("x"))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """planes[d, b]: bit b of the non-negative values[:, d], 64 rows a word."""
    rows, width = values.shape
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    planes = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((values.T >> b & 1).astype(np.uint8), axis=1)
        planes[:, b, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of values[:, d] * values[:, e] for all d and e, as Python
    integers, of non-negative values."""
    planes = bit_planes(values)
    width, bits, words = planes.shape
    flat = planes.reshape(width * bits, words)
    shared = np.zeros((len(flat), len(flat)), np.int64)
    for i, plane in enumerate(flat):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(flat[i:] & plane).sum(axis=1, dtype=np.int64)
    weight = np.array([1 << b for b in range(bits)], object if bits > 20 else np.int64)
    half = shared.reshape(width * bits, width, bits) @ weight
    return (half.reshape(width, bits, width).transpose(0, 2, 1) @ weight).astype(object)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the task's vectors, each with a 1 put before its
    entries: row 0 of the result holds their number and their sums."""
    total = 0
    for batch in batches:
        x = _matrix(batch.column(0))
        step = max(BLOCK_ENTRIES // x.shape[1], 64)
        for block in (x[i:i + step] for i in range(0, len(x), step)):
            low = np.concatenate([[0], block.min(axis=0)])
            values = np.column_stack([np.ones(len(block), np.int64), block]) - low
            product = cross_products(values)
            low, sums = low.astype(object), product[0]
            total = total + product + np.outer(low, sums) + np.outer(sums, low) + len(block) * np.outer(low, low)
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(t) for t in total[i, j]])],
                              ["i", "j", "total"])


def fit(distinct: DataFrame, components: int = 16) -> Whitening | None:
    """Learns from the column `x` of `distinct`; None without rows. The driver
    holds one number per pair of dimensions."""
    sums = (distinct.select("x").mapInArrow(_scatter, "i int, j int, total string")
            .groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    if not sums:
        return None
    width = max(r["j"] for r in sums) + 1
    total = np.zeros((width, width), object)
    for r in sums:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    n, first = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(first, first)) / n ** 2).astype(float)
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance, kind="stable")[:components]
    axes = axes[:, order]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, first.tolist(), axes, variance[order], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at
    its worst entry; directions in which nothing varies are left out."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((model.axes.shape[1],) * 2)
        for batch in batches:
            white, _ = model.project(_matrix(batch.column(0)))
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    sums = distinct.select("x").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / model.n - (F.col("i") == F.col("j")).cast("double"))
    return sums.filter(~F.isnan("total")).agg(F.max(off)).first()[0] or 0.0


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Principal components of `vectors` (vec_id, embedding), scaled to unit
    variance: one row per vector and component (from 1, by falling variance).

    n counts the distinct integer vectors that were learned from; deviation is
    the sum over dimensions of (n x - S)^2, S being the sums of the distinct
    vectors, or NULL beyond a long; explained is the component's part of all
    variance; identity_error is the same in all rows. Where nothing varies,
    whitened is NULL, and so is explained if all vectors are equal. Vectors
    that `integer_vectors` leaves out give no rows, repeated rows give equal
    rows, and an empty table gives none. Other columns are ignored."""
    whole = integer_vectors(vectors)
    distinct = save(whole.select("x").distinct(), "distinct_vectors")
    model = fit(distinct, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    error = identity_error(distinct, model)
    explained = model.variance / model.trace if model.trace else np.full(len(model.variance), np.nan)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, deviation = model.project(_matrix(batch.column(1)))
            count, k = white.shape
            each = np.repeat(np.arange(count), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, model.n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(explained, count), from_pandas=True),
                pa.array(np.full(count * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(rows, OUTPUT)
