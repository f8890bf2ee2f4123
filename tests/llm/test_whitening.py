"""Whitening of embeddings on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quadro.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, vectors):
    """The columns n and x share their names with some that the operator makes."""
    return spark.createDataFrame([(i, v, "n", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for top in (1, 2, 90, 1 << 40):
        values = rng.integers(0, top, (131, 5))
        exact = values.astype(object)
        assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_whitened_vectors_against_plain_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150      # a hot vector counts once
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    got = whitening.whitened_vectors(table(spark, vectors + odd), components=4).toPandas()

    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x) and set(got.n) == {n}
    for k in range(1, 5):
        part = got[got.component == k].sort_values("vec_id")
        expected = (x - total / n) @ axes[:, -k] / np.sqrt(variance[-k])
        sign = np.sign(expected @ part.whitened)
        assert np.allclose(part.whitened, sign * expected, atol=1e-8)
        assert np.allclose(part.explained, variance[-k] / variance.sum())
        assert part.deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1


def test_nothing_to_whiten(spark):
    assert whitening.whitened_vectors(table(spark, [])).count() == 0
    assert whitening.whitened_vectors(table(spark, [None, []])).count() == 0
    same = whitening.whitened_vectors(table(spark, [[0.5, 1.0]] * 3)).toPandas()
    assert len(same) == 6 and same.whitened.isna().all() and same.explained.isna().all()
    assert set(same.n) == {1} and set(same.deviation) == {0}


def test_directions_without_variance_and_huge_entries(spark):
    flat = whitening.whitened_vectors(table(spark, [[0.0, 1.0], [1.0, 1.0], [2.0, 1.0]])).toPandas()
    assert flat[flat.component == 1].whitened.notna().all() and flat[flat.component == 2].whitened.isna().all()
    assert flat[flat.component == 1].explained.iloc[0] == pytest.approx(1)
    huge = whitening.whitened_vectors(table(spark, [[3e38, 0.0], [0.0, 1.0], [1.0, 5.0]])).toPandas()
    assert len(huge) == 6 and huge.deviation.isna().all()
