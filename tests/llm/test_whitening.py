"""Whitening against numpy's eigenvectors, exact whole numbers and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from paytrail.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def by_numpy(vectors: np.ndarray):
    """Whole-numbered rows, distinct ones' count and sums, and their covariance's eigenvectors."""
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = (n * fit - sums) / n
    variance, turned = np.linalg.eigh(away.T @ away / n)
    return x, n, sums, variance[::-1], turned[:, ::-1]


def frame(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in zip(ids, vectors)], SCHEMA)


def check(rows, vectors, components):
    x, n, sums, variance, turned = by_numpy(vectors)
    assert len(rows) == len(vectors) * components
    got = np.zeros((len(vectors), components))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = (n * x - sums) / n @ turned[:, :components] / np.sqrt(variance[:components])
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-9


def test_matches_eigenvectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((300, 20)) * np.linspace(3, 0.2, 20)
    vectors[100:200] = vectors[7]  # copies count once in the axes and keep their rows
    check(whiten(frame(spark, vectors)).collect(), vectors, 16)


def test_dimensions_without_variance(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((50, 6)) * [5, 4, 3, 2, 1, 0]
    vectors = np.hstack([vectors, vectors[:, :2]])  # repeats two dimensions; the sixth is constant
    check(whiten(frame(spark, vectors)).collect(), vectors, 5)


def test_odd_vectors_are_left_out(spark):
    good = np.random.default_rng(5).standard_normal((12, 3))
    odd = [None, [], [1, None, 2], [1, float("nan"), 2], [1, float("inf"), 2], [1, 2]]
    rows = whiten(frame(spark, list(good) + odd)).collect()
    assert {r.vec_id for r in rows} == set(range(12))
    check(rows, good, 3)


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [None])).collect() == []
    assert whiten(frame(spark, [[1, 2, 3]] * 5)).collect() == []


def test_huge_components(spark):
    rows = whiten(frame(spark, [[1e30, 1, 0], [0, 2, 1], [3, 1, 5], [1, 0, 0]])).collect()
    assert {r.component for r in rows} >= {1} and all(np.isfinite(r.whitened) for r in rows)
    assert all(r.deviation is None for r in rows)
