"""Whitened components against a plain eigendecomposition, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from caudal.llm.whitening import OUTPUT, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)


def _check(rows: list, vectors: list[list[float]], components: int) -> None:
    """``rows`` against covariance and eigenvectors of the distinct grid vectors."""
    grid = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    want = (grid - fit.mean(0)) @ vectors / np.sqrt(values)
    got = np.zeros_like(want)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred) * len(fit))
        assert int(r.deviation) == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(grid[r.vec_id], fit.sum(0)))
    assert len(rows) == want.size
    got *= np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-7


def test_components_match_an_eigendecomposition(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 8)) * [9, 5, 3, 2, 1, .5, .3, .2]).round(3).tolist()
    vectors += [vectors[0]] * 200  # copies don't shift the fit
    _check(whiten(_table(spark, vectors), 5).collect(), vectors, 5)


def test_dependent_and_constant_dimensions_are_no_components(spark):
    random = np.random.default_rng(6)
    free = random.integers(-50, 50, (60, 2)).astype(float)
    vectors = np.column_stack([free, free.sum(1), np.full(60, 7.0)]).tolist()
    rows = whiten(_table(spark, vectors)).collect()
    assert {r.component for r in rows} == {1, 2}
    _check(rows, vectors, 2)


def test_nearly_dependent_dimensions(spark):
    """One direction varies a hundred thousand times more than another."""
    random = np.random.default_rng(7)
    wide = random.integers(-50_000, 50_000, 400) / 4.0
    vectors = np.column_stack([wide, wide + random.integers(-3, 4, 400) / 64.0]).tolist()
    rows = whiten(_table(spark, vectors)).collect()
    assert len(rows) == 800 and max(r.identity_error for r in rows) < 1e-4


def test_odd_vectors(spark):
    """Null, empty and non-finite vectors take no part; other lengths are fitted apart; one vector has no variance."""
    vectors = [[0.0, 1.0], [1.0, 0.0], [1.0, 0.0], None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0],
               [1e30, 1.0], [5.0], [6.0], [1.0, 2.0, 3.0]]
    rows = whiten(_table(spark, vectors)).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in rows) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (9, 1, 2), (10, 1, 2)]
    assert all(abs(abs(r.whitened) - 1) < 1e-9 and r.explained == pytest.approx(1) for r in rows)
    none = whiten(_table(spark, []))
    assert none.collect() == [] and none.schema == spark.createDataFrame([], OUTPUT).schema
