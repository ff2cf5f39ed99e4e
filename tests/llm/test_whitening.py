"""Whitening against NumPy's own decompositions, on made-up matrices and vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import whitening

DRAW = np.random.default_rng(5)


def turned(values: np.ndarray) -> np.ndarray:
    """A square matrix with the given singular values."""
    left, right = (np.linalg.qr(DRAW.normal(size=(len(values), len(values))))[0] for _ in range(2))
    return left * values @ right


MATRICES = {
    "one": np.array([[3.0]]),
    "random": DRAW.normal(size=(64, 64)),
    "equal values": turned(np.r_[np.full(6, 3.0), np.linspace(1, 0.1, 30)]),
    "close values": turned(np.r_[3 + 1e-9 * np.arange(6), np.linspace(1, 0.1, 30)]),
    "rank deficient": np.outer(np.arange(9.0), np.arange(9.0)),
    "empty column": DRAW.normal(size=(12, 12)) * (np.arange(12) != 3),
    "steps": np.diag(np.abs(np.arange(-10.0, 11)) + 20) + np.diag(np.ones(20), 1),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(10),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    a = MATRICES[name]
    diagonal, above, v = whitening.bidiagonal(np.linalg.qr(a, "r"))
    squares = whitening.squared_singular_values(diagonal, above)
    size = max(np.linalg.norm(a, 2), 1e-300)
    assert np.abs(np.sqrt(squares) - np.linalg.svd(a, compute_uv=False)).max() < 1e-13 * size
    directions = v @ whitening.right_vectors(diagonal, above, squares[:8])
    assert np.abs(directions.T @ directions - np.eye(directions.shape[1])).max() < 1e-13
    assert np.abs(a.T @ (a @ directions) - directions * squares[:8]).max() <= 1e-13 * size**2


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(12), 10.0 ** -np.arange(12)[1:]
    squares = whitening.squared_singular_values(diagonal, above)
    assert np.prod(squares) == pytest.approx(np.prod(diagonal**2), rel=1e-12)


def test_whitened_rows_match_numpy(spark):
    x = np.floor(DRAW.normal(size=(3000, 12)) @ DRAW.normal(size=(12, 12)) * 50).astype(int) + 10**9
    rows = [(i, r.tolist(), "x") for i, r in enumerate(x)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<long>, whitened string").repartition(5)
    learnt = whitening.fit(vectors, components=5)
    found = whitening.whiten(vectors, learnt)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :5]
    got = np.array([r.whitened for r in found.orderBy("id").collect()])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert learnt.count == 3000 and learnt.sums == x.sum(0).tolist()
    assert learnt.explained == pytest.approx((values[::-1] / values.sum())[:5].tolist())
    assert found.agg(whitening.identity_error(5)).first()[0] < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 3), float(i % 5), 7.0]) for i in range(30)]
    odd = [(30, None), (31, [1.0, None, 2.0]), (32, [nan, 1.0, 1.0]), (33, [1.0, -inf, 1.0]), (34, []), (35, [1.0, 2.0])]
    vectors = spark.createDataFrame(good + odd + good[:1], "id long, embedding array<float>")
    learnt = whitening.fit(vectors)
    assert learnt.count == 31
    found = {r.id: r.whitened for r in whitening.whiten(vectors, learnt).collect()}
    assert all(found[i] is None for i in range(30, 36))
    # The third dimension never changes, so the last component has no variance.
    assert all(found[i][2] is None and None not in found[i][:2] for i in range(30))
    assert whitening.fit(vectors.where("id >= 30 and id < 35")) is None
    assert whitening.whiten(vectors.limit(0), learnt).count() == 0
