"""Whitening against numpy's singular value decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from rentlake.llm.bidiagonal import right_singular_vectors
from rentlake.llm.jobs import whitened_vectors
from rentlake.llm.whitening import covariance_error, fit_whitening, usable_vectors, whiten


def matrices() -> dict[str, np.ndarray]:
    random = np.random.default_rng(4)
    turn = np.linalg.qr(random.normal(size=(30, 30)))[0]
    pairs = np.diag(np.abs(np.arange(-10, 11.0)) + 11) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    few = np.zeros((20, 20))
    few[:6] = random.normal(size=(6, 20))
    return {"random": random.normal(size=(50, 50)), "graded": np.linalg.qr(random.normal(size=(90, 40)) * np.logspace(0, -7, 40), mode="r"),
            "equal values": turn * np.repeat([2.0, 1.0], 15), "close pairs": np.linalg.cholesky(pairs).T, "low rank": few,
            "zero": np.zeros((4, 4)), "diagonal": np.diag([3.0, 0, 3, 1]), "single": np.array([[-2.0]]), "all ones": np.ones((5, 5))}


@pytest.mark.parametrize("name", matrices())
def test_singular_vectors(name):
    m = matrices()[name]
    values = np.linalg.svd(m, compute_uv=False) ** 2
    rank = int((values > 1e-20 * values[0]).sum()) if values[0] else 0
    found, vectors = right_singular_vectors(m, len(m))
    assert len(found) == rank
    np.testing.assert_allclose(found, values[:rank], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
    np.testing.assert_allclose(m.T @ (m @ vectors), vectors * found, atol=1e-12 * values[0])


def test_whitened_vectors_are_uncorrelated_and_in_order(spark):
    random = np.random.default_rng(8)
    x = np.floor(random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) * 50).astype(int) + 10**6
    x[5:9] = x[4]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, x array<long>").repartition(40)
    found = whitened_vectors(rows, 5).toPandas().sort_values(["component", "vec_id"])
    assert len(found) == 700 * 5 and set(found["n"]) == {700}
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    for c in range(1, 6):
        own = found[found["component"] == c]
        expected = centred @ vectors[:, -c] / np.sqrt(values[-c])
        sign = np.sign(expected @ own["whitened"])
        np.testing.assert_allclose(own["whitened"], sign * expected, atol=1e-8)
        np.testing.assert_allclose(own["explained"], values[-c] / values.sum(), rtol=1e-10)
        assert own["deviation"].tolist() == [sum((700 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert found["identity_error"].max() < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [1.0, None]), (5, [-inf, 0.0]), (6, []), (7, [3.0]), (8, [5.0, -2.0]), (8, [5.0, -2.0])]
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], "vec_id long, embedding array<float>, whitened string, n int")
    usable = usable_vectors(docs)
    assert sorted(r.vec_id for r in usable.collect()) == [1, 8, 8]
    model = fit_whitening(usable)
    white = whiten(usable, model)
    assert white.columns == ["vec_id", "embedding", "n", "whitened"]
    assert sorted(round(abs(r.whitened[0]), 6) for r in white.collect()) == [0.707107, 0.707107, 1.414214]
    assert covariance_error(white, "whitened", 1) < 1e-12
    for few in (usable_vectors(docs.limit(0)), usable.where("vec_id = 1")):
        assert len(fit_whitening(few).explained) == 0
        assert whitened_vectors(few.selectExpr("vec_id", "cast(embedding as array<long>) x")).collect() == []
