import numpy as np
import pytest

from kilowave.llm import whitening
from kilowave.llm.eigen import leading_eigenvectors

SCHEMA = "vec_id long, embedding array<float>, grid string, at int"


def test_eigenvectors_equal_dense_solver():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 40)) * rng.uniform(0.1, 9, 40)
    for matrix in (rows.T @ rows, np.diag([5.0, 3, 3, 3, 1]), np.zeros((4, 4)), np.array([[2.0]])):
        values, vectors = leading_eigenvectors(matrix, 16)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:16], rel=1e-12, abs=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * max(1, values[0])
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitening_equals_dense_computation(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    rows = np.concatenate([rows, rows[:150]])
    odd = [(9_000, None), (9_001, [None, *[1.0] * 11]), (9_002, [float("nan"), *[1.0] * 11]), (9_003, [float("inf")] * 12)]
    data = [(k, r.tolist()) for k, r in enumerate(rows)] + odd
    frame = spark.createDataFrame([(*r, None, None) for r in data], SCHEMA).repartition(6)
    found, model = whitening.whiten(frame, components=5)
    got = {r["vec_id"]: r for r in found.collect()}
    assert sorted(got) == list(range(len(rows)))

    grid = np.floor(rows.astype(float) * 64).astype(int)
    distinct = np.unique(grid, axis=0)
    assert model.vectors == len(distinct) and model.identity_error < 1e-9
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert model.variances == pytest.approx(values) and model.total_variance == pytest.approx((centred ** 2).sum() / len(distinct))
    want = (grid - distinct.mean(axis=0)) @ vectors / np.sqrt(values)
    whitened = np.array([got[k]["whitened"] for k in range(len(rows))])
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-9
    total = distinct.sum(axis=0)
    assert [got[k]["deviation"] for k in range(len(rows))] == ((len(distinct) * grid - total) ** 2).sum(axis=1).tolist()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], None, None), (2, [1.0], None, None), (None, [], None, None), (4, [1e30, 0.0], None, None)]
    found, model = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    got = {r["vec_id"]: r for r in found.collect()}
    assert got.keys() == {1, 2, None, 4} and got[4]["deviation"] is None and model.vectors == 4
    same, model = whitening.whiten(spark.createDataFrame(rows[:1] * 3, SCHEMA))
    assert [tuple(r) for r in same.collect()] == [(1, 0, [])] * 3 and model.total_variance == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA))[0].collect() == []
