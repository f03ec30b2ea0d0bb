"""Searches and joins of embeddings against comparing everything."""

import numpy as np
import pytest

from kilowave.llm import nearest, vector_join

SCHEMA = "vec_id long, embedding array<float>, name string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([centres[rng.integers(0, 40, 900)] + 0.3 * rng.normal(size=(900, 16)),
                           np.repeat(centres[:1], 30, axis=0), 5 * centres[:1]]).astype(np.float32)
    return [(k, r.tolist(), None) for k, r in enumerate(rows)]


def odd(first):
    return [(first, None, "x"), (first + 1, [0.0] * 16, "x"), (first + 2, [None, *[1.0] * 15], "x"),
            (first + 3, [float("nan"), *[1.0] * 15], "x"), (first + 4, [float("inf"), *[1.0] * 15], "x"),
            (None, [1.0] * 16, "x")]


def cosines(vectors):
    rows = np.array([v for _, v, _ in vectors], dtype=float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


@pytest.mark.parametrize("bucket_rows", [2_000, 20])
def test_search_finds_neighbours(spark, vectors, monkeypatch, bucket_rows):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", bucket_rows)
    frame = spark.createDataFrame(vectors + odd(5_000), SCHEMA)
    got = {}
    for r in nearest.search(frame, "vec_id % 50 = 0").collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    near, hits = cosines(vectors), 0
    assert sorted(got) == [k for k in range(len(vectors)) if k % 50 == 0]
    for query, found in got.items():
        best = sorted((j for j in range(len(vectors)) if j != query), key=lambda j: (-round(near[query, j], 12), j))[:5]
        assert sorted(found) == [1, 2, 3, 4, 5]
        assert all(abs(near[query, v] - score) < 1e-12 for v, score in found.values())
        hits += len({v for v, _ in found.values()} & set(best))
    assert hits >= (0.9 if bucket_rows < 100 else 1.0) * 5 * len(got)


def test_search_finds_distant_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 1)  # as many projections as a very large table has
    monkeypatch.setattr(nearest, "GROUP_ROWS", 7)
    rows = np.random.default_rng(5).normal(size=(800, 48)).astype(np.float32)
    vectors = [(k, r.tolist(), None) for k, r in enumerate(rows)]
    found = nearest.search(spark.createDataFrame(vectors, SCHEMA), "vec_id % 50 = 0").collect()
    near = cosines(vectors) - 2 * np.eye(len(vectors))
    best = {(q, int(v)) for q in range(0, 800, 50) for v in np.argsort(-near[q])[:5]}
    assert len(found) == len(best)
    assert len({(r["query_id"], r["vec_id"]) for r in found} & best) >= 0.9 * len(best)


def test_few_vectors(spark, vectors):
    rows = nearest.search(spark.createDataFrame(vectors[:3], SCHEMA), "vec_id = 0").collect()
    assert sorted(r["vec_id"] for r in rows) == [1, 2]
    assert nearest.search(spark.createDataFrame(odd(0), SCHEMA), "vec_id = 0").collect() == []


def test_join_equals_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 64)
    linked = cosines(vectors) >= 0.95
    root = np.arange(len(vectors))
    while (after := np.where(linked, root[None, :], len(root)).min(axis=1)).tolist() != root.tolist():
        root = after
    want = {k: (int(linked[k].sum()) - 1, int(root[k]), bool(root[k] == k)) for k in range(len(vectors))}
    want |= {k: (0, k, True) for k in range(5_000, 5_005)}
    rows = vector_join.join_vectors(spark.createDataFrame(vectors + odd(5_000), SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == want
    assert vector_join.join_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_join_never_shuffles_blocks(spark, vectors):
    frame = spark.createDataFrame(vectors, SCHEMA).selectExpr("vec_id", "embedding AS vector", "1L AS copies",
                                                              "vec_id DIV 64 AS block")
    blocks = vector_join.stored(vector_join.blocks_of(frame, np.eye(16)[:, :8], 5), "blocks")
    pairs = vector_join.close_blocks(blocks, 10.0)
    assert pairs.count() == 15 * 16 / 2
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_join_ignores_the_sign_of_zeros(spark):
    rows = [(1, [0.0, 1.0], None), (2, [-0.0, 1.0], None), (3, [1.0, -0.0], None)]
    got = vector_join.join_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
