"""Recall, order and odd vectors against brute force."""

import math
import os

import numpy as np

from mercata.llm import vector_search
from mercata.llm.vector_search import nearest_vectors


def true_neighbours(ids, vectors, every, k):
    found = {}
    for i, v in zip(ids, vectors):
        if i % every == 0:
            scores = (vectors * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            found[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return found


def by_query(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(found[r.query_id]) == r.rank
    return found


def test_recall_and_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_SAMPLE", 30)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 25)
    df = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = df.select("vec_id", "embedding").toPandas()
    truth = true_neighbours(rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float), 5, 20)
    found = by_query(nearest_vectors(df, every=5))
    hits = sum(len({i for i, _ in truth[q]} & {i for i, _ in found[q]}) for q in truth)
    assert found.keys() == truth.keys() and hits >= 0.9 * 20 * len(truth)
    scores = {(q, i): s for q, near in truth.items() for i, s in near}
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(math.isclose(s, scores.get((q, i), s), rel_tol=1e-12) for i, s in near)


def test_queries_in_small_leaves_get_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_SAMPLE", 10)
    monkeypatch.setattr(vector_search, "CALIBRATION_QUERIES", 5)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(vector_search, "RECALL", 0.05)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 6))
    vectors[::150] = 40 + rng.normal(size=(4, 6))  # four of them far away
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = by_query(nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), every=10))
    assert len(found) == 60 and all(len({i for i, _ in near}) == 20 for near in found.values())


def test_many_copies_are_not_all_compared():
    rng = np.random.default_rng(5)
    ids = rng.permutation(3_000)
    vectors = rng.normal(size=(3, 4))[ids % 3]
    kept = vector_search.without_spare_copies(vectors, ids, 20)
    assert sorted(ids[kept]) == list(range(63))
    queries = np.flatnonzero(ids < 200)
    found = vector_search.nearest(vectors[queries], ids[queries], vectors[kept], ids[kept], 20)
    truth = true_neighbours(ids, vectors, 1, 20)
    assert {q: near for q, near, _ in found} == {int(ids[q]): [i for i, _ in truth[ids[q]]] for q in queries}


def test_odd_vectors(spark):
    good = [(k, [float(k % 3), 1.0, 0.5], "x") for k in range(1, 31)]
    odd = [(40, None, "x"), (60, [0.0, 0.0, 0.0], "x"), (80, [1.0, None, 2.0], "x"), (100, [math.nan, 1.0, 1.0], "x"),
           (120, [math.inf, 1.0, 1.0], "x"), (140, [1.0], "x"), (160, [], "x"), (None, [1.0, 1.0, 1.0], "x")]
    schema = "vec_id bigint, embedding array<float>, vector string"
    found = by_query(nearest_vectors(spark.createDataFrame(good + odd, schema)))
    vectors = np.array([v for _, v, _ in good])
    assert found == true_neighbours(np.arange(1, 31), vectors, 20, 20)
    few = by_query(nearest_vectors(spark.createDataFrame([good[19], good[4]], schema)))
    assert [i for i, _ in few[20]] == [5]
    assert nearest_vectors(spark.createDataFrame(odd, schema).where("vec_id = 40")).count() == 0
    assert nearest_vectors(spark.createDataFrame([good[19]], schema)).count() == 0
