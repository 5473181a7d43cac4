"""Vector operators against comparing all vectors, on small made-up rows."""

from __future__ import annotations

import numpy as np

from recordflow.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<double>, edges string, cluster int"


def made_up_vectors():
    """Directions with near and exact copies, and vectors that can't be compared."""
    r = np.random.default_rng(1)
    base = r.normal(size=(300, 16))
    near = base[:40] + 0.1 * r.normal(size=(40, 16))
    good = np.concatenate([base, near, np.tile(base[7], (60, 1))])
    nan, inf = [float("nan")] * 16, [float("inf")] * 16
    return good, [None, [], [0.0] * 16, nan, inf, [None] * 16]


def table(spark, good, odd):
    vectors = [*good.tolist(), *odd]
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)] + [(None, [1.0] * 16, "x", 1)], SCHEMA)


def test_nearest_neighbours(spark):
    good, odd = made_up_vectors()
    rows = table(spark, good, odd)
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10, shard=150).collect()
    hits = 0
    queries = range(0, len(good), 20)
    for q in queries:
        scores = good @ good[q]
        scores[q] = -np.inf
        want = np.lexsort([np.arange(len(good)), -scores.round(9)])[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(want.tolist()))
    assert len(found) == 10 * len(queries) and hits / len(found) >= 0.9
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_near_duplicate_vectors(spark):
    good, odd = made_up_vectors()
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(good))
    for _ in range(10):
        group = np.array([group[x].min() for x in linked])
    # Small shards, so that clusters are cut into blocks.
    rows = {r.vec_id: r for r in near_vectors.near_vectors(table(spark, good, odd), shard=150).collect()}
    assert len(rows) == len(good) + len(odd) + 1
    want = linked.sum(axis=1) - 1
    got = np.array([rows[i].n_links for i in range(len(good))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert np.mean([rows[i].component_id == group[i] for i in range(len(good))]) >= 0.95
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(good), len(good) + len(odd)))
    assert near_vectors.near_vectors(table(spark, good, odd).limit(0)).count() == 0


def test_vectors_of_one_direction_all_link(spark):
    v = np.random.default_rng(2).normal(size=16)
    for factors in ([1, 2, 4], range(1, 201)):
        rows = spark.createDataFrame([(i, (f * v).tolist()) for i, f in enumerate(factors)], "vec_id long, embedding array<double>")
        found = near_vectors.near_vectors(rows).collect()
        assert {(r.n_links, r.component_id) for r in found} == {(len(factors) - 1, 0)}


def test_vectors_link_within_each_number_of_components(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[1.0, 0.0], [1.0, 0.1], [1.0, 0.0], [0.0, 1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(rows).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


def test_as_many_neighbours_as_asked_for(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert neighbours.nearest(rows, rows.where("vec_id = 0"), k=200).count() == 200


def true_neighbours(vectors, query, k):
    scores = vectors @ vectors[query]
    scores[query] = -np.inf
    return set(np.argsort(-scores)[:k].tolist())


def test_neighbours_among_vectors_of_uneven_length(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(3000, 32))
    vectors *= np.exp(r.uniform(0, np.log(10), 3000) - np.log(np.linalg.norm(vectors, axis=1)))[:, None]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    hits = sum(x.vec_id in true_neighbours(vectors, x.query_id, 20) for x in found)
    assert len(found) == 60 * 20 and hits >= 0.95 * len(found)


def test_a_search_that_finds_too_little_is_repeated(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(400, 16))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>")
    queries = rows.where("id < 10")
    good = [(q, v, float(vectors[q] @ vectors[v])) for q in range(10) for v in true_neighbours(vectors, q, 5)]
    found = spark.createDataFrame(good[:40], "query_id long, vec_id long, score double")  # the neighbours of eight queries
    assert abs(neighbours.measured_recall(rows, queries, found, 5) - 0.8) < 1e-9
    shares = iter([0.5, 1.0])
    monkeypatch.setattr(neighbours, "measured_recall", lambda *_: next(shares))
    named = rows.withColumnsRenamed({"id": "vec_id", "vector": "embedding"})
    assert neighbours.nearest(named, named.where("vec_id = 0"), k=5).count() == 5
    assert next(shares, None) is None
