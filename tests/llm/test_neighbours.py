"""Nearest vectors against distances to every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stressline.llm import neighbours

VECTORS = "vec_id bigint, embedding array<double>, score string"


def brute_force(rows, queries, k):
    width = max((len(v) for _, v in rows if v), default=0)
    good = {}
    for i, v in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            good.setdefault(i, []).append(np.array(v + [0.0] * (width - len(v))))
    expected = {}
    for q in queries:
        if q in good:
            each = [(min(float(np.sqrt(((v - good[q][0]) ** 2).sum())) for v in vs), i) for i, vs in good.items() if i != q]
            expected[q] = sorted(each)[:k]
    return expected


def found_for(spark, rows, every, k=10):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS).repartition(6)
    found = {}
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_and_odd_tables_are_exact(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=8).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(10, rows[10][1]), (300, None), (310, []), (320, [0.0] * 8), (330, [float("nan")] * 8), (340, [None, 1.0]), (None, [1.0]), (350, [2.0])]
    found, expected = found_for(spark, rows, 10), brute_force(rows, range(0, 400, 10), 10)
    assert found.keys() == expected.keys()
    for q in expected:
        assert [i for _, i in found[q]] == [i for _, i in expected[q]]
        assert np.allclose([s for s, _ in found[q]], [s for s, _ in expected[q]], rtol=1e-14)


def test_few_vectors_and_none(spark):
    rows = [(10, [1.0, 0.0]), (11, [0.0, 2e200]), (12, [1e-200, 1.0])]
    assert {q: [i for _, i in near] for q, near in found_for(spark, rows, 10).items()} == {10: [12, 11]}
    assert found_for(spark, [(10, [1.0])], 10) == found_for(spark, [], 10) == {}


def test_recall_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 100)
    monkeypatch.setattr(neighbours, "PART", 300)
    random = np.random.default_rng(6)
    centres = random.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + random.normal(size=24) * 0.4).tolist()) for i in range(3000)]
    rows += [(3000 + i, random.normal(size=24).tolist()) for i in range(1000)]
    rows += [(4000 + i, rows[7][1]) for i in range(1500)]  # one vector with many copies
    rows += [(6000 + i * 10, (random.normal(size=24) * 1000).tolist()) for i in range(3)]  # far from everything
    found, expected = found_for(spark, rows, 10), brute_force(rows, range(0, 7000, 10), 10)
    assert found.keys() == expected.keys() and all(len(near) == 10 for near in found.values())
    shared = [len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected]
    assert sum(shared) / len(shared) / 10 >= 0.93
    assert [i for _, i in found[4000]] == [i for _, i in expected[4000]]


def test_buckets_are_visited_in_order_of_their_distance():
    sample = np.random.default_rng(4).normal(size=(500, 6))
    buckets = neighbours.Buckets(sample, 100_000, 5)
    names, places = buckets.own(sample), buckets.places(sample)
    visited = [buckets.visited(place) for place in places[:, 0]]
    assert all(v[0] == name for v, name in zip(visited, names[:, 0]))  # the own bucket first
    assert all(len(set(v)) == len(v) > 1 for v in visited)
