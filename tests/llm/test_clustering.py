"""Clusters against a plain loop over all distances, in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from repaycast.llm.clustering import VantagePointTree, cluster_report, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters=8, rounds=10):
    """The same clustering, one distance at a time."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]
    distance = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, vector in points:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    return {i: (*nearest(v)[::-1], centroids[nearest(v)[1]]) for i, v in points}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(300, 64)) + 3 * rng.integers(0, 2, (300, 1))).astype(np.float32)
    values[40:90] = values[7]
    values[100:130] = np.round(values[100:130])
    return [(i, v.tolist()) for i, v in enumerate(values)]


def test_matches_a_plain_loop(spark, vectors):
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)
    rows = cluster_vectors(table).collect()
    want = plain_clusters(vectors)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in rows} == want
    for row in rows:
        assert row.cluster_inertia == sum(d for c, d, _ in want.values() if c == row.cluster)
        assert row.inertia == sum(d for _, d, _ in want.values())


def test_tree_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (500, 3))
    points = rng.integers(-4, 5, (2000, 3))
    cluster, distance = VantagePointTree(centroids).nearest(points)
    every = ((points[:, None] - centroids[None])**2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_odd_vectors(spark):
    good = [0.5] * 64
    rows = [(1, good, None), (1, good, None), (2, None, None), (3, good[1:], None), (4, [None] + good[1:], None),
            (5, [math.nan] + good[1:], None), (6, [-math.inf] + good[1:], None), (None, [0.0] * 64, None),
            (7, [1e30] + good[1:], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    # Both rows of id 1 are first centroids; the vector without an id joins them and moves the first one.
    found = sorted((r.vec_id or 0, r.cluster) for r in cluster_vectors(table, rounds=1).collect())
    assert found == [(0, 0), (1, 1), (1, 1)]
    assert cluster_vectors(table.limit(0)).collect() == []


def test_report(spark, sf0001):
    rows = cluster_report(spark, sf0001).collect()
    source = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    sha = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in rows} == {
        i: (c, d, sha(v)) for i, (c, d, v) in plain_clusters(source).items()}
