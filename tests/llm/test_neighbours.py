"""Nearest neighbours against all inner products."""

import numpy as np

from repaycast.llm.neighbours import SearchSettings, nearest


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[20] *= 20 / np.sqrt((vectors[20]**2).sum())
    vectors[700:760] = vectors[20]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 20 = 0"), 10, SearchSettings(shard=400, block=40)).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        want = np.lexsort((np.arange(1500), -scores.round(9)))[:10]
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [f[0] for f in found] == list(range(1, 11))
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in found)
        hits += len(set(want) & {v for _, v, _ in found})
    assert hits / 750 >= 0.9
    # Equal vectors come in order of their ids.
    assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == 20] == list(range(700, 710))


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [2.0, 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in nearest(table, table).collect())
    assert found == [(1, 1, 6, 2.0), (6, 1, 1, 2.0)]
    assert nearest(table.limit(0), table).count() == 0


def test_repeated_queries_find_as_many_neighbours(spark):
    rows = [(i, [float(i % 7), 1.0 + i / 100]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    once = nearest(table, table.where("vec_id = 5"), 20)
    twice = nearest(table, table.where("vec_id = 5").union(table.where("vec_id = 5")), 20)
    assert sorted(once.collect()) == sorted(twice.collect()) and once.count() == 20
