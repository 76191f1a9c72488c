"""Source mixtures: weights, passes and budgets of small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repaycast.llm.mixing import find_exponent, mix_sources


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big", "w " * 20) for i in range(400)] + [(i, "mid", "w " * 20) for i in range(400, 500)]
    rows += [(i, None, "w " * 20) for i in range(500, 550)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_exponent_meets_each_limit(spark):
    sources = spark.createDataFrame([(8000.0,), (2000.0,), (1000.0,)], "tokens double")
    assert find_exponent(sources, None) == 0
    assert find_exponent(sources, 1.0) == 1
    # Repeating the smallest source twice as often as the largest: 8 ** (1 - exponent) = 2.
    assert find_exponent(sources, 2.0) == pytest.approx(2 / 3, abs=1e-5)
    assert 0 < find_exponent(sources, None, target_entropy=1.0) < 1


def test_default_mixture_keeps_every_document(docs):
    rows = mix_sources(docs, max_repeats=2.0).collect()
    seen = Counter(r.doc_id for r in rows)
    assert set(seen) == set(range(550)) and max(seen.values()) == 2
    sources = Counter(r.source for r in rows)
    assert sources["big"] == 400 and sources[None] == 100 and 100 < sources["mid"] < 200
    assert all(0 <= r.position <= 1 for r in rows)
    weight = {r.source: r.weight for r in rows}
    assert sum(weight.values()) == pytest.approx(1)
    assert sources["mid"] / len(rows) == pytest.approx(weight["mid"], abs=0.01)


def test_budget_is_kept(docs):
    tokens = 20 * mix_sources(docs, max_repeats=None, budget=3000).count()
    assert 3000 - 3 * 60 <= tokens <= 3000


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "b", "x y"), (2, "b", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("weight", F.lit("old"))
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "text", "pass", "weight", "position"]
    assert mixed.count() == 4
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_source_of_one_large_document_is_not_lost(spark):
    rows = [(0, "small", "w " * 500)] + [(i, "large", "w " * 20) for i in range(1, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, max_repeats=None, budget=600)
    assert mixed.where("source = 'small'").count() == 1 and mixed.where("source = 'large'").count() > 5
