"""The quality model on made-up features and texts."""

import numpy as np
from pyspark.sql import functions as F

from repaycast.llm.quality import FEATURES, drop_poor_texts, features_of, fit


def test_model_learns_single_features_and_pairs():
    rng = np.random.default_rng(0)
    values = rng.random((6000, 4))
    # Label 1 where the first feature is high, or where exactly one of the next two is.
    labels = ((values[:, 0] > 0.8) | ((values[:, 1] > 0.5) ^ (values[:, 2] > 0.5))).astype(float)
    model = fit(values[:4000], labels[:4000], rounds=60)
    assert (1, 2) in model.pairs
    assert ((model.score(values[4000:]) > 0.5) == labels[4000:]).mean() > 0.95


def test_fits_without_rows_or_with_one_label():
    none = fit(np.zeros((0, 2)), np.zeros(0))
    assert none.score(np.ones((1, 2)))[0] == 0.5
    assert fit(np.ones((50, 2)), np.ones(50), rounds=5).score(np.ones((1, 2)))[0] > 0.9


def test_features_of_odd_texts():
    assert features_of(None) == features_of(" \n") == [0.0] * len(FEATURES)
    assert all(np.isfinite(features_of(t)).all() and len(features_of(t)) == len(FEATURES)
               for t in ("x", "é", "!!!", "a b", "word " * 100_000))


def test_poor_texts_are_dropped(spark):
    rows = [(i, f"A plain sentence about thing {i}, and some more words." if i % 2 else f"### %%% {i} @@@ ### $$$")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("features", F.lit("x"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    kept = drop_poor_texts(docs, labels)
    assert kept.columns == ["doc_id", "text", "features"]
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 2}


def test_distinct_triples_mean_the_same_in_very_long_texts():
    place = FEATURES.index("distinct_triples")
    words = [f"w{i}" for i in range((1 << 20) - 1)]
    below, above = (features_of(" ".join([*words, *more] * 2))[place] for more in ([], ["one", "two"]))
    assert abs(below - 0.5) < 1e-5 and abs(above - 0.5) < 1e-5
