"""Encoders against their DuckDB statements, plus the laws of the learned and hashed encodings."""

import math

import pytest
from pyspark.sql import functions as F
from repaycast.operators import encoding as enc
from repaycast.plans import encoding as ep
from tests.compare import assert_same

CASES = [
    ("label_encode_profiles", ep.label_encode_profiles, ep.LABEL_ENCODE_PROFILES_SQL),
    ("one_hot_profiles", ep.one_hot_profiles, ep.ONE_HOT_PROFILES_SQL),
    ("log_scale_features", ep.log_scale_features, ep.LOG_SCALE_FEATURES_SQL),
    ("min_max_scale", ep.min_max_scale, ep.MIN_MAX_SCALE_SQL),
    ("standard_scale", ep.standard_scale, ep.STANDARD_SCALE_SQL),
    ("bucketize", ep.bucketize, ep.BUCKETIZE_SQL),
    ("hash_bucket_profiles", ep.hash_bucket_profiles, ep.HASH_BUCKET_PROFILES_SQL),
    ("vocab_index_gender", ep.vocab_index_gender, ep.VOCAB_INDEX_GENDER_SQL),
    ("identity_index_due_day", ep.identity_index_due_day, ep.IDENTITY_INDEX_DUE_DAY_SQL),
    ("cross_features", ep.cross_features, ep.CROSS_FEATURES_SQL),
    ("tag_count_vectors", ep.tag_count_vectors, ep.TAG_COUNT_VECTORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_bucketize_example(spark):
    df = spark.createDataFrame([(-1,), (0,), (2,), (None,)], "v int")
    got = [r[0] for r in df.select(enc.bucketize("v", [0, 2])).collect()]
    assert got == [0, 1, 2, None]


def test_embedding_widths():
    assert [enc.embedding_width(v) for v in (54, 55, 2980, 2981)] == [2, 4, 4, 8]


def test_level_codes_match_sorted_order(spark):
    values = [f"v{i:03d}" for i in range(300)] + ["B", "a", "é"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x string").repartition(7)
    got = {r.x: r.code for r in enc.level_codes(df, "x").collect()}
    want = {v: i for i, v in enumerate(sorted(values, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_pool_tag_embeddings_laws(spark, sf0001):
    out = ep.pool_tag_embeddings(spark, sf0001)
    rows = out.collect()
    widths = {len(r.tag_embedding) for r in rows}
    assert len(widths) == 1
    n_tags = spark.read.parquet(f"{sf0001}/user_taglist.parquet").select(
        F.explode(F.array_remove(F.split("taglist", r"\|"), "")).alias("t")).distinct().count()
    assert widths.pop() == enc.embedding_width(n_tags)
    assert all(all(math.isfinite(x) for x in r.tag_embedding) for r in rows)


def test_cross_features_laws(spark, sf001):
    out = ep.cross_features(spark, sf001)
    prof = ep._profiles(spark, sf001).select("user_id", enc.bucketize("age", ep.AGE_BOUNDARIES).alias("b"), "gender")
    j = out.join(prof, "user_id")
    assert j.where(F.col("b").isNull() | F.col("gender").isNull()).where(F.col("age_gender_cross").isNotNull()).count() == 0
    per_pair = j.where(F.col("age_gender_cross").isNotNull()).groupBy("b", "gender").agg(
        F.count_distinct("age_gender_cross").alias("k"), F.min("age_gender_cross").alias("lo"),
        F.max("age_gender_cross").alias("hi"))
    assert per_pair.where((F.col("k") != 1) | (F.col("lo") < 0) | (F.col("hi") >= 50)).count() == 0
