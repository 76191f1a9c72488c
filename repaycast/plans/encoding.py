"""Encoding jobs over borrower features: codes, indicators, scaling, buckets, hashes and tag vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators import encoding as enc
from repaycast.operators.features import listing, profile, repay, tags
from repaycast.operators.labels import tag_source
from repaycast.sources.tables import load_tables, read_table

# Bucket boundaries of borrower age, registration lag (30-day periods) and overdue count.
AGE_BOUNDARIES = [18, 25, 30, 35, 40, 45, 50, 55, 60]
REG_INTERVAL_BOUNDARIES = [-1, 10, 20, 30, 40, 50, 60, 140]
DEFAULT_TIMES_BOUNDARIES = [0, 1, 90]
# Known gender values, in index order.
GENDER_VOCABULARY = ["男", "女"]
# Hash bucket counts of the location codes.
HASH_SIZES = {"cell_province": 100, "id_province": 100, "id_city": 1000}
# Scaling constants: (low, high) for min-max, (mean, std) for standardisation.
MIN_MAX = {"age": (18, 60), "reg_interval": (-1, 140)}
STANDARD = {"default_times": (0, 90), "default_times_pct": (0, 1)}
LOG_COLUMNS = ["listing_num_6m", "sum_principal_6m", "max_principal_6m", "sum_interest_per_6m"]


def _profiles(spark, data_dir) -> DataFrame:
    return profile.profile_features(read_table(spark, data_dir, "user_info"))


def label_encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each borrower's gender, provinces and city among the column's sorted distinct values."""
    cols = ["gender", "cell_province", "id_province", "id_city"]
    coded = enc.ordinal_encode(_profiles(spark, data_dir), cols)
    return coded.select("user_id", *[f"{c}_code" for c in cols])


def one_hot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays for gender and ID-card province, one slot per level, none dropped."""
    prof = _profiles(spark, data_dir)
    coded = enc.ordinal_encode(prof, ["gender", "id_province"]).withColumns({
        "_n_gender": enc.level_count(prof, "gender"), "_n_province": enc.level_count(prof, "id_province")})
    return coded.select(
        "user_id",
        enc.one_hot("gender_code", F.col("_n_gender")).alias("gender_onehot"),
        enc.one_hot("id_province_code", F.col("_n_province")).alias("id_province_onehot"))


def log_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of six-month loan counts and amounts."""
    feats = listing.listing_features(read_table(spark, data_dir, "listing_info"))
    return feats.select("user_id", *[enc.log1p(c).alias(f"log_{c}") for c in LOG_COLUMNS])


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and registration lag scaled with fixed ranges, not clipped."""
    prof = _profiles(spark, data_dir)
    return prof.select("user_id", *[enc.min_max_scale(c, lo, hi).alias(f"{c}_scaled") for c, (lo, hi) in MIN_MAX.items()])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue count and share standardised with fixed constants."""
    counts = repay.repay_features(read_table(spark, data_dir, "user_repay_logs"), families=("status",))
    return counts.select("user_id", *[enc.standard_scale(c, m, s).alias(f"{c}_std") for c, (m, s) in STANDARD.items()])


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket numbers of age, registration lag and overdue count for every borrower with a profile or log."""
    prof = _profiles(spark, data_dir).select("user_id", "age", "reg_interval")
    counts = repay.repay_features(read_table(spark, data_dir, "user_repay_logs"), families=("status",))
    both = prof.join(counts.select("user_id", "default_times"), "user_id", "full_outer")
    return both.select(
        "user_id",
        enc.bucketize("age", AGE_BOUNDARIES).alias("age_bucket"),
        enc.bucketize("reg_interval", REG_INTERVAL_BOUNDARIES).alias("reg_interval_bucket"),
        enc.bucketize("default_times", DEFAULT_TIMES_BOUNDARIES).alias("default_times_bucket"))


def hash_bucket_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portable MD5 buckets of phone province, ID-card province and city."""
    prof = _profiles(spark, data_dir)
    return prof.select("user_id", *[enc.hash_bucket(c, n).alias(f"{c}_bucket") for c, n in HASH_SIZES.items()])


def vocab_index_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of gender in the fixed vocabulary; null for anything else."""
    return _profiles(spark, data_dir).select("user_id", enc.vocab_index("gender", GENDER_VOCABULARY).alias("gender_index"))


def identity_index_due_day(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Day of month of the due date as its own category id."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test")
    loans = tag_source(t["loan_train"], t["loan_test"], "listing_id", "due_date")
    return loans.select("listing_id", "source", enc.identity_index(F.dayofmonth("due_date"), size).alias("due_day_id"))


def cross_features(spark: SparkSession, data_dir: str, size_in_thousands: float = 0.05) -> DataFrame:
    """Hash bucket of the (age bucket, gender) pair."""
    prof = _profiles(spark, data_dir)
    age_bucket = enc.bucketize("age", AGE_BOUNDARIES)
    return prof.select("user_id", enc.cross([age_bucket, F.col("gender")], enc.cross_size(size_in_thousands))
                       .alias("age_gender_cross"))


def tag_count_vectors(spark: SparkSession, data_dir: str, min_df: float = 10, max_df: float = 0.9) -> DataFrame:
    """Per loan, the borrower's tags that are neither too rare nor too common across loans (long form)."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "user_taglist")
    docs = tag_source(t["loan_train"], t["loan_test"], "listing_id", "user_id")
    user_tags = tags.user_tags_long(t["user_taglist"])
    vocab = enc.tag_vocabulary(docs, user_tags, min_df, max_df)
    return enc.tag_counts_long(docs, user_tags, vocab, ["listing_id", "source"])


def pool_tag_embeddings(spark: SparkSession, data_dir: str, seed: int = 2019) -> DataFrame:
    """Fit a vector per tag and pool each borrower's distinct tags into one fixed-width vector."""
    taglists = read_table(spark, data_dir, "user_taglist")
    lists = tags.tag_features(taglists).where(F.size("tag_list") > 0)
    user_tags = lists.select("user_id", F.explode("tag_list").alias("tag"))
    n_tags = user_tags.select("tag").distinct().count()
    width = enc.embedding_width(n_tags)
    vectors = enc.fit_tag_vectors(user_tags, width, seed)
    return enc.pool_vectors(user_tags, vectors, width)


# ---------------------------------------------------------------------------
# DuckDB statements of the same encodings, used by the tests as independent checks.

_PROFILE = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY insertdate DESC, gender ASC NULLS FIRST,
      age ASC NULLS FIRST, cell_province ASC NULLS FIRST, id_province ASC NULLS FIRST, id_city ASC NULLS FIRST,
      reg_mon ASC NULLS FIRST) AS rn,
    min(insertdate) OVER (PARTITION BY user_id) AS first_d
  FROM user_info),
prof AS (SELECT user_id, gender, age, cell_province, id_province, id_city,
  CASE WHEN regexp_full_match(reg_mon, '[0-9]{4}-(0[1-9]|1[0-2])')
       THEN CAST(floor(date_diff('day', CAST(reg_mon || '-01' AS DATE), first_d) / 30) AS INT) END AS reg_interval
  FROM p WHERE rn = 1)
"""


def _bucket_sql(col: str, bounds: list) -> str:
    terms = " + ".join(f"CASE WHEN {col} >= {b} THEN 1 ELSE 0 END" for b in bounds)
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE ({terms}) END::INT"


def _code_sql(col: str) -> str:
    return (f"(SELECT CAST(count(DISTINCT x.{col}) AS INT) FROM prof x WHERE x.{col} < prof.{col})")


def _md5_sql(expr: str, size: int) -> str:
    return f"CAST(CAST('0x' || substr(md5({expr}), 1, 15) AS BIGINT) % {size} AS INT)"


LABEL_ENCODE_PROFILES_SQL = _PROFILE + f"""
SELECT user_id,
  CASE WHEN gender IS NOT NULL THEN {_code_sql('gender')} END AS gender_code,
  CASE WHEN cell_province IS NOT NULL THEN {_code_sql('cell_province')} END AS cell_province_code,
  CASE WHEN id_province IS NOT NULL THEN {_code_sql('id_province')} END AS id_province_code,
  CASE WHEN id_city IS NOT NULL THEN {_code_sql('id_city')} END AS id_city_code
FROM prof
"""

ONE_HOT_PROFILES_SQL = _PROFILE + f"""
, coded AS (SELECT user_id,
  CASE WHEN gender IS NOT NULL THEN {_code_sql('gender')} END AS g,
  CASE WHEN id_province IS NOT NULL THEN {_code_sql('id_province')} END AS p FROM prof),
n AS (SELECT count(DISTINCT gender) AS ng, count(DISTINCT id_province) AS np FROM prof)
SELECT user_id,
  list_transform(range(ng), lambda i: CASE WHEN i = g THEN 1 ELSE 0 END)::INT[] AS gender_onehot,
  list_transform(range(np), lambda i: CASE WHEN i = p THEN 1 ELSE 0 END)::INT[] AS id_province_onehot
FROM coded, n
"""

LOG_SCALE_FEATURES_SQL = """
WITH l AS (
  SELECT user_id, principal, principal * rate / term AS interest,
         date_diff('day', auditing_date, max(auditing_date) OVER (PARTITION BY user_id)) AS age
  FROM listing_info),
s AS (SELECT user_id, count(*) FILTER (WHERE age <= 180) AS n,
        round_even(CAST(sum(principal) FILTER (WHERE age <= 180) AS DECIMAL(38,10)), 2)::DOUBLE AS sp,
        round_even(CAST(max(principal) FILTER (WHERE age <= 180) AS DECIMAL(38,10)), 2)::DOUBLE AS mp,
        round_even(CAST(sum(interest) FILTER (WHERE age <= 180) / 100 AS DECIMAL(38,10)), 2)::DOUBLE AS si
      FROM l GROUP BY user_id)
SELECT user_id, ln(1 + n) AS log_listing_num_6m, ln(1 + sp) AS log_sum_principal_6m,
  ln(1 + mp) AS log_max_principal_6m, ln(1 + si) AS log_sum_interest_per_6m FROM s
"""

MIN_MAX_SCALE_SQL = _PROFILE + """
SELECT user_id, (age - 18) / (60 - 18) AS age_scaled, (reg_interval + 1) / (140 + 1) AS reg_interval_scaled FROM prof
"""

_STATUS = """
, st AS (SELECT user_id, count(*) FILTER (WHERE d < 0) AS default_times,
                (count(*) FILTER (WHERE d < 0))::DOUBLE / count(*) AS default_times_pct
         FROM (SELECT user_id, CASE WHEN repay_date IS NULL OR repay_date > due_date THEN -1
                                    ELSE date_diff('day', repay_date, due_date) END AS d FROM user_repay_logs)
         GROUP BY user_id)
"""

STANDARD_SCALE_SQL = "WITH dummy AS (SELECT 1)" + _STATUS + """
SELECT user_id, (default_times - 0) / 90 AS default_times_std, (default_times_pct - 0) / 1 AS default_times_pct_std
FROM st
"""

BUCKETIZE_SQL = _PROFILE + _STATUS + f"""
SELECT coalesce(prof.user_id, st.user_id) AS user_id,
  {_bucket_sql('age', AGE_BOUNDARIES)} AS age_bucket,
  {_bucket_sql('reg_interval', REG_INTERVAL_BOUNDARIES)} AS reg_interval_bucket,
  {_bucket_sql('default_times', DEFAULT_TIMES_BOUNDARIES)} AS default_times_bucket
FROM prof FULL OUTER JOIN st ON prof.user_id = st.user_id
"""

HASH_BUCKET_PROFILES_SQL = _PROFILE + f"""
SELECT user_id, {_md5_sql('cell_province', 100)} AS cell_province_bucket,
  {_md5_sql('id_province', 100)} AS id_province_bucket, {_md5_sql('id_city', 1000)} AS id_city_bucket
FROM prof
"""

VOCAB_INDEX_GENDER_SQL = _PROFILE + """
SELECT user_id, CASE gender WHEN '男' THEN 0 WHEN '女' THEN 1 END AS gender_index FROM prof
"""

IDENTITY_INDEX_DUE_DAY_SQL = """
SELECT listing_id, source, CASE WHEN day(due_date) BETWEEN 0 AND 31 THEN day(due_date) ELSE 0 END AS due_day_id
FROM (SELECT listing_id, due_date, 'train' AS source FROM loan_train
      UNION ALL SELECT listing_id, due_date, 'test' AS source FROM loan_test)
"""

TAG_COUNT_VECTORS_SQL = """
WITH docs AS (SELECT listing_id, user_id, 'train' AS source FROM loan_train
              UNION ALL SELECT listing_id, user_id, 'test' AS source FROM loan_test),
ut AS (SELECT DISTINCT user_id, unnest(string_split(taglist, '|')) AS tag FROM user_taglist WHERE taglist IS NOT NULL),
ut2 AS (SELECT * FROM ut WHERE tag <> ''),
dfq AS (SELECT tag, count(*) AS df FROM docs JOIN ut2 USING (user_id) GROUP BY tag),
vocab AS (SELECT tag FROM dfq WHERE df >= 10 AND df <= 0.9 * (SELECT count(*) FROM docs))
SELECT listing_id, source, tag, 1::BIGINT AS count FROM docs JOIN ut2 USING (user_id) JOIN vocab USING (tag)
"""

CROSS_FEATURES_SQL = _PROFILE + f"""
SELECT user_id, CASE WHEN age IS NULL OR gender IS NULL THEN NULL ELSE
  {_md5_sql("concat(CAST(" + _bucket_sql('age', AGE_BOUNDARIES) + " AS VARCHAR), '_X_', gender)", 50)} END
  AS age_gender_cross
FROM prof
"""
