"""Feature encoders: ordinal codes, indicators, scaling, bucketing, hashing and tag vectors.

Encoders that need nothing from the data (scaling with given constants,
bucketing by given boundaries, hashing, fixed vocabularies) are plain column
expressions. Encoders fitted on the data (ordinal codes, tag vocabularies,
tag vectors) learn from aggregates whose size is bounded by the number of
distinct categories, never by the number of rows.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repaycast.functions.hashing import cross_bucket, md5_bucket
from repaycast.sources.store import stored_table


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- ordinal codes ----------------------------------------------------------

def level_codes(values: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based position in ascending order.

    Works like a distributed ``zipWithIndex`` over the sorted levels: the levels
    are range-partitioned, numbered inside each partition, and shifted by the
    sizes of all earlier partitions. Only one row per partition ever meets in a
    single task, so no task has to hold the whole vocabulary.
    """
    levels = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = levels.repartitionByRange(col).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(col)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_part").select(col, (F.col("_offset") + F.col("_pos") - 1).cast("int").alias(out))


def ordinal_encode(df: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col>_code`` for each column: its level position among the column's sorted distinct values."""
    out = df
    for c in cols:
        out = out.join(level_codes(df, c, f"{c}{suffix}"), c, "left")
    return out


def level_count(values: DataFrame, col: str) -> Column:
    """Number of distinct non-null values of ``col``, as a constant for other queries."""
    return values.agg(F.count_distinct(col)).scalar()


def one_hot(code: Column | str, size: Column | int) -> Column:
    """Indicator array of length ``size`` with 1 at ``code``; all zeros when code is null."""
    n = F.lit(size) if isinstance(size, int) else size
    c = _col(code)
    idx = F.sequence(F.lit(0), n - 1)
    return F.when(n > 0, F.transform(idx, lambda i: F.when(i == c, 1).otherwise(0))).otherwise(
        F.array().cast("array<int>"))


# --- fixed transforms ---------------------------------------------------------

def log1p(col: Column | str) -> Column:
    """ln(1 + x); null for null and for x <= -1."""
    return F.log1p(_col(col).cast("double"))


def min_max_scale(col: Column | str, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo) with given constants; not clipped."""
    return (_col(col).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))


def standard_scale(col: Column | str, mean: float, std: float) -> Column:
    """(x - mean) / std with given constants."""
    return (_col(col).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def bucketize(col: Column | str, boundaries: list[float]) -> Column:
    """Number of boundaries <= x, so n boundaries give buckets 0..n (closed on the left); null stays null."""
    v = _col(col)
    total = F.lit(0)
    for b in boundaries:
        total = total + F.when(v >= F.lit(b), 1).otherwise(0)
    return F.when(v.isNotNull(), total).cast("int")


def vocab_index(col: Column | str, vocabulary: list[str]) -> Column:
    """0-based position of the value in a fixed list, compared as strings; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), _col(col).cast("string"))
    return F.when(pos > 0, pos - 1).cast("int")


def identity_index(col: Column | str, size: int) -> Column:
    """An integer in [0, size) is its own id; anything else becomes 0."""
    v = _col(col)
    return F.when((v >= 0) & (v < size), v).otherwise(0).cast("int")


def hash_bucket(col: Column | str, size: int) -> Column:
    """Portable MD5 bucket of the value's text."""
    return md5_bucket(col, size)


def cross(cols: list[Column], size: int) -> Column:
    """Hash bucket of the combination of several values; null if any part is null."""
    return cross_bucket(cols, size)


def cross_size(size_in_thousands: float) -> int:
    """Bucket count of a cross given in thousands; 0 means 10,000."""
    return int(round(size_in_thousands * 1000)) if size_in_thousands else 10000


def embedding_width(vocabulary_size: int) -> int:
    """Embedding width for a vocabulary: 2 ** ceil(ln(V ** 0.25)), at least 1."""
    if vocabulary_size <= 1:
        return 1
    return int(2 ** math.ceil(math.log(vocabulary_size ** 0.25)))


# --- tag vocabularies ---------------------------------------------------------

def tag_document_frequency(docs: DataFrame, user_tags: DataFrame) -> DataFrame:
    """Per tag: the number of documents (loans) whose borrower has it.

    ``docs`` has one row per document with ``user_id``; ``user_tags`` has
    distinct (user_id, tag). Documents are first counted per borrower, so the
    result comes from one join of borrowers to tags, not of loans to tags.
    """
    per_user = docs.groupBy("user_id").agg(F.count(F.lit(1)).alias("docs"))
    return user_tags.join(per_user, "user_id").groupBy("tag").agg(F.sum("docs").alias("df"))


def tag_vocabulary(docs: DataFrame, user_tags: DataFrame, min_df: float = 10, max_df: float = 0.9) -> DataFrame:
    """Tags found in at least ``min_df`` documents and at most ``max_df`` of them (both inclusive).

    A limit of 1 or more is a document count, below 1 a share of all documents.
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    lo = F.lit(float(min_df)) if min_df >= 1 else F.lit(float(min_df)) * n_docs
    hi = F.lit(float(max_df)) if max_df >= 1 else F.lit(float(max_df)) * n_docs
    return tag_document_frequency(docs, user_tags).where((F.col("df") >= lo) & (F.col("df") <= hi)).select("tag")


def tag_counts_long(docs: DataFrame, user_tags: DataFrame, vocabulary: DataFrame, doc_cols: list[str]) -> DataFrame:
    """One row per (document, vocabulary tag it has) with ``count`` 1 (tags are distinct per borrower)."""
    kept = user_tags.join(vocabulary, "tag", "left_semi")
    return docs.join(kept, "user_id").select(*doc_cols, "tag", F.lit(1).cast("long").alias("count"))


# --- learned tag vectors -----------------------------------------------------

def fit_tag_vectors(user_tags: DataFrame, width: int, seed: int = 2019) -> DataFrame:
    """One vector per tag (``tag``, ``vector``), such that tags found on the same borrowers have similar vectors.

    The borrower-by-tag table (``user_id``, ``tag``) is factorised by alternating least squares; borrowers, tags and
    their vectors stay distributed. Every tag that occurs gets a vector.
    """
    tags, users = level_codes(user_tags, "tag", "_item"), level_codes(user_tags, "user_id", "_user")
    pairs = stored_table(user_tags.join(tags, "tag").join(users, "user_id").select("_user", "_item", F.lit(1.0).alias("_has")), "tag_pairs")
    als = ALS(rank=width, maxIter=5, regParam=0.05, implicitPrefs=True, alpha=5.0, seed=seed, userCol="_user", itemCol="_item",
              ratingCol="_has")
    factors = als.fit(pairs).itemFactors.select(F.col("id").alias("_item"), F.col("features").cast("array<double>").alias("vector"))
    return tags.join(factors, "_item").select("tag", "vector")


def pool_vectors(user_tags: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Per user: the sum of its distinct tags' vectors divided by sqrt(number of tags).

    Vectors are summed element-wise with a grouped aggregation over (user,
    position), so a user's tags are never gathered in one place.
    """
    joined = user_tags.join(vectors, "tag")
    cells = joined.select("user_id", "tag", F.posexplode("vector").alias("pos", "x"))
    sums = cells.groupBy("user_id", "pos").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("k"))
    pooled = sums.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", (F.col("s") / F.sqrt(F.col("k"))).alias("v")))).alias("cells"))
    return pooled.select("user_id", F.transform("cells", lambda c: c["v"]).alias("tag_embedding"))
