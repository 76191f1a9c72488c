"""Portfolio profiling: distribution summaries, frequency tables and histograms.

Every summary is a grouped aggregation with map-side partial aggregation.
Exact quantiles keep a value -> count map per group, which is bounded by the
number of distinct values (days, instalment numbers), not by the row count;
``approx_summary`` is the fixed-memory alternative for unbounded domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def summary(df: DataFrame, x: str, by: list[str] | None = None) -> DataFrame:
    """n, mean, sample std (null when n < 2), min, exact quartiles (linear interpolation) and max."""
    v = F.col(x).cast("double")
    aggs = [
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.percentile(v, list(QUARTILES)).alias("_q"), F.max(v).alias("max"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(*(by or []), "n", "mean", "std", "min",
                          F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
                          "max")


def approx_quartiles(df: DataFrame, x: str, by: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (rank error at most n / accuracy) in fixed memory per group."""
    v = F.col(x).cast("double")
    aggs = [F.count(v).alias("n"), F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(*(by or []), "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                          F.col("_q")[2].alias("p75"))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each value, most common first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), F.col(col))


def per_key_counts(df: DataFrame, key: str = "user_id", name: str = "rows") -> DataFrame:
    """Rows per key value (null keys excluded)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def key_cardinality(df: DataFrame, key: str = "user_id") -> DataFrame:
    """One row: all rows, distinct non-null keys and keys on more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.col(key)).alias("distinct_users"),
        F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).alias("multi_row_users"),
    ).select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "distinct_users", "multi_row_users")


def histogram(values: DataFrame, x: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``x`` over [min, max]: bin (1..bins), lower, upper, users.

    Bin i holds lower <= x < upper; the last bin also holds max. All values fall
    in bin 1 when min = max. Empty bins are listed with 0. The bin edges come
    from a one-row min/max aggregate that every row reads as a constant.
    """
    v = F.col(x).cast("double")
    bounds = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    bucket = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((v - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = values.where(v.isNotNull()).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    edges = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    edges = edges.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("users", F.lit(0)).cast("long").alias("users")))
