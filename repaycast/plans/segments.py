"""Segments of borrowers by app use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators.features import behavior
from repaycast.sources.store import stored_table
from repaycast.sources.tables import read_table

HORIZONS = (1, 3, 6)


def usage_features(events: DataFrame) -> DataFrame:
    """Per borrower, activity of the latest months and month gaps: logarithms, standardised over all borrowers."""
    ranked = behavior.rank_active_months(behavior.behavior_day_rollup(events))
    per_user = behavior.slice_aggregates(ranked, HORIZONS, dawn_stats=False)
    raw = per_user.select("user_id", *behavior.activity_stats_from(per_user, HORIZONS), *behavior.gap_stats_from(per_user))
    names = [c for c in raw.columns if c != "user_id"]
    logged = stored_table(raw.select("user_id", *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
                                                  for c in names]), "usage_features")
    moments = logged.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std"),
                                    (F.min(c) == F.max(c)).alias("constant")).alias(c) for c in names]).first()

    def scaled(c):
        constant = moments[c].constant is not False or not moments[c].std
        return F.lit(0.0) if constant else (F.col(c) - moments[c].mean) / moments[c].std

    return logged.select("user_id", F.array(*[scaled(c) for c in names]).alias("features"))


def segmented(users: DataFrame, segments: int = 8, seed: int = 2019, attempts: int = 10) -> DataFrame:
    """Group rows of ``features`` into ``segments`` by k-means; ``score`` is the distance to the segment's mean.

    Clustering starts again from other centres, up to ``attempts`` times, while a segment is empty. Fewer
    different rows than segments give a segment to each.
    """
    points = stored_table(users.withColumn("_point", array_to_vector("features")), "segment_points")
    possible = points.select("features").distinct().limit(segments).count()
    if possible == 0:
        return users.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("score"))
    for attempt in range(attempts):
        model = KMeans(k=max(2, segments), seed=seed + attempt, maxIter=300, tol=1e-6, initSteps=5, featuresCol="_point",
                       predictionCol="segment").fit(points)
        assigned = model.transform(points).select("user_id", "segment", "features")
        cells = assigned.select("segment", F.posexplode("features").alias("at", "x"))
        means = cells.groupBy("segment", "at").agg(F.avg("x").alias("mean")).collect()  # segments x features numbers
        centres = {}
        for row in means:
            centres.setdefault(row["segment"], {})[row["at"]] = row["mean"]
        if len(centres) >= possible:
            break
    centre = F.create_map(*[part for s, c in centres.items()
                            for part in (F.lit(s), F.array(*[F.lit(c[i]) for i in range(len(c))]))])
    squares = F.zip_with("features", centre[F.col("segment")], lambda x, m: (x - m) * (x - m))
    return assigned.select("user_id", "segment",
                           F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("score"))


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight groups of borrowers by app use, with a score of how unusual each borrower is in its group."""
    return segmented(usage_features(read_table(spark, data_dir, "user_behavior_logs")))
