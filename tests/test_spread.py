"""Tables are spread over as many tasks as their number of rows asks for."""

from pyspark.sql import functions as F

from repaycast.operators.features.behavior import behavior_day_rollup
from repaycast.operators.spread import tasks_for


def test_tasks_follow_the_number_of_events(spark):
    # Made-up events: narrow rows that compress to a few MB, one a minute for each of 2,000 users.
    events = spark.range(3_000_000).select(
        (F.col("id") % 2_000).alias("user_id"), F.lit(1).alias("behavior_type"),
        F.timestamp_seconds(F.col("id") / 2_000 * 60).alias("behavior_time"))
    days = behavior_day_rollup(events)
    assert tasks_for(events) == days.rdd.getNumPartitions() == 12
    assert days.agg(F.sum("n")).first()[0] == 3_000_000
    assert tasks_for(events.limit(10)) == spark.sparkContext.defaultParallelism
