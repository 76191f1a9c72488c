"""App-activity features from the event log.

The event log is by far the largest input and one account can hold a large
share of it, so events are rolled up before anything is grouped by user:

1. one shuffle by (user, day) spreads every account over many partitions;
2. within it, events become counts per second, per hour cell and per day
   (three aggregations that reuse that partitioning);
3. only day rows - at most two per user and calendar day - reach the per-user
   steps (month ranking and the final conditional aggregation).

Both shuffles have as many parts as the number of events asks for, so a task
needs the same memory however long the log is.

Slices: ``last_n_bhmonth_typeG`` holds the events of the user's ``n + 1`` most
recent active months (months ranked over all event types, newest 0) whose type
is 1 (G = 1) or 2/3 (G = 23).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repaycast.functions.dates import month_index
from repaycast.operators.spread import tasks_for

# Ranks of active months: slice n covers ranks 0..n.
MONTH_HORIZONS = (1, 3, 6, 12)
# Event-type groups: suffix -> behaviour types.
TYPE_GROUPS = {"1": (1,), "23": (2, 3)}
ACTIVITY_STATS = ("cnt", "max_click_cnt_day", "max_cnt_day", "mean_cnt_day", "min_cnt_day", "std_cnt_day")
DAWN_STATS = ("dawn_click_pct", "max_cnt_day_dawn", "mean_cnt_day_dawn", "std_cnt_day_dawn",
              "max_cnt_hour", "mean_cnt_hour", "std_cnt_hour")
GAP_COLS = ("max_month_diff", "mean_month_diff", "min_month_diff", "sum_month_diff")


def slice_prefixes(horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> list[tuple[int, str, str]]:
    return [(n, g, f"last_{n}_bhmonth_type{g}") for n in horizons for g in groups]


def activity_columns(horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> list[str]:
    return [f"{p}_{s}" for _, _, p in slice_prefixes(horizons, groups) for s in ACTIVITY_STATS]


def dawn_columns(horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> list[str]:
    return [f"{p}_{s}" for _, _, p in slice_prefixes(horizons, groups) for s in DAWN_STATS]


def _type_group(groups=TYPE_GROUPS):
    expr = None
    for g, types in groups.items():
        cond = F.col("behavior_type").isin(list(types))
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr


def spread_by_day(events: DataFrame, parts: int) -> DataFrame:
    """The events in ``parts`` parts, each with whole days of users."""
    return (events.select("user_id", "behavior_time", "behavior_type")
            .repartition(parts, "user_id", F.to_date("behavior_time")))


def behavior_day_rollup(events: DataFrame, groups=TYPE_GROUPS) -> DataFrame:
    """One row per (user, day, type group) with the day's activity summary.

    Columns: ``n`` events, ``burst`` (most events sharing one second),
    ``dawn_n`` events from 01:00 to 07:59, and over the day's dawn hour cells
    ``cells`` (count), ``cell_sum``, ``cell_sq`` (sum of squares) and
    ``cell_max``. Events of types outside ``groups`` form a group of their own:
    no statistic covers them, but they make a day and a month active. The
    rows are spread by user.
    """
    parts = tasks_for(events)
    # Only what the log itself holds is shuffled; the day and the group follow from it.
    ev = (spread_by_day(events, parts)
          .select("user_id", "behavior_time", F.to_date("behavior_time").alias("day"),
                  F.coalesce(_type_group(groups), F.lit("other")).alias("g")))
    per_second = ev.groupBy("user_id", "day", "g", "behavior_time").agg(F.count(F.lit(1)).alias("c"))
    per_hour = (per_second
                .groupBy("user_id", "day", "g", F.hour("behavior_time").alias("hour"))
                .agg(F.sum("c").alias("n"), F.max("c").alias("burst")))
    dawn = F.col("hour").between(1, 7)
    return per_hour.groupBy("user_id", "day", "g").agg(
        F.sum("n").alias("n"),
        F.max("burst").alias("burst"),
        F.coalesce(F.sum(F.when(dawn, F.col("n"))), F.lit(0)).alias("dawn_n"),
        F.count(F.when(dawn, F.lit(1))).alias("cells"),
        F.coalesce(F.sum(F.when(dawn, F.col("n"))), F.lit(0)).alias("cell_sum"),
        F.coalesce(F.sum(F.when(dawn, F.col("n") * F.col("n"))), F.lit(0)).alias("cell_sq"),
        F.max(F.when(dawn, F.col("n"))).alias("cell_max"),
    ).repartition(parts, "user_id")


def rank_active_months(days: DataFrame) -> DataFrame:
    """Add ``month_rank``: the user's active months numbered from 0, newest first.

    Months are ranked over all type groups together. Each user contributes at
    most three rows per calendar day here, so the per-user window stays small.
    """
    by_user = Window.partitionBy("user_id").orderBy(F.col("month").desc())
    in_order = Window.partitionBy("user_id").orderBy("month", "day", "g")
    ranked = (days.withColumn("month", month_index("day"))
              .withColumn("month_rank", F.dense_rank().over(by_user) - 1))
    previous = F.lag("month").over(in_order)
    # The first day row of each active month carries the gap back to the previous active month.
    return ranked.withColumn("month_gap", F.when(previous != F.col("month"), F.col("month") - previous))


def _pop_std(count, total, squares):
    """Population standard deviation from a count, a sum and a sum of squares (exact in integers)."""
    num = (count * squares - total * total).cast("double")
    return F.sqrt(F.greatest(num, F.lit(0.0)) / (count.cast("double") * count.cast("double")))


def slice_aggregates(ranked: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS,
                     activity: bool = True, dawn_stats: bool = True) -> DataFrame:
    """One row per user with the activity and/or dawn statistics of every slice."""
    aggs = []
    for n, g, prefix in slice_prefixes(horizons, groups):
        inside = (F.col("month_rank") <= n) & (F.col("g") == g)

        def when_in(c, extra=None, inside=inside):
            cond = inside if extra is None else inside & extra
            return F.when(cond, F.col(c))

        aggs += [F.count(when_in("n")).alias(f"{prefix}__days"),
                 F.sum(when_in("n")).alias(f"{prefix}__events")]
        if activity:
            aggs += [
                F.max(when_in("burst")).alias(f"{prefix}__burst"),
                F.max(when_in("n")).alias(f"{prefix}__max_cnt_day"),
                F.avg(when_in("n")).alias(f"{prefix}__mean_cnt_day"),
                F.min(when_in("n")).alias(f"{prefix}__min_cnt_day"),
                F.stddev_pop(when_in("n")).alias(f"{prefix}__std_cnt_day"),
            ]
        if dawn_stats:
            has_dawn = F.col("dawn_n") > 0
            aggs += [
                F.sum(when_in("dawn_n")).alias(f"{prefix}__dawn_events"),
                F.max(when_in("dawn_n", has_dawn)).alias(f"{prefix}__dawn_day_max"),
                F.avg(when_in("dawn_n", has_dawn)).alias(f"{prefix}__dawn_day_mean"),
                F.stddev_pop(when_in("dawn_n", has_dawn)).alias(f"{prefix}__dawn_day_std"),
                F.sum(when_in("cells")).alias(f"{prefix}__cells"),
                F.sum(when_in("cell_sum")).alias(f"{prefix}__cell_sum"),
                F.sum(when_in("cell_sq")).alias(f"{prefix}__cell_sq"),
                F.max(when_in("cell_max")).alias(f"{prefix}__cell_max"),
            ]
    aggs += [F.max("month_gap").alias("__gap_max"), F.avg("month_gap").alias("__gap_mean"),
             F.min("month_gap").alias("__gap_min"), F.sum("month_gap").alias("__gap_sum")]
    return ranked.groupBy("user_id").agg(*aggs)


def gap_stats_from(per_user: DataFrame) -> list:
    """Month-gap columns; all 0 for a user with a single active month."""
    return [
        F.coalesce(F.col("__gap_max"), F.lit(0)).cast("long").alias("max_month_diff"),
        F.coalesce(F.col("__gap_mean"), F.lit(0.0)).cast("double").alias("mean_month_diff"),
        F.coalesce(F.col("__gap_min"), F.lit(0)).cast("long").alias("min_month_diff"),
        F.coalesce(F.col("__gap_sum"), F.lit(0)).cast("long").alias("sum_month_diff"),
    ]


def activity_stats_from(per_user: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> list:
    cols = []
    for _, _, p in slice_prefixes(horizons, groups):
        cols += [
            F.coalesce(F.col(f"{p}__events"), F.lit(0)).cast("long").alias(f"{p}_cnt"),
            F.coalesce(F.col(f"{p}__burst"), F.lit(0)).cast("long").alias(f"{p}_max_click_cnt_day"),
            F.col(f"{p}__max_cnt_day").cast("long").alias(f"{p}_max_cnt_day"),
            F.col(f"{p}__mean_cnt_day").alias(f"{p}_mean_cnt_day"),
            F.col(f"{p}__min_cnt_day").cast("long").alias(f"{p}_min_cnt_day"),
            F.col(f"{p}__std_cnt_day").alias(f"{p}_std_cnt_day"),
        ]
    return cols


def dawn_stats_from(per_user: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> list:
    cols = []
    for _, _, p in slice_prefixes(horizons, groups):
        nonempty = F.col(f"{p}__days") > 0
        cells = F.col(f"{p}__cells")
        has_cells = cells > 0

        def zero_if_none(c, nonempty=nonempty):
            return F.when(nonempty, F.coalesce(c, F.lit(0)))

        cols += [
            F.when(nonempty, F.col(f"{p}__dawn_events") / F.col(f"{p}__events")).cast("double")
            .alias(f"{p}_dawn_click_pct"),
            zero_if_none(F.col(f"{p}__dawn_day_max")).cast("long").alias(f"{p}_max_cnt_day_dawn"),
            zero_if_none(F.col(f"{p}__dawn_day_mean")).cast("double").alias(f"{p}_mean_cnt_day_dawn"),
            zero_if_none(F.col(f"{p}__dawn_day_std")).cast("double").alias(f"{p}_std_cnt_day_dawn"),
            zero_if_none(F.col(f"{p}__cell_max")).cast("long").alias(f"{p}_max_cnt_hour"),
            zero_if_none(F.when(has_cells, F.col(f"{p}__cell_sum") / cells)).cast("double")
            .alias(f"{p}_mean_cnt_hour"),
            zero_if_none(F.when(has_cells, _pop_std(cells, F.col(f"{p}__cell_sum"), F.col(f"{p}__cell_sq"))))
            .cast("double").alias(f"{p}_std_cnt_hour"),
        ]
    return cols


def activity_stats(events: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> DataFrame:
    """Per user and slice: events, largest same-second burst, and per-day count statistics."""
    ranked = rank_active_months(behavior_day_rollup(events, groups))
    per_user = slice_aggregates(ranked, horizons, groups, activity=True, dawn_stats=False)
    return per_user.select("user_id", *activity_stats_from(per_user, horizons, groups))


def dawn_stats(events: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> DataFrame:
    """Per user and slice: dawn share, and dawn events per day and per (day, hour) cell."""
    ranked = rank_active_months(behavior_day_rollup(events, groups))
    per_user = slice_aggregates(ranked, horizons, groups, activity=False, dawn_stats=True)
    return per_user.select("user_id", *dawn_stats_from(per_user, horizons, groups))


def active_months(events: DataFrame) -> DataFrame:
    """Distinct (user_id, month) with any event; month = year * 12 + month."""
    return events.select("user_id", month_index("behavior_time").alias("month")).distinct()


def month_gap_stats(events: DataFrame) -> DataFrame:
    """Max, mean, min and sum of the gaps between consecutive active months; all 0 with one month."""
    return month_gaps_of(active_months(events))


def month_gaps_of(months: DataFrame) -> DataFrame:
    """Gap statistics from distinct (user_id, month) rows."""
    gaps = months.withColumn(
        "gap", F.col("month") - F.lag("month").over(Window.partitionBy("user_id").orderBy("month")))
    per_user = gaps.groupBy("user_id").agg(
        F.max("gap").alias("mx"), F.avg("gap").alias("mean"), F.min("gap").alias("mn"), F.sum("gap").alias("total"))
    return per_user.select(
        "user_id",
        F.coalesce(F.col("mx"), F.lit(0)).cast("long").alias("max_month_diff"),
        F.coalesce(F.col("mean"), F.lit(0.0)).cast("double").alias("mean_month_diff"),
        F.coalesce(F.col("mn"), F.lit(0)).cast("long").alias("min_month_diff"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("sum_month_diff"),
    )


def behavior_features(events: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> DataFrame:
    """The behaviour family: activity and dawn statistics of every slice plus month gaps.

    Columns are sorted by name, the order of the model table.
    """
    return behavior_features_of(behavior_day_rollup(events, groups), horizons, groups)


def behavior_features_of(days: DataFrame, horizons=MONTH_HORIZONS, groups=TYPE_GROUPS) -> DataFrame:
    """The behaviour family from the rows of :func:`behavior_day_rollup`."""
    per_user = slice_aggregates(rank_active_months(days), horizons, groups)
    stats = activity_stats_from(per_user, horizons, groups) + dawn_stats_from(per_user, horizons, groups)
    wide = per_user.select("user_id", *stats, *gap_stats_from(per_user))
    names = sorted(activity_columns(horizons, groups) + dawn_columns(horizons, groups))
    return wide.select("user_id", *names, *GAP_COLS)
