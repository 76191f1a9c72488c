"""Loan-history features: what each borrower borrowed before their latest loan.

Horizons are measured back from the borrower's own latest loan: a loan is in
horizon ``h`` when it started at most ``h`` days before that loan. Loans are
first rolled up to one row per (user, audit day) with map-side partial
aggregation, so a borrower with a huge number of loans reaches the per-user
steps as at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repaycast.functions.dates import month_index

# Horizon suffix -> days before the latest loan, inclusive.
HORIZONS = {"6m": 180, "12m": 360, "24m": 720}
# Statistics per horizon, in output order.
STATS = ("max_term", "max_rate", "mean_term", "mean_rate", "min_term", "min_rate",
         "max_principal", "max_interest_per", "mean_principal", "mean_interest_per",
         "min_principal", "min_interest_per", "sum_principal", "sum_interest_per")

_RATE = "decimal(12,6)"
_MONEY = "decimal(38,12)"


def listing_feature_columns(horizons=HORIZONS) -> list[str]:
    cols = []
    for h in horizons:
        cols += [f"listing_num_{h}", f"max_listing_per_day_{h}", f"max_listing_per_month_{h}"]
        cols += [f"{s}_{h}" for s in STATS]
    return cols


def listing_day_rollup(listings: DataFrame) -> DataFrame:
    """Per (user, audit day): loan count and sums, minima and maxima of term, rate, principal, interest.

    Interest per period is ``principal * rate / term``, in decimal arithmetic.
    """
    loans = listings.select(
        "user_id", "auditing_date", "term", "principal",
        F.col("rate").cast(_RATE).alias("rate"),
        (F.col("principal").cast("decimal(19,0)") * F.col("rate").cast(_RATE) / F.col("term").cast("decimal(10,0)"))
        .cast(_MONEY).alias("interest"),
    )
    return loans.groupBy("user_id", "auditing_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("term").alias("term_sum"), F.min("term").alias("term_min"), F.max("term").alias("term_max"),
        F.sum("rate").alias("rate_sum"), F.min("rate").alias("rate_min"), F.max("rate").alias("rate_max"),
        F.sum("principal").alias("principal_sum"), F.min("principal").alias("principal_min"),
        F.max("principal").alias("principal_max"),
        F.sum("interest").alias("interest_sum"), F.min("interest").alias("interest_min"),
        F.max("interest").alias("interest_max"),
    )


def _round2(c):
    return F.bround(c, 2).cast("double")


def listing_features(listings: DataFrame, horizons=HORIZONS, all_horizons: bool = False) -> DataFrame:
    """The loan-history family: one row per user, 17 columns per horizon.

    Per horizon: loan count, daily and monthly peaks, max/mean/min of term and
    rate, max/mean/min/sum of principal and interest per period (interest
    divided by 100). Every statistic is rounded half-even to 2 places after
    aggregation. A horizon longer than the user's history span is left null
    (the 12m columns need a span over 180 days, 24m over 360) unless
    ``all_horizons`` is set.
    """
    return listing_features_of(listing_day_rollup(listings), horizons, all_horizons)


def listing_features_of(days: DataFrame, horizons=HORIZONS, all_horizons: bool = False) -> DataFrame:
    """The loan-history family from the rows of :func:`listing_day_rollup`."""
    days = days.withColumns({
        "age": F.datediff(F.max("auditing_date").over(Window.partitionBy("user_id")), F.col("auditing_date")),
        "month": month_index("auditing_date"),
    })
    by_month = Window.partitionBy("user_id", "month")
    days = days.select("*", *[
        F.sum(F.when(F.col("age") <= limit, F.col("n")).otherwise(0)).over(by_month).alias(f"month_n_{h}")
        for h, limit in horizons.items()])

    aggs = [F.max("age").alias("span")]
    for h, limit in horizons.items():
        inside = F.col("age") <= limit

        def cond(c, inside=inside):
            return F.when(inside, F.col(c))

        aggs += [
            F.sum(cond("n")).alias(f"n_{h}"),
            F.max(cond("n")).alias(f"peak_day_{h}"),
            F.max(cond(f"month_n_{h}")).alias(f"peak_month_{h}"),
            F.sum(cond("term_sum")).alias(f"term_sum_{h}"),
            F.min(cond("term_min")).alias(f"term_min_{h}"),
            F.max(cond("term_max")).alias(f"term_max_{h}"),
            F.sum(cond("rate_sum")).alias(f"rate_sum_{h}"),
            F.min(cond("rate_min")).alias(f"rate_min_{h}"),
            F.max(cond("rate_max")).alias(f"rate_max_{h}"),
            F.sum(cond("principal_sum")).alias(f"principal_sum_{h}"),
            F.min(cond("principal_min")).alias(f"principal_min_{h}"),
            F.max(cond("principal_max")).alias(f"principal_max_{h}"),
            F.sum(cond("interest_sum")).alias(f"interest_sum_{h}"),
            F.min(cond("interest_min")).alias(f"interest_min_{h}"),
            F.max(cond("interest_max")).alias(f"interest_max_{h}"),
        ]
    per_user = days.groupBy("user_id").agg(*aggs)

    out = [F.col("user_id")]
    previous_limit = None
    for h, limit in horizons.items():
        keep = F.lit(True) if (previous_limit is None or all_horizons) else (F.col("span") > previous_limit)
        previous_limit = limit
        n = F.col(f"n_{h}")
        hundred = F.lit(100).cast("decimal(3,0)")

        def mean(c, n=n):
            return F.col(c) / n.cast("decimal(20,0)")

        values = {
            f"listing_num_{h}": n.cast("long"),
            f"max_listing_per_day_{h}": F.col(f"peak_day_{h}").cast("long"),
            f"max_listing_per_month_{h}": F.col(f"peak_month_{h}").cast("long"),
            f"max_term_{h}": _round2(F.col(f"term_max_{h}")),
            f"max_rate_{h}": _round2(F.col(f"rate_max_{h}")),
            f"mean_term_{h}": _round2(mean(f"term_sum_{h}")),
            f"mean_rate_{h}": _round2(mean(f"rate_sum_{h}")),
            f"min_term_{h}": _round2(F.col(f"term_min_{h}")),
            f"min_rate_{h}": _round2(F.col(f"rate_min_{h}")),
            f"max_principal_{h}": _round2(F.col(f"principal_max_{h}")),
            f"max_interest_per_{h}": _round2(F.col(f"interest_max_{h}") / hundred),
            f"mean_principal_{h}": _round2(mean(f"principal_sum_{h}")),
            f"mean_interest_per_{h}": _round2(mean(f"interest_sum_{h}") / hundred),
            f"min_principal_{h}": _round2(F.col(f"principal_min_{h}")),
            f"min_interest_per_{h}": _round2(F.col(f"interest_min_{h}") / hundred),
            f"sum_principal_{h}": _round2(F.col(f"principal_sum_{h}")),
            f"sum_interest_per_{h}": _round2(F.col(f"interest_sum_{h}") / hundred),
        }
        order = [f"listing_num_{h}", f"max_listing_per_day_{h}", f"max_listing_per_month_{h}"] + [f"{s}_{h}" for s in STATS]
        for name in order:
            out.append(F.when(keep, values[name]).alias(name))
    return per_user.select(*out)


def latest_horizon_counts(listings: DataFrame, horizon: str = "6m", horizons=HORIZONS) -> DataFrame:
    """Per user: loan count and daily and monthly peaks within one horizon."""
    feats = listing_features(listings, {horizon: horizons[horizon]})
    return feats.select("user_id", f"listing_num_{horizon}", f"max_listing_per_day_{horizon}",
                        f"max_listing_per_month_{horizon}")
