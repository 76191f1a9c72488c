"""Repayment-habit features from earlier instalments.

For each instalment, ``d`` is the number of days it was repaid before its due
date (-1 when late or never repaid) and ``c`` is ``d`` capped at 31. The log
is first reduced to counts per (user, d, amount, first instalment); every
statistic is then a count-weighted aggregate over those groups, joined with a
small per-(user, c) table that carries value shares and modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repaycast.functions.repay import capped, periods_ahead, prepay_days
from repaycast.schemas import PREPAY_CAP

REPAY_COLUMNS = (
    "prepay_time", "prepay_time_pct", "normal_times", "normal_times_pct", "default_times", "default_times_pct",
    "max_continue_repay_times_once", "mean_continue_repay_times_once",
    "prepay_days_max", "prepay_days_mean", "prepay_days_mode",
    "weighted_amt_max", "weighted_amt_mean", "weighted_amt_min",
    "default_amt_max", "default_amt_mean", "default_amt_min",
    "normal_amt_max", "normal_amt_mean", "normal_amt_min",
    "first_prepay_days_max", "first_prepay_days_mean", "first_prepay_days_min", "first_prepay_days_mode",
    "first_prepay_due_amt_max", "first_prepay_due_amt_mean", "first_prepay_due_amt_min",
)


def instalment_days(logs: DataFrame, cap: int = PREPAY_CAP) -> DataFrame:
    """Each log row with ``prepay_days`` (d) and ``prepay_days_capped`` (c)."""
    d = prepay_days("due_date", "repay_date")
    return logs.withColumns({"prepay_days": d, "prepay_days_capped": capped(d, cap)})


def _dbl(c):
    return c.cast("double")


def instalment_groups(logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Instalments reduced to counts per (user, d, due_amt, first instalment or not) and the columns ``by``.

    Every repayment-habit statistic is a function of these groups, so the raw
    log is shuffled once, after map-side partial aggregation, and a borrower
    with a huge log reaches later steps as one row per distinct (d, amount)
    rather than one row per instalment.
    """
    d = prepay_days("due_date", "repay_date")
    rows = logs.select("user_id", *by, "due_amt", d.alias("d"), (F.col("order_id") == 1).alias("first"))
    return rows.groupBy("user_id", *by, "d", "due_amt", "first").agg(F.count(F.lit(1)).alias("n"))


def value_shares(groups: DataFrame) -> DataFrame:
    """Per (user, c): rows with that c, the user's rows, and the user's most common c overall and
    among first instalments (ties to the smallest value)."""
    per_c = groups.groupBy("user_id", "c").agg(
        F.sum("n").alias("n_value"), F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("n_first"))
    by_user = Window.partitionBy("user_id")
    most = by_user.orderBy(F.col("n_value").desc(), F.col("c"))
    most_first = by_user.orderBy(F.col("n_first").desc(), F.col("c"))
    return per_c.select(
        "user_id", "c", "n_value",
        F.sum("n_value").over(by_user).alias("n_key"),
        F.first("c").over(most).alias("mode_c"),
        F.first(F.when(F.col("n_first") > 0, F.col("c"))).over(most_first).alias("mode_first"),
    )


FAMILIES = ("status", "periods", "days", "weighted", "amounts", "first")


def repay_features(logs: DataFrame, cap: int = PREPAY_CAP, families=FAMILIES) -> DataFrame:
    """The repayment-habit family of every borrower in the instalment log; see :func:`repay_features_of`."""
    return repay_features_of(instalment_groups(logs), cap, families)


def repay_features_of(groups: DataFrame, cap: int = PREPAY_CAP, families=FAMILIES) -> DataFrame:
    """The repayment-habit family (27 columns), or a subset of its groups.

    Groups: ``status`` (counts and shares early / on time / overdue),
    ``periods`` (monthly periods repaid ahead), ``days`` (max, mean and mode of
    c), ``weighted`` (due amount times the share of same-c rows, rounded
    half-even to 4 places), ``amounts`` (due amounts of overdue and on-time
    rows) and ``first`` (first instalments only). Mode ties go to the smallest
    value; missing statistics become 0 where the family defines one. Means are
    count-weighted sums over the instalment groups, divided once at the end.
    """
    groups = groups.withColumn("c", capped("d", cap))
    shares = value_shares(groups)
    g = groups.join(shares, ["user_id", "c"])
    n, d, c, amt = F.col("n"), F.col("d"), F.col("c"), F.col("due_amt")
    first = F.col("first")
    r = periods_ahead(d)
    w = F.bround((amt * F.col("n_value")).cast("decimal(28,4)") / F.col("n_key").cast("decimal(10,0)"), 4)

    def total(cond=None, value=None):
        weight = n if value is None else n * value
        return F.sum(weight if cond is None else F.when(cond, weight))

    def wmean(value, cond=None):
        return total(cond, value).cast("double") / total(cond)

    aggs = [
        total().alias("rows"),
        F.coalesce(total(d > 0), F.lit(0)).alias("prepay_time"),
        F.coalesce(total(d == 0), F.lit(0)).alias("normal_times"),
        F.coalesce(total(d < 0), F.lit(0)).alias("default_times"),
        F.max(r).alias("r_max"), wmean(r, r > 1).alias("r_mean"),
        F.max(c).alias("c_max"), wmean(c).alias("c_mean"), F.first("mode_c").alias("c_mode"),
        F.max(F.when(d < 0, amt)).alias("da_max"), wmean(amt, d < 0).alias("da_mean"),
        F.min(F.when(d < 0, amt)).alias("da_min"),
        F.max(F.when(d == 0, amt)).alias("na_max"), wmean(amt, d == 0).alias("na_mean"),
        F.min(F.when(d == 0, amt)).alias("na_min"),
        F.max(F.when(first, c)).alias("fc_max"), wmean(c, first).alias("fc_mean"),
        F.min(F.when(first, c)).alias("fc_min"), F.first("mode_first", ignorenulls=True).alias("fc_mode"),
        F.max(F.when(first, amt)).alias("fa_max"), wmean(amt, first).alias("fa_mean"),
        F.min(F.when(first, amt)).alias("fa_min"),
        F.max(w).alias("w_max"), (total(None, w).cast("double") / F.first("n_key")).alias("w_mean"), F.min(w).alias("w_min"),
    ]
    per_user = g.groupBy("user_id").agg(*aggs)

    def z(col, cast="double"):
        return F.coalesce(F.col(col), F.lit(0)).cast(cast)

    rows = F.col("rows")
    groups_out = {
        "status": [F.col("prepay_time").cast("long").alias("prepay_time"), (F.col("prepay_time") / rows).alias("prepay_time_pct"),
                   F.col("normal_times").cast("long").alias("normal_times"), (F.col("normal_times") / rows).alias("normal_times_pct"),
                   F.col("default_times").cast("long").alias("default_times"), (F.col("default_times") / rows).alias("default_times_pct")],
        "periods": [F.col("r_max").cast("int").alias("max_continue_repay_times_once"),
                    _dbl(F.col("r_mean")).alias("mean_continue_repay_times_once")],
        "days": [F.col("c_max").cast("int").alias("prepay_days_max"),
                 _dbl(F.col("c_mean")).alias("prepay_days_mean"),
                 F.col("c_mode").cast("int").alias("prepay_days_mode")],
        "weighted": [_dbl(F.col("w_max")).alias("weighted_amt_max"), _dbl(F.col("w_mean")).alias("weighted_amt_mean"),
                     _dbl(F.col("w_min")).alias("weighted_amt_min")],
        "amounts": [z("da_max").alias("default_amt_max"), z("da_mean").alias("default_amt_mean"),
                    z("da_min").alias("default_amt_min"), z("na_max").alias("normal_amt_max"),
                    z("na_mean").alias("normal_amt_mean"), z("na_min").alias("normal_amt_min")],
        "first": [z("fc_max", "int").alias("first_prepay_days_max"), z("fc_mean").alias("first_prepay_days_mean"),
                  z("fc_min", "int").alias("first_prepay_days_min"), z("fc_mode", "int").alias("first_prepay_days_mode"),
                  z("fa_max").alias("first_prepay_due_amt_max"), z("fa_mean").alias("first_prepay_due_amt_mean"),
                  z("fa_min").alias("first_prepay_due_amt_min")],
    }
    out = []
    for name in ("status", "periods", "days", "weighted", "amounts", "first"):
        if name in families:
            out += groups_out[name]
    return per_user.select("user_id", *out)
