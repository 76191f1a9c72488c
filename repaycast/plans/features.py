"""Per-borrower feature tables and the point-in-time loan features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.functions.dates import is_dawn
from repaycast.operators.asof import sums_before
from repaycast.operators.features import behavior, listing, profile, repay, tags
from repaycast.operators.labels import tag_source
from repaycast.operators.spread import tasks_for
from repaycast.sources.store import VersionedTable, shared_dir
from repaycast.sources.tables import load_tables, read_table


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per borrower with record span, registration lag and phone-province change."""
    return profile.profile_features(read_table(spark, data_dir, "user_info"))


def user_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot count and sorted distinct tags per borrower."""
    return tags.tag_features(read_table(spark, data_dir, "user_taglist"))


def listing_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-history statistics over 6, 12 and 24 months before each borrower's latest loan."""
    return listing.listing_features(read_table(spark, data_dir, "listing_info"))


def _repay(spark, data_dir, *families):
    return repay.repay_features(read_table(spark, data_dir, "user_repay_logs"), families=families)


def repay_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of instalments repaid early, on the due date and overdue."""
    return _repay(spark, data_dir, "status")


def repay_periods_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly periods repaid ahead: the largest, and the mean over multi-period prepayments."""
    return _repay(spark, data_dir, "periods")


def prepay_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, mean and most common capped days repaid early."""
    return _repay(spark, data_dir, "days")


def weighted_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due amounts weighted by how common their capped days-early value is."""
    return _repay(spark, data_dir, "weighted")


def amount_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due-amount statistics of overdue instalments and of instalments repaid on the due date."""
    return _repay(spark, data_dir, "amounts")


def first_instalment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-early and amount statistics over first instalments only."""
    return _repay(spark, data_dir, "first")


def repay_habit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 repayment-habit features, stored as a versioned table for the assembly stage.

    Returns the stored version as read back.
    """
    features = _repay(spark, data_dir, "status", "periods", "days", "weighted", "amounts", "first")
    store = VersionedTable(spark, f"{shared_dir(spark)}/repaycast/features/repay_habit")
    # Runs on other inputs may commit to this table at the same time, so the own version is read back by its path.
    return spark.read.parquet(store.commit(features, tag=data_dir))


def instalment_prepay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instalment: days repaid before due (lateness as -1), uncapped and capped at 31."""
    logs = repay.instalment_days(read_table(spark, data_dir, "user_repay_logs"))
    return logs.select("user_id", "listing_id", "order_id", "prepay_days", "prepay_days_capped")


def month_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in months between consecutive months with app activity."""
    return behavior.month_gap_stats(read_table(spark, data_dir, "user_behavior_logs"))


def behavior_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice of recent active months: events, burst size and per-day event statistics."""
    return behavior.activity_stats(read_table(spark, data_dir, "user_behavior_logs"))


def behavior_dawn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice of recent active months: dawn share and dawn events per day and per hour."""
    return behavior.dawn_stats(read_table(spark, data_dir, "user_behavior_logs"))


def listing_peaks_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and test loan with its borrower's six-month loan count and daily and monthly peaks."""
    t = load_tables(spark, data_dir, "listing_info", "loan_train", "loan_test")
    loans = tag_source(t["loan_train"], t["loan_test"], "listing_id", "user_id")
    peaks = listing.latest_horizon_counts(t["listing_info"], "6m")
    return loans.join(peaks, "user_id", "left").select(
        "listing_id", "source", "listing_num_6m", "max_listing_per_day_6m", "max_listing_per_month_6m")


def repay_status_as_of_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each loan, the borrower's instalment status counts over instalments due before the loan started."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "user_repay_logs")
    loans = tag_source(t["loan_train"], t["loan_test"], "listing_id", "user_id", "auditing_date")
    d = F.col("d")
    facts = (t["user_repay_logs"]
             .select("user_id", "due_date", repay.prepay_days("due_date", "repay_date").alias("d"))
             .select("user_id", "due_date", F.lit(1).alias("instalments"),
                     (d > 0).cast("int").alias("prepay_time"), (d == 0).cast("int").alias("normal_times"),
                     (d < 0).cast("int").alias("default_times")))
    measures = ["instalments", "prepay_time", "normal_times", "default_times"]
    return sums_before(loans, facts, "user_id", "auditing_date", "due_date", measures, ["listing_id", "source"])


def behavior_counts_before_loan(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """For each loan, the borrower's app events in the ``months`` calendar months before it started.

    Events are reduced to one row per (user, day); each loan becomes two probes
    (window start and the audit day) and the window total is the difference of
    the running totals at the two probes.
    """
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "user_behavior_logs")
    ev = behavior.spread_by_day(t["user_behavior_logs"], tasks_for(t["user_behavior_logs"]))
    types = F.col("behavior_type")
    facts = (ev.groupBy("user_id", F.to_date("behavior_time").alias("day"))
             .agg(F.count_if(types == 1).alias("events_type1"),
                  F.count_if(types.isin(2, 3)).alias("events_type23"),
                  F.lit(1).alias("active_days"),
                  F.count_if(is_dawn("behavior_time")).alias("dawn_events")))
    loans = tag_source(t["loan_train"], t["loan_test"], "listing_id", "user_id", "auditing_date")
    probes = (loans.select("listing_id", "source", "user_id", F.col("auditing_date").alias("at"), F.lit(1).alias("sign"))
              .unionByName(loans.select("listing_id", "source", "user_id",
                                        F.add_months("auditing_date", -months).alias("at"), F.lit(-1).alias("sign"))))
    measures = ["events_type1", "events_type23", "active_days", "dawn_events"]
    totals = sums_before(probes, facts, "user_id", "at", "day", measures, ["listing_id", "source", "sign"])
    return totals.groupBy("listing_id", "source").agg(
        *[F.sum(F.col(m) * F.col("sign")).cast("long").alias(m) for m in measures])


# ---------------------------------------------------------------------------
# DuckDB statements of the same features, used by the tests as independent checks.

_REPAY_ROWS = """
WITH r0 AS (
  SELECT user_id, listing_id, order_id, due_amt,
         CASE WHEN repay_date IS NULL OR date_diff('day', repay_date, due_date) < 0 THEN -1
              ELSE date_diff('day', repay_date, due_date) END AS d
  FROM user_repay_logs),
r AS (SELECT *, least(d, 31) AS c, CAST(round_even(d / 30.0, 0) AS INT) AS p FROM r0),
cm AS (SELECT user_id, c, count(*) AS n_c FROM r GROUP BY ALL),
mode_all AS (SELECT user_id, c AS mode_c FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_c DESC, c) AS rn FROM cm) WHERE rn = 1),
fm AS (SELECT user_id, c, count(*) AS n_c FROM r WHERE order_id = 1 GROUP BY ALL),
mode_first AS (SELECT user_id, c AS mode_c FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_c DESC, c) AS rn FROM fm) WHERE rn = 1),
un AS (SELECT user_id, count(*) AS n FROM r GROUP BY ALL),
w AS (SELECT r.user_id, round_even(CAST(r.due_amt::DOUBLE * cm.n_c / un.n AS DECIMAL(38,10)), 4) AS w
      FROM r JOIN cm USING (user_id, c) JOIN un USING (user_id)),
ws AS (SELECT user_id, max(w)::DOUBLE AS weighted_amt_max, avg(w)::DOUBLE AS weighted_amt_mean,
              min(w)::DOUBLE AS weighted_amt_min FROM w GROUP BY ALL),
agg AS (
  SELECT user_id,
    count(*) FILTER (WHERE d > 0) AS prepay_time,
    (count(*) FILTER (WHERE d > 0))::DOUBLE / count(*) AS prepay_time_pct,
    count(*) FILTER (WHERE d = 0) AS normal_times,
    (count(*) FILTER (WHERE d = 0))::DOUBLE / count(*) AS normal_times_pct,
    count(*) FILTER (WHERE d < 0) AS default_times,
    (count(*) FILTER (WHERE d < 0))::DOUBLE / count(*) AS default_times_pct,
    max(p) AS max_continue_repay_times_once,
    avg(p) FILTER (WHERE p > 1) AS mean_continue_repay_times_once,
    max(c)::INT AS prepay_days_max, avg(c) AS prepay_days_mean,
    coalesce(max(due_amt) FILTER (WHERE d < 0), 0)::DOUBLE AS default_amt_max,
    coalesce(avg(due_amt) FILTER (WHERE d < 0), 0)::DOUBLE AS default_amt_mean,
    coalesce(min(due_amt) FILTER (WHERE d < 0), 0)::DOUBLE AS default_amt_min,
    coalesce(max(due_amt) FILTER (WHERE d = 0), 0)::DOUBLE AS normal_amt_max,
    coalesce(avg(due_amt) FILTER (WHERE d = 0), 0)::DOUBLE AS normal_amt_mean,
    coalesce(min(due_amt) FILTER (WHERE d = 0), 0)::DOUBLE AS normal_amt_min,
    coalesce(max(c) FILTER (WHERE order_id = 1), 0)::INT AS first_prepay_days_max,
    coalesce(avg(c) FILTER (WHERE order_id = 1), 0)::DOUBLE AS first_prepay_days_mean,
    coalesce(min(c) FILTER (WHERE order_id = 1), 0)::INT AS first_prepay_days_min,
    coalesce(max(due_amt) FILTER (WHERE order_id = 1), 0)::DOUBLE AS first_prepay_due_amt_max,
    coalesce(avg(due_amt) FILTER (WHERE order_id = 1), 0)::DOUBLE AS first_prepay_due_amt_mean,
    coalesce(min(due_amt) FILTER (WHERE order_id = 1), 0)::DOUBLE AS first_prepay_due_amt_min
  FROM r GROUP BY user_id),
feat AS (
  SELECT agg.*, mode_all.mode_c::INT AS prepay_days_mode, coalesce(mode_first.mode_c, 0)::INT AS first_prepay_days_mode,
         ws.weighted_amt_max, ws.weighted_amt_mean, ws.weighted_amt_min
  FROM agg JOIN mode_all USING (user_id) LEFT JOIN mode_first USING (user_id) JOIN ws USING (user_id))
"""


def _repay_sql(*cols: str) -> str:
    return _REPAY_ROWS + f"SELECT user_id, {', '.join(cols)} FROM feat"


REPAY_STATUS_COUNTS_SQL = _repay_sql(*repay.REPAY_COLUMNS[0:6])
REPAY_PERIODS_AHEAD_SQL = _repay_sql(*repay.REPAY_COLUMNS[6:8])
PREPAY_DAY_STATS_SQL = _repay_sql(*repay.REPAY_COLUMNS[8:11])
WEIGHTED_AMOUNT_STATS_SQL = _repay_sql(*repay.REPAY_COLUMNS[11:14])
AMOUNT_STATS_BY_STATUS_SQL = _repay_sql(*repay.REPAY_COLUMNS[14:20])
FIRST_INSTALMENT_STATS_SQL = _repay_sql(*repay.REPAY_COLUMNS[20:27])
REPAY_HABIT_FEATURES_SQL = _repay_sql(*repay.REPAY_COLUMNS)

INSTALMENT_PREPAY_DAYS_SQL = _REPAY_ROWS + """
SELECT user_id, listing_id, order_id, d::INT AS prepay_days, c::INT AS prepay_days_capped FROM r
"""

USER_PROFILE_FEATURES_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY insertdate DESC, gender ASC NULLS FIRST, age ASC NULLS FIRST,
      cell_province ASC NULLS FIRST, id_province ASC NULLS FIRST, id_city ASC NULLS FIRST, reg_mon ASC NULLS FIRST) AS rn,
    min(insertdate) OVER w AS first_d, max(insertdate) OVER w AS last_d,
    min(cell_province) OVER w AS cmin, max(cell_province) OVER w AS cmax
  FROM user_info WINDOW w AS (PARTITION BY user_id))
SELECT user_id, gender, age, cell_province, id_province, id_city,
  CAST(floor(date_diff('day', first_d, last_d) / 30) AS INT) AS max_interval,
  CASE WHEN regexp_full_match(reg_mon, '[0-9]{4}-(0[1-9]|1[0-2])')
       THEN CAST(floor(date_diff('day', CAST(reg_mon || '-01' AS DATE), first_d) / 30) AS INT) END AS reg_interval,
  CASE WHEN cmin <> cmax THEN 1 ELSE 0 END AS cell_change
FROM ranked WHERE rn = 1
"""

USER_TAG_FEATURES_SQL = """
SELECT user_id, count(*) AS tag_cnt,
  coalesce(list_sort(list_distinct(flatten(
    list(list_filter(string_split(taglist, '|'), lambda x: x <> '')) FILTER (WHERE taglist IS NOT NULL)))),
    []::VARCHAR[]) AS tag_list
FROM user_taglist GROUP BY user_id
"""


def _round2(expr: str) -> str:
    return f"round_even(CAST(({expr}) AS DECIMAL(38,10)), 2)::DOUBLE"


def listing_sql(horizons=listing.HORIZONS, all_horizons: bool = False) -> str:
    """DuckDB statement of the loan-history family for the given horizons."""
    need = []
    previous = -1
    for h, limit in horizons.items():
        need.append(f"('{h}', {limit}, {-1 if all_horizons else previous})")
        previous = limit
    stats = {
        "max_term": "max(term)", "max_rate": "max(rate)", "mean_term": "avg(term)", "mean_rate": "avg(rate)",
        "min_term": "min(term)", "min_rate": "min(rate)", "max_principal": "max(principal)",
        "max_interest_per": "max(interest) / 100", "mean_principal": "avg(principal)",
        "mean_interest_per": "avg(interest) / 100", "min_principal": "min(principal)",
        "min_interest_per": "min(interest) / 100", "sum_principal": "sum(principal)",
        "sum_interest_per": "sum(interest) / 100",
    }
    stat_sql = ",\n    ".join(f"{_round2(v)} AS {k}" for k, v in stats.items())
    cols = []
    for h in horizons:
        for name in ["listing_num", "max_listing_per_day", "max_listing_per_month", *stats]:
            cols.append(f"max({name}) FILTER (WHERE h = '{h}') AS {name}_{h}")
    return f"""
WITH l AS (
  SELECT user_id, auditing_date, term, rate, principal, principal * rate / term AS interest,
         date_diff('day', auditing_date, max(auditing_date) OVER (PARTITION BY user_id)) AS age,
         year(auditing_date) * 12 + month(auditing_date) AS month
  FROM listing_info),
s AS (SELECT user_id, max(age) AS span FROM l GROUP BY user_id),
hz AS (SELECT * FROM (VALUES {', '.join(need)}) t(h, lim, need)),
lh AS (SELECT l.*, hz.h FROM l JOIN s USING (user_id) JOIN hz ON l.age <= hz.lim AND s.span > hz.need),
st AS (SELECT user_id, h, count(*) AS listing_num,
    {stat_sql}
  FROM lh GROUP BY user_id, h),
pd AS (SELECT user_id, h, max(n) AS max_listing_per_day FROM (
  SELECT user_id, h, auditing_date, count(*) AS n FROM lh GROUP BY ALL) GROUP BY ALL),
pm AS (SELECT user_id, h, max(n) AS max_listing_per_month FROM (
  SELECT user_id, h, month, count(*) AS n FROM lh GROUP BY ALL) GROUP BY ALL),
hs AS (SELECT * FROM st JOIN pd USING (user_id, h) JOIN pm USING (user_id, h))
SELECT s.user_id,
  {(','+chr(10)+'  ').join(cols)}
FROM s LEFT JOIN hs USING (user_id) GROUP BY s.user_id
"""


LISTING_HISTORY_FEATURES_SQL = listing_sql()

LISTING_PEAKS_PER_LOAN_SQL = f"""
WITH f AS ({listing_sql({'6m': 180})}),
loans AS (SELECT listing_id, user_id, 'train' AS source FROM loan_train
          UNION ALL SELECT listing_id, user_id, 'test' AS source FROM loan_test)
SELECT listing_id, source, listing_num_6m, max_listing_per_day_6m, max_listing_per_month_6m
FROM loans LEFT JOIN f USING (user_id)
"""

MONTH_GAP_STATS_SQL = """
WITH m AS (SELECT DISTINCT user_id, year(behavior_time) * 12 + month(behavior_time) AS month FROM user_behavior_logs),
g AS (SELECT user_id, month - lag(month) OVER (PARTITION BY user_id ORDER BY month) AS gap FROM m)
SELECT user_id, coalesce(max(gap), 0)::BIGINT AS max_month_diff, coalesce(avg(gap), 0)::DOUBLE AS mean_month_diff,
       coalesce(min(gap), 0)::BIGINT AS min_month_diff, coalesce(sum(gap), 0)::BIGINT AS sum_month_diff
FROM g GROUP BY user_id
"""

_BEHAVIOR_SLICES = """
WITH e AS (
  SELECT user_id, behavior_time AS t, CAST(behavior_time AS DATE) AS day, hour(behavior_time) AS hr,
         year(behavior_time) * 12 + month(behavior_time) AS month,
         CASE WHEN behavior_type = 1 THEN '1' WHEN behavior_type IN (2, 3) THEN '23' END AS g
  FROM user_behavior_logs),
m AS (SELECT user_id, month, dense_rank() OVER (PARTITION BY user_id ORDER BY month DESC) - 1 AS rk
      FROM (SELECT DISTINCT user_id, month FROM e)),
sl AS (SELECT * FROM (VALUES (1), (3), (6), (12)) t(n)),
es AS (SELECT e.*, sl.n FROM e JOIN m USING (user_id, month) JOIN sl ON m.rk <= sl.n WHERE e.g IS NOT NULL),
users AS (SELECT DISTINCT user_id FROM user_behavior_logs),
"""


def _pivot(stat_cols: dict[str, str], source: str) -> str:
    cols = []
    for n, g, prefix in behavior.slice_prefixes():
        for stat, expr in stat_cols.items():
            cols.append(f"{expr.format(v=f'max({stat}) FILTER (WHERE n = {n} AND g = {g!r})')} AS {prefix}_{stat}")
    return f"SELECT users.user_id, {', '.join(cols)} FROM users LEFT JOIN {source} USING (user_id) GROUP BY users.user_id"


BEHAVIOR_ACTIVITY_STATS_SQL = _BEHAVIOR_SLICES + """
cnt AS (SELECT user_id, n, g, count(*) AS cnt FROM es GROUP BY ALL),
bu AS (SELECT user_id, n, g, max(c) AS max_click_cnt_day FROM (
  SELECT user_id, n, g, t, count(*) AS c FROM es GROUP BY ALL) GROUP BY ALL),
dy AS (SELECT user_id, n, g, max(c) AS max_cnt_day, avg(c) AS mean_cnt_day, min(c) AS min_cnt_day,
              stddev_pop(c) AS std_cnt_day FROM (
  SELECT user_id, n, g, day, count(*) AS c FROM es GROUP BY ALL) GROUP BY ALL),
al AS (SELECT * FROM cnt JOIN bu USING (user_id, n, g) JOIN dy USING (user_id, n, g))
""" + _pivot({
    "cnt": "coalesce({v}, 0)::BIGINT", "max_click_cnt_day": "coalesce({v}, 0)::BIGINT",
    "max_cnt_day": "{v}::BIGINT", "mean_cnt_day": "{v}::DOUBLE", "min_cnt_day": "{v}::BIGINT",
    "std_cnt_day": "{v}::DOUBLE"}, "al")

BEHAVIOR_DAWN_STATS_SQL = _BEHAVIOR_SLICES + """
tot AS (SELECT user_id, n, g, count(*) AS events, count(*) FILTER (WHERE hr BETWEEN 1 AND 7) AS dawn FROM es GROUP BY ALL),
dd AS (SELECT user_id, n, g, max(c) AS dmax, avg(c) AS dmean, stddev_pop(c) AS dstd FROM (
  SELECT user_id, n, g, day, count(*) AS c FROM es WHERE hr BETWEEN 1 AND 7 GROUP BY ALL) GROUP BY ALL),
hh AS (SELECT user_id, n, g, max(c) AS hmax, avg(c) AS hmean, stddev_pop(c) AS hstd FROM (
  SELECT user_id, n, g, day, hr, count(*) AS c FROM es WHERE hr BETWEEN 1 AND 7 GROUP BY ALL) GROUP BY ALL),
al AS (SELECT tot.user_id, tot.n, tot.g,
         dawn::DOUBLE / events AS dawn_click_pct,
         coalesce(dmax, 0) AS max_cnt_day_dawn, coalesce(dmean, 0) AS mean_cnt_day_dawn,
         coalesce(dstd, 0) AS std_cnt_day_dawn,
         coalesce(hmax, 0) AS max_cnt_hour, coalesce(hmean, 0) AS mean_cnt_hour, coalesce(hstd, 0) AS std_cnt_hour
       FROM tot LEFT JOIN dd USING (user_id, n, g) LEFT JOIN hh USING (user_id, n, g))
""" + _pivot({
    "dawn_click_pct": "{v}::DOUBLE", "max_cnt_day_dawn": "{v}::BIGINT", "mean_cnt_day_dawn": "{v}::DOUBLE",
    "std_cnt_day_dawn": "{v}::DOUBLE", "max_cnt_hour": "{v}::BIGINT", "mean_cnt_hour": "{v}::DOUBLE",
    "std_cnt_hour": "{v}::DOUBLE"}, "al")

_LOANS_SQL = """loans AS (
  SELECT listing_id, user_id, auditing_date, 'train' AS source FROM loan_train
  UNION ALL SELECT listing_id, user_id, auditing_date, 'test' AS source FROM loan_test)"""

REPAY_STATUS_AS_OF_CUTOFF_SQL = f"""
WITH {_LOANS_SQL},
r AS (SELECT user_id, due_date,
        CASE WHEN repay_date IS NULL OR date_diff('day', repay_date, due_date) < 0 THEN -1
             ELSE date_diff('day', repay_date, due_date) END AS d FROM user_repay_logs)
SELECT l.listing_id, l.source, count(r.user_id) AS instalments,
  count(*) FILTER (WHERE r.d > 0) AS prepay_time, count(*) FILTER (WHERE r.d = 0) AS normal_times,
  count(*) FILTER (WHERE r.d < 0) AS default_times
FROM loans l LEFT JOIN r ON r.user_id = l.user_id AND r.due_date < l.auditing_date
GROUP BY l.listing_id, l.source
"""

BEHAVIOR_COUNTS_BEFORE_LOAN_SQL = f"""
WITH {_LOANS_SQL}
SELECT l.listing_id, l.source,
  count(*) FILTER (WHERE e.behavior_type = 1) AS events_type1,
  count(*) FILTER (WHERE e.behavior_type IN (2, 3)) AS events_type23,
  count(DISTINCT CAST(e.behavior_time AS DATE)) AS active_days,
  count(*) FILTER (WHERE hour(e.behavior_time) BETWEEN 1 AND 7) AS dawn_events
FROM loans l LEFT JOIN user_behavior_logs e
  ON e.user_id = l.user_id
 AND e.behavior_time >= CAST(CAST(l.auditing_date - INTERVAL 6 MONTH AS DATE) AS TIMESTAMP)
 AND e.behavior_time < CAST(l.auditing_date AS TIMESTAMP)
GROUP BY l.listing_id, l.source
"""
