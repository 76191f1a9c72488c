"""Portfolio profiling jobs: outcome rates, crosstabs, cardinalities and distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repaycast.functions.dates import amount_band, month_text, month_text_start
from repaycast.functions.repay import repay_label
from repaycast.operators import profiling
from repaycast.operators.features.repay import repay_features
from repaycast.operators.features.tags import user_tags_long
from repaycast.plans.loans import outcome_cohorts
from repaycast.schemas import USER_TABLES
from repaycast.sources.tables import load_tables, read_table


def overdue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled loans not repaid by the due date."""
    train = read_table(spark, data_dir, "loan_train")
    return train.agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("repay_date").isNull()).alias("overdue")) \
        .withColumn("overdue_rate", F.try_divide(F.col("overdue").cast("double"), F.col("loans")))


def split_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts per audit month for the labelled and unlabelled sets, zero-filled."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test")
    both = (t["loan_train"].select(month_text("auditing_date").alias("audit_month"), F.lit(1).alias("tr"), F.lit(0).alias("te"))
            .unionByName(t["loan_test"].select(month_text("auditing_date").alias("audit_month"), F.lit(0).alias("tr"),
                                               F.lit(1).alias("te"))))
    return both.groupBy("audit_month").agg(F.sum("tr").cast("long").alias("train_loans"),
                                           F.sum("te").cast("long").alias("test_loans"))


def rate_text(rate) -> F.Column:
    """Rate rounded half-even to 2 places, written without trailing zeros (7.20 -> '7.2', 9.00 -> '9')."""
    fixed = F.bround(rate.cast("decimal(20,6)"), 2).cast("decimal(20,2)").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def overdue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue and repaid counts of labelled loans by audit month, term, rate and principal band, in one scan."""
    t = load_tables(spark, data_dir, "loan_train", "listing_info")
    loans = t["loan_train"].join(t["listing_info"], ["user_id", "listing_id", "auditing_date"], "inner")
    dims = F.array(
        F.struct(F.lit("month").alias("dimension"), month_text("auditing_date").alias("value")),
        F.struct(F.lit("term").alias("dimension"), F.col("term").cast("string").alias("value")),
        F.struct(F.lit("rate").alias("dimension"), rate_text(F.col("rate")).alias("value")),
        F.struct(F.lit("principal_band").alias("dimension"), amount_band("principal").cast("string").alias("value")),
    )
    long = loans.select(F.inline(dims), F.col("repay_date").isNull().alias("overdue"))
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("overdue").alias("overdue"),
        F.count_if(~F.col("overdue")).alias("repaid"),
    ).withColumn("overdue_share", F.col("overdue") / F.col("loans"))


def tag_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: its borrowers, their labelled loans, how many were overdue, and the overdue share against all loans.

    Loans are counted per borrower before they meet the tags, so the join has one row per borrower and tag.
    """
    t = load_tables(spark, data_dir, "loan_train", "user_taglist")
    outcomes = t["loan_train"].select("user_id", (repay_label("due_date", "repay_date") == 0).cast("long").alias("overdue"))
    per_user = outcomes.groupBy("user_id").agg(F.count(F.lit(1)).alias("loans"), F.sum("overdue").alias("overdue"))
    per_tag = user_tags_long(t["user_taglist"]).join(per_user, "user_id", "left").groupBy("tag").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("overdue"), F.lit(0)).alias("overdue_loans"))
    share = F.try_divide(F.col("overdue_loans").cast("double"), F.col("loans"))
    overall = outcomes.agg(F.avg("overdue")).scalar()
    return per_tag.withColumn("overdue_share", share).withColumn("lift", F.try_divide(F.col("overdue_share"), overall))


def loan_vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month, term and instalment number: loans, amount due, overdue loans, and mean days early of the others.

    ``ever_overdue_loans`` counts loans with this or an earlier instalment overdue. The outcome of a labelled loan stands
    for its first instalment where the log lacks it. All instalments of a loan meet in one shuffle.
    """
    t = load_tables(spark, data_dir, "listing_info", "loan_train", "user_repay_logs")
    columns = ["listing_id", "order_id", "due_date", "due_amt", "repay_date"]
    rows = (t["user_repay_logs"].select(F.lit(0).alias("source"), *columns)
            .unionByName(t["loan_train"].withColumn("order_id", F.lit(1)).select(F.lit(1).alias("source"), *columns)))
    once = rows.repartition("listing_id").groupBy("listing_id", "order_id").agg(
        F.min(F.struct("source", "due_date", "due_amt", "repay_date")).alias("i")).select("listing_id", "order_id", "i.*")
    late = once.withColumn("overdue", F.col("repay_date").isNull() | (F.col("repay_date") > F.col("due_date")))
    first_late = F.min(F.when(F.col("overdue"), F.col("order_id"))).over(Window.partitionBy("listing_id"))
    starts = t["listing_info"].select("listing_id", month_text("auditing_date").alias("start_month"), "term")
    report = (late.withColumn("ever", F.coalesce(first_late <= F.col("order_id"), F.lit(False)))
              .join(starts.dropDuplicates(["listing_id"]), "listing_id").groupBy("start_month", "term", "order_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("due_amt").alias("due_amt"), F.count_if("overdue").alias("overdue_loans"),
        F.count_if("ever").alias("ever_overdue_loans"),
        F.avg(F.when(~F.col("overdue"), F.datediff("due_date", "repay_date"))).alias("mean_days_early")))
    return report.select("start_month", "term", "order_id", "loans", "due_amt", "overdue_loans", "ever_overdue_loans",
                         (F.col("ever_overdue_loans") / F.col("loans")).alias("ever_overdue_share"), "mean_days_early")


def user_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct borrowers and borrowers on more than one row."""
    parts = [profiling.key_cardinality(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
             for name in USER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw table: exact rows and a HyperLogLog estimate of distinct borrowers (fixed memory)."""
    parts = [read_table(spark, data_dir, name).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users")) for name in USER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def train_test_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers in the labelled set, the unlabelled set, both, and both with two or more loans."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "listing_info")
    tr = t["loan_train"].select("user_id", F.lit(1).alias("in_train"), F.lit(0).alias("in_test"))
    te = t["loan_test"].select("user_id", F.lit(0).alias("in_train"), F.lit(1).alias("in_test"))
    users = tr.unionByName(te).groupBy("user_id").agg(F.max("in_train").alias("tr"), F.max("in_test").alias("te"))
    loans = profiling.per_key_counts(t["listing_info"], "user_id", "loans")
    both = (F.col("tr") == 1) & (F.col("te") == 1)
    return users.join(loans, "user_id", "left").agg(
        F.count_if(F.col("tr") == 1).alias("train_users"), F.count_if(F.col("te") == 1).alias("test_users"),
        F.count_if(both).alias("both_users"), F.count_if(both & (F.col("loans") >= 2)).alias("both_repeat_users"))


def _cohort_tenure(spark, data_dir) -> DataFrame:
    t = load_tables(spark, data_dir, "user_info", "loan_train")
    start = month_text_start(F.col("reg_mon"))
    rows = t["user_info"].where(start.isNotNull()).select(
        "user_id", F.datediff("insertdate", start).alias("x"))
    return rows.join(outcome_cohorts(t["loan_train"]), "user_id")


def tenure_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of days from registration month to profile record, per outcome cohort."""
    return profiling.summary(_cohort_tenure(spark, data_dir), "x", ["cohort"])


def tenure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the same days, in fixed memory per cohort."""
    return profiling.approx_quartiles(_cohort_tenure(spark, data_dir), "x", ["cohort"])


def behavior_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per behaviour type, most common first."""
    return profiling.value_counts(read_table(spark, data_dir, "user_behavior_logs"), "behavior_type", "events")


def events_per_user_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of ln(events per borrower) over equal-width bins."""
    per_user = profiling.per_key_counts(read_table(spark, data_dir, "user_behavior_logs"), "user_id", "events")
    return profiling.histogram(per_user.select(F.ln("events").alias("x")), "x", bins)


def events_per_user_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Borrowers with events, and approximate median, 90th and 99th percentile of their event counts."""
    per_user = profiling.per_key_counts(read_table(spark, data_dir, "user_behavior_logs"), "user_id", "events")
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "users", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def instalment_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each borrower's highest instalment number."""
    logs = read_table(spark, data_dir, "user_repay_logs")
    deepest = logs.groupBy("user_id").agg(F.max("order_id").alias("x"))
    return profiling.summary(deepest, "x")


def feature_range(spark: SparkSession, data_dir: str, q: float = 100.0) -> DataFrame:
    """The q-th percentile of ``prepay_days_max`` over borrowers and the largest ln(1 + x)."""
    feats = repay_features(read_table(spark, data_dir, "user_repay_logs"), families=("days",))
    x = F.col("prepay_days_max").cast("double")
    return feats.agg(F.lit("prepay_days_max").alias("feature_name"),
                     F.percentile(x, q / 100.0).alias("percentile"), F.max(F.log1p(x)).alias("max_log1p"))


OVERDUE_RATE_SQL = """
SELECT count(*) AS loans, count(*) FILTER (WHERE repay_date IS NULL) AS overdue,
  (count(*) FILTER (WHERE repay_date IS NULL))::DOUBLE / count(*) AS overdue_rate
FROM loan_train
"""

SPLIT_CROSSTAB_SQL = """
SELECT audit_month, sum(tr)::BIGINT AS train_loans, sum(te)::BIGINT AS test_loans FROM (
  SELECT strftime(auditing_date, '%Y-%m') AS audit_month, 1 AS tr, 0 AS te FROM loan_train
  UNION ALL SELECT strftime(auditing_date, '%Y-%m'), 0, 1 FROM loan_test) GROUP BY audit_month
"""

OVERDUE_BY_DIMENSION_SQL = """
WITH l AS (SELECT t.repay_date IS NULL AS overdue, t.auditing_date, l.term, l.rate, l.principal
           FROM loan_train t JOIN listing_info l USING (user_id, listing_id, auditing_date)),
d AS (
  SELECT 'month' AS dimension, strftime(auditing_date, '%Y-%m') AS value, overdue FROM l
  UNION ALL SELECT 'term', CAST(term AS VARCHAR), overdue FROM l
  UNION ALL SELECT 'rate', regexp_replace(CAST(round_even(CAST(rate AS DECIMAL(20,6)), 2) AS VARCHAR), '\\.?0+$', ''),
                   overdue FROM l
  UNION ALL SELECT 'principal_band', CAST(CAST(floor(principal / 5000) AS BIGINT) AS VARCHAR), overdue FROM l)
SELECT dimension, value, count(*) AS loans, count(*) FILTER (WHERE overdue) AS overdue,
  count(*) FILTER (WHERE NOT overdue) AS repaid, (count(*) FILTER (WHERE overdue))::DOUBLE / count(*) AS overdue_share
FROM d GROUP BY dimension, value
"""


def _per_table(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in USER_TABLES)


USER_CARDINALITY_SQL = _per_table(
    "SELECT '{t}' AS table_name, sum(c)::BIGINT AS rows, count(user_id) AS distinct_users, "
    "count(*) FILTER (WHERE user_id IS NOT NULL AND c > 1) AS multi_row_users "
    "FROM (SELECT user_id, count(*) AS c FROM {t} GROUP BY user_id)")

TRAIN_TEST_USER_OVERLAP_SQL = """
WITH tr AS (SELECT DISTINCT user_id FROM loan_train), te AS (SELECT DISTINCT user_id FROM loan_test),
lc AS (SELECT user_id, count(*) AS n FROM listing_info GROUP BY user_id)
SELECT (SELECT count(*) FROM tr) AS train_users, (SELECT count(*) FROM te) AS test_users,
  (SELECT count(*) FROM tr JOIN te USING (user_id)) AS both_users,
  (SELECT count(*) FROM tr JOIN te USING (user_id) JOIN lc USING (user_id) WHERE n >= 2) AS both_repeat_users
"""

_TENURE_ROWS = """
WITH c AS (SELECT DISTINCT user_id, CASE WHEN repay_date IS NULL THEN 'overdue' ELSE 'repaid' END AS cohort
           FROM loan_train),
x AS (SELECT c.cohort, date_diff('day', CAST(u.reg_mon || '-01' AS DATE), u.insertdate)::DOUBLE AS x
      FROM user_info u JOIN c USING (user_id)
      WHERE regexp_full_match(u.reg_mon, '[0-9]{4}-(0[1-9]|1[0-2])'))
"""

_SUMMARY = ("count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, "
            "quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max")

TENURE_BY_COHORT_SQL = _TENURE_ROWS + f"SELECT cohort, {_SUMMARY} FROM x GROUP BY cohort"

BEHAVIOR_TYPE_COUNTS_SQL = """
SELECT behavior_type, count(*) AS events FROM user_behavior_logs GROUP BY behavior_type
ORDER BY events DESC, behavior_type
"""

EVENTS_PER_USER_HISTOGRAM_SQL = """
WITH x AS (SELECT ln(count(*)) AS x FROM user_behavior_logs WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((x.x - b.lo) / ((b.hi - b.lo) / 20)) AS BIGINT) + 1, 20) END
             AS bin, count(*) AS users FROM x, b GROUP BY ALL),
e AS (SELECT i AS bin, b.lo + (i - 1) * ((b.hi - b.lo) / 20) AS lower,
             CASE WHEN i = 20 THEN b.hi ELSE b.lo + i * ((b.hi - b.lo) / 20) END AS upper
      FROM range(1, 21) r(i), b)
SELECT e.bin::INT AS bin, lower, upper, coalesce(users, 0)::BIGINT AS users FROM e LEFT JOIN c USING (bin)
"""

INSTALMENT_DEPTH_SQL = f"""
WITH x AS (SELECT max(order_id)::DOUBLE AS x FROM user_repay_logs GROUP BY user_id)
SELECT {_SUMMARY} FROM x
"""

FEATURE_RANGE_SQL = """
WITH r AS (SELECT user_id, least(CASE WHEN repay_date IS NULL OR date_diff('day', repay_date, due_date) < 0 THEN -1
                                  ELSE date_diff('day', repay_date, due_date) END, 31) AS c FROM user_repay_logs),
x AS (SELECT max(c)::DOUBLE AS x FROM r GROUP BY user_id)
SELECT 'prepay_days_max' AS feature_name, quantile_cont(x, 1.0) AS percentile,
  max(CASE WHEN x > -1 THEN ln(1 + x) END) AS max_log1p FROM x
"""

TAG_OUTCOME_REPORT_SQL = """
WITH tags AS (SELECT DISTINCT user_id, tag FROM (SELECT user_id, unnest(string_split(taglist, '|')) AS tag FROM user_taglist)
              WHERE tag <> ''),
loans AS (SELECT user_id, repay_date IS NULL OR repay_date > due_date AS overdue FROM loan_train),
counts AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE overdue) AS late FROM loans GROUP BY user_id),
per_tag AS (SELECT tag, count(*) AS borrowers, CAST(coalesce(sum(n), 0) AS BIGINT) AS loans,
              CAST(coalesce(sum(late), 0) AS BIGINT) AS overdue_loans
            FROM tags LEFT JOIN counts USING (user_id) GROUP BY tag)
SELECT *, overdue_loans / nullif(loans, 0) AS overdue_share,
  overdue_loans / nullif(loans, 0) / nullif((SELECT avg(CAST(overdue AS INT)) FROM loans), 0) AS lift
FROM per_tag
"""

LOAN_VINTAGE_REPORT_SQL = """
WITH logged AS (SELECT DISTINCT listing_id, order_id, due_date, due_amt, repay_date FROM user_repay_logs),
instalments AS (
  SELECT * FROM logged
  UNION ALL
  SELECT listing_id, 1, due_date, due_amt, repay_date FROM loan_train t
  WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.listing_id = t.listing_id AND l.order_id = 1)),
flagged AS (SELECT *, repay_date IS NULL OR repay_date > due_date AS overdue FROM instalments),
followed AS (SELECT *, bool_or(overdue) OVER (PARTITION BY listing_id ORDER BY order_id) AS ever FROM flagged),
starts AS (SELECT DISTINCT listing_id, strftime(auditing_date, '%Y-%m') AS start_month, term FROM listing_info)
SELECT start_month, term, order_id, count(*) AS loans, sum(due_amt) AS due_amt, count(*) FILTER (WHERE overdue) AS overdue_loans,
  count(*) FILTER (WHERE ever) AS ever_overdue_loans, count(*) FILTER (WHERE ever) / count(*) AS ever_overdue_share,
  avg(date_diff('day', repay_date, due_date)) FILTER (WHERE NOT overdue) AS mean_days_early
FROM followed JOIN starts USING (listing_id) GROUP BY start_month, term, order_id
"""
