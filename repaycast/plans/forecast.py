"""Daily repayment forecasts from class-prior scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators.forecast import allocate_repayments, loan_days
from repaycast.operators.labels import label_train
from repaycast.operators.scoring import score_with_prior
from repaycast.sources.store import run_dir
from repaycast.sources.tables import load_tables
from repaycast.sources.text import read_csv, write_csv
from repaycast.schemas import EVAL_MONTHS

FORECAST_SCHEMA = "listing_id BIGINT, repay_date DATE, repay_amt DOUBLE"


def prior_forecast(tables: dict[str, DataFrame], eval_months=EVAL_MONTHS) -> DataFrame:
    """Expected amount for each template row, scoring test loans with the train-split class prior."""
    labelled = label_train(tables["loan_train"], eval_months).where(F.col("set_type") == "train")
    scored = score_with_prior(tables["loan_test"], labelled)
    return allocate_repayments(tables["submission_template"], scored)


def repay_forecast_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test loan's daily repayments from class frequencies and write it as CSV.

    Returns the forecast as read back from the written files.
    """
    tables = load_tables(spark, data_dir, "loan_train", "loan_test", "submission_template")
    path = write_csv(prior_forecast(tables), run_dir(spark, "repay_forecast_frequency"))
    return read_csv(spark, path, FORECAST_SCHEMA)


def daily_cash_inflow_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expected inflow per calendar day over all test loans, and how many loans contribute."""
    tables = load_tables(spark, data_dir, "loan_train", "loan_test", "submission_template")
    return (prior_forecast(tables)
            .groupBy("repay_date")
            .agg(F.sum("repay_amt").alias("expected_amt"),
                 F.count_distinct("listing_id").alias("loans")))


def daily_repaid_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual first-instalment inflow per calendar day: amount repaid and loans repaid that day."""
    train = load_tables(spark, data_dir, "loan_train")["loan_train"]
    return (train.where(F.col("repay_date").isNotNull())
            .groupBy("repay_date")
            .agg(F.sum("repay_amt").cast("double").alias("repaid_amt"), F.count(F.lit(1)).alias("loans")))


def forecast_backtest(spark: SparkSession, data_dir: str, eval_months=EVAL_MONTHS) -> DataFrame:
    """Back-test of the daily forecast on held-out loans whose outcome is known.

    Eval-split loans are scored with the train split's class prior and their
    due amounts allocated over every day from audit to due date; the result is
    compared with what was actually repaid on each of those days. One row:
    loan-days, RMSE and mean absolute error per loan-day, and expected and
    actual totals.
    """
    labelled = label_train(load_tables(spark, data_dir, "loan_train")["loan_train"], eval_months)
    train = labelled.where(F.col("set_type") == "train")
    held_out = load_tables(spark, data_dir, "loan_train")["loan_train"].join(
        labelled.where(F.col("set_type") == "eval").select("listing_id"), "listing_id", "left_semi")
    scored = score_with_prior(held_out, train)
    expected = allocate_repayments(loan_days(held_out), scored)
    actual = held_out.where(F.col("repay_date").isNotNull()).select(
        "listing_id", "repay_date", F.col("repay_amt").cast("double").alias("actual_amt"))
    both = expected.join(actual, ["listing_id", "repay_date"], "left").fillna(0.0, ["actual_amt"])
    err = F.col("repay_amt") - F.col("actual_amt")
    return both.agg(
        F.count(F.lit(1)).alias("loan_days"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum("repay_amt").alias("expected_amt"),
        F.sum("actual_amt").alias("actual_amt"))


# DuckDB statement of the class-prior forecast, used by the tests as an independent check.
PRIOR_FORECAST_SQL = """
WITH tr AS (
  SELECT CASE WHEN repay_date IS NULL OR repay_date > due_date THEN 0
              ELSE least(date_diff('day', repay_date, due_date) + 1, 32) END AS label
  FROM loan_train
  WHERE strftime(auditing_date, '%Y-%m') NOT IN ('2018-11', '2018-12')),
p AS (
  SELECT k, (SELECT count(*) FROM tr WHERE label = k)::DOUBLE / (SELECT count(*) FROM tr) AS p
  FROM range(0, 33) r(k)),
f AS (
  SELECT s.listing_id, s.repay_date, coalesce(t.due_amt::DOUBLE * p.p, 0.0) AS repay_amt
  FROM submission_template s
  LEFT JOIN loan_test t ON s.listing_id = t.listing_id
  LEFT JOIN p ON p.k = date_diff('day', s.repay_date, t.due_date) + 1 AND p.k >= 1)
"""

REPAY_FORECAST_FREQUENCY_SQL = PRIOR_FORECAST_SQL + "SELECT listing_id, repay_date, repay_amt FROM f"

DAILY_CASH_INFLOW_FREQUENCY_SQL = PRIOR_FORECAST_SQL + """
SELECT repay_date, sum(repay_amt) AS expected_amt, count(DISTINCT listing_id) AS loans
FROM f GROUP BY repay_date
"""

DAILY_REPAID_AMOUNT_SQL = """
SELECT repay_date, sum(repay_amt)::DOUBLE AS repaid_amt, count(*) AS loans
FROM loan_train WHERE repay_date IS NOT NULL GROUP BY repay_date
"""

FORECAST_BACKTEST_SQL = """
WITH lab AS (
  SELECT *, CASE WHEN repay_date IS NULL OR repay_date > due_date THEN 0
                 ELSE least(date_diff('day', repay_date, due_date) + 1, 32) END AS label,
         strftime(auditing_date, '%Y-%m') IN ('2018-11', '2018-12') AS is_eval
  FROM loan_train),
tr AS (SELECT label FROM lab WHERE NOT is_eval),
p AS (SELECT k, (SELECT count(*) FROM tr WHERE label = k)::DOUBLE / (SELECT count(*) FROM tr) AS p
      FROM range(0, 33) r(k)),
days AS (SELECT listing_id, due_date, due_amt, unnest(generate_series(auditing_date, due_date, INTERVAL 1 DAY))::DATE AS d
         FROM lab WHERE is_eval),
expd AS (SELECT days.listing_id, days.d, coalesce(days.due_amt::DOUBLE * p.p, 0.0) AS e
         FROM days LEFT JOIN p ON p.k = date_diff('day', days.d, days.due_date) + 1 AND p.k >= 1),
act AS (SELECT listing_id, repay_date AS d, repay_amt::DOUBLE AS a FROM lab WHERE is_eval AND repay_date IS NOT NULL),
pairs AS (SELECT expd.e, coalesce(act.a, 0.0) AS a FROM expd LEFT JOIN act USING (listing_id, d))
SELECT count(*) AS loan_days, sqrt(avg((e - a) * (e - a))) AS rmse, avg(abs(e - a)) AS mae,
       sum(e) AS expected_amt, sum(a) AS actual_amt FROM pairs
"""
