"""Evaluation jobs: hold-out metrics of the class-prior baseline, fold assignment and score layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.functions.repay import repay_label
from repaycast.operators import evaluation as ev
from repaycast.operators.labels import label_train
from repaycast.operators.scoring import score_with_prior
from repaycast.schemas import EVAL_MONTHS
from repaycast.sources.tables import load_tables, read_table


def _holdout(spark, data_dir, eval_months=EVAL_MONTHS) -> DataFrame:
    """Eval-split loans scored with the class prior of the train split."""
    labelled = label_train(read_table(spark, data_dir, "loan_train"), eval_months)
    train = labelled.where(F.col("set_type") == "train")
    return score_with_prior(labelled.where(F.col("set_type") == "eval"), train)


def log_loss_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the true class over eval-split loans."""
    return ev.log_loss(_holdout(spark, data_dir))


def accuracy_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eval-split loans whose most probable class is the label."""
    return ev.accuracy(_holdout(spark, data_dir))


def amount_rmse_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the expected first-instalment amount against the due amount over eval-split loans."""
    return ev.amount_rmse(_holdout(spark, data_dir))


def class_probabilities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test loan's class-prior score vector as one row per class."""
    t = load_tables(spark, data_dir, "loan_train", "loan_test")
    train = label_train(t["loan_train"]).where(F.col("set_type") == "train")
    return ev.probabilities_long(score_with_prior(t["loan_test"].select("listing_id"), train))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2019) -> DataFrame:
    """Every labelled loan with its label and a fold balanced within each label."""
    train = read_table(spark, data_dir, "loan_train")
    labelled = train.select("listing_id", repay_label("due_date", "repay_date").alias("label"))
    return ev.stratified_folds(labelled, k, seed).select("listing_id", "label", "fold")


_HOLDOUT_SQL = """
WITH lab AS (
  SELECT listing_id, due_amt,
    CASE WHEN repay_date IS NULL OR repay_date > due_date THEN 0
         ELSE least(date_diff('day', repay_date, due_date) + 1, 32) END AS label,
    strftime(auditing_date, '%Y-%m') IN ('2018-11', '2018-12') AS is_eval
  FROM loan_train),
tr AS (SELECT label FROM lab WHERE NOT is_eval),
p AS (SELECT k, (SELECT count(*) FROM tr WHERE label = k)::DOUBLE / (SELECT count(*) FROM tr) AS p
      FROM range(0, 33) r(k)),
hold AS (SELECT lab.*, p.p FROM lab JOIN p ON p.k = lab.label WHERE is_eval)
"""

LOG_LOSS_EVAL_SQL = _HOLDOUT_SQL + "SELECT count(*) AS rows, avg(-ln(greatest(p, 1e-15))) AS log_loss FROM hold"

ACCURACY_EVAL_SQL = _HOLDOUT_SQL + """
SELECT count(*) AS rows,
  avg(CASE WHEN label = (SELECT k FROM p ORDER BY p DESC, k LIMIT 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM hold
"""

AMOUNT_RMSE_EVAL_SQL = _HOLDOUT_SQL + """
SELECT count(*) AS rows, sqrt(avg(power(due_amt::DOUBLE - due_amt::DOUBLE * p, 2))) AS amount_rmse FROM hold
"""

CLASS_PROBABILITIES_LONG_SQL = _HOLDOUT_SQL + """
SELECT t.listing_id, p.k::INT AS class_id, p.p AS probability FROM loan_test t, p
"""
