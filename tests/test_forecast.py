import datetime as dt

import pytest

from pyspark.sql import functions as F
from repaycast.plans.forecast import (
    DAILY_CASH_INFLOW_FREQUENCY_SQL,
    DAILY_REPAID_AMOUNT_SQL,
    FORECAST_BACKTEST_SQL,
    REPAY_FORECAST_FREQUENCY_SQL,
    daily_cash_inflow_frequency,
    daily_repaid_amount,
    forecast_backtest,
    repay_forecast_frequency,
)
from tests.compare import assert_same


def test_forecast_matches_sql(spark, sf001):
    assert_same(repay_forecast_frequency(spark, sf001), REPAY_FORECAST_FREQUENCY_SQL, sf001)


def test_daily_inflow_matches_sql(spark, sf001):
    assert_same(daily_cash_inflow_frequency(spark, sf001), DAILY_CASH_INFLOW_FREQUENCY_SQL, sf001)


def test_forecast_never_exceeds_due(spark, sf001):
    out = repay_forecast_frequency(spark, sf001)
    test = spark.read.parquet(f"{sf001}/loan_test.parquet")
    per_loan = out.groupBy("listing_id").agg(F.sum("repay_amt").alias("s")).join(test, "listing_id")
    assert per_loan.where(F.col("s") > F.col("due_amt").cast("double") + 1e-9).count() == 0
    assert out.where(F.col("repay_amt") < 0).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_and_actuals_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(daily_repaid_amount(spark, data_dir), DAILY_REPAID_AMOUNT_SQL, data_dir)
    assert_same(forecast_backtest(spark, data_dir), FORECAST_BACKTEST_SQL, data_dir, rel=1e-7)
