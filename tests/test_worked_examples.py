"""Small hand-built borrowers whose features are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repaycast.operators.features import behavior, listing, profile, repay, tags
from repaycast.operators.labels import loan_labels
from repaycast.schemas import OVERDUE_DATE, RAW_SCHEMAS

D = dt.date
T = dt.datetime


def _logs(spark, rows):
    due = D(2018, 6, 30)
    data = []
    for order_id, early, amt in rows:
        repaid = OVERDUE_DATE if early is None else due - dt.timedelta(days=early)
        data.append((1, 10, order_id, due, amt, repaid, amt))
    df = spark.createDataFrame(data, "user_id long, listing_id long, order_id int, due_date date, due_amt int, "
                                     "repay_date date, repay_amt int")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["user_repay_logs"].fields])


def test_repayment_habits(spark):
    logs = _logs(spark, [(1, 0, 100), (2, 0, 200), (3, 45, 300), (4, 75, 400), (1, None, 500)])
    r = repay.repay_features(logs).first().asDict()
    assert (r["prepay_time"], r["normal_times"], r["default_times"]) == (2, 2, 1)
    assert (r["prepay_time_pct"], r["normal_times_pct"], r["default_times_pct"]) == pytest.approx((0.4, 0.4, 0.2))
    assert (r["max_continue_repay_times_once"], r["mean_continue_repay_times_once"]) == (2, 2.0)
    assert (r["prepay_days_max"], r["prepay_days_mode"]) == (31, 0)
    assert r["prepay_days_mean"] == pytest.approx(12.2)
    assert (r["weighted_amt_max"], r["weighted_amt_mean"], r["weighted_amt_min"]) == pytest.approx((160, 100, 40))
    assert (r["normal_amt_max"], r["normal_amt_mean"], r["normal_amt_min"]) == pytest.approx((200, 150, 100))
    assert (r["default_amt_max"], r["default_amt_mean"], r["default_amt_min"]) == pytest.approx((500, 500, 500))
    assert (r["first_prepay_days_max"], r["first_prepay_days_min"], r["first_prepay_days_mode"]) == (0, -1, -1)
    assert r["first_prepay_days_mean"] == pytest.approx(-0.5)
    assert (r["first_prepay_due_amt_max"], r["first_prepay_due_amt_mean"], r["first_prepay_due_amt_min"]) == \
        pytest.approx((500, 300, 100))


def test_repayment_without_first_instalment_is_zero(spark):
    r = repay.repay_features(_logs(spark, [(2, 3, 100)])).first()
    assert (r.first_prepay_days_max, r.first_prepay_days_mean, r.first_prepay_due_amt_min) == (0, 0.0, 0.0)
    assert r.mean_continue_repay_times_once is None


def test_loan_history(spark):
    rows = [(1, 1, D(2018, 12, 31), 6, 8.0, 3000), (1, 2, D(2018, 12, 31), 12, 7.0, 1200),
            (1, 3, D(2018, 7, 4), 3, 9.0, 1000), (1, 4, D(2018, 7, 3), 9, 6.0, 900)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["listing_info"])
    r = listing.listing_features(df).first().asDict()
    assert (r["listing_num_6m"], r["sum_principal_6m"], r["sum_interest_per_6m"]) == (3, 5200.0, 77.0)
    assert (r["listing_num_12m"], r["sum_principal_12m"], r["sum_interest_per_12m"]) == (4, 6100.0, 83.0)
    assert (r["max_listing_per_day_6m"], r["max_listing_per_month_6m"]) == (2, 2)
    assert (r["max_listing_per_day_12m"], r["max_listing_per_month_12m"]) == (2, 2)
    assert all(r[c] is None for c in r if c.endswith("_24m"))
    every = listing.listing_features(df, all_horizons=True).first()
    assert every.listing_num_24m == 4


def test_behaviour(spark):
    times = [T(2017, 11, 5, 10), T(2018, 2, 1, 1), T(2018, 2, 1, 1), T(2018, 2, 1, 7, 59, 59), T(2018, 6, 10, 8)]
    ev = spark.createDataFrame([(1, t, 1) for t in times], "user_id long, behavior_time timestamp_ntz, behavior_type int")
    r = behavior.behavior_features(ev).first().asDict()
    assert (r["max_month_diff"], r["min_month_diff"], r["mean_month_diff"], r["sum_month_diff"]) == (4, 3, 3.5, 7)
    p = "last_1_bhmonth_type1"
    assert (r[f"{p}_cnt"], r[f"{p}_max_click_cnt_day"], r[f"{p}_dawn_click_pct"]) == (4, 2, 0.75)
    assert (r[f"{p}_max_cnt_day"], r[f"{p}_mean_cnt_day"], r[f"{p}_min_cnt_day"], r[f"{p}_std_cnt_day"]) == (3, 2, 1, 1)
    assert (r[f"{p}_max_cnt_day_dawn"], r[f"{p}_mean_cnt_day_dawn"], r[f"{p}_std_cnt_day_dawn"]) == (3, 3, 0)
    assert (r[f"{p}_max_cnt_hour"], r[f"{p}_mean_cnt_hour"], r[f"{p}_std_cnt_hour"]) == (2, 1.5, 0.5)
    assert r["last_3_bhmonth_type1_cnt"] == 5
    q = "last_1_bhmonth_type23"
    assert (r[f"{q}_cnt"], r[f"{q}_max_click_cnt_day"]) == (0, 0)
    assert all(r[f"{q}_{s}"] is None for s in ("max_cnt_day", "mean_cnt_day", "dawn_click_pct", "max_cnt_hour"))
    assert len(r) == 1 + 108


def test_month_gap_across_year_ends(spark):
    ev = spark.createDataFrame([(1, T(2017, 12, 3), 1), (1, T(2019, 1, 9), 2)],
                               "user_id long, behavior_time timestamp_ntz, behavior_type int")
    assert behavior.month_gap_stats(ev).first().max_month_diff == 13


def test_profile(spark):
    rows = [(1, "2017-03", "M", 30, "c1", "p1", "x", D(2017, 2, 20)), (1, "2017-03", "M", 31, "c2", "p1", "x", D(2018, 1, 1))]
    r = profile.profile_features(spark.createDataFrame(rows, RAW_SCHEMAS["user_info"])).first()
    assert (r.max_interval, r.reg_interval, r.cell_change, r.cell_province) == (10, -1, 1, "c2")


def test_latest_profile_tie_is_order_free(spark):
    rows = [(1, "2017-03", "M", 30, "c1", "p1", "x", D(2018, 1, 1)), (1, "2017-03", "F", 31, "c2", "p1", "x", D(2018, 1, 1))]
    a = profile.latest_profile_rows(spark.createDataFrame(rows, RAW_SCHEMAS["user_info"])).collect()
    b = profile.latest_profile_rows(spark.createDataFrame(rows[::-1], RAW_SCHEMAS["user_info"]).repartition(2)).collect()
    assert len(a) == 1 and a == b and a[0].gender == "F"


def test_tags(spark):
    rows = [(1, "7|12", D(2018, 1, 1)), (1, "12|30||", D(2018, 2, 1)), (2, None, D(2018, 3, 1))]
    got = {r.user_id: r for r in tags.tag_features(spark.createDataFrame(rows, RAW_SCHEMAS["user_taglist"])).collect()}
    assert (got[1].tag_cnt, got[1].tag_list) == (2, ["12", "30", "7"])
    assert (got[2].tag_cnt, got[2].tag_list) == (1, [])


def test_labels(spark):
    due = D(2018, 2, 1)
    train = spark.createDataFrame(
        [(1, 1, D(2018, 1, 1), due, 10, None, None), (1, 2, D(2018, 1, 1), due, 10, due, 10),
         (1, 3, D(2018, 1, 1), due, 10, D(2018, 1, 1), 10)],
        "user_id long, listing_id long, auditing_date date, due_date date, due_amt int, repay_date date, repay_amt int")
    train = train.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["loan_train"].fields])
    test = spark.createDataFrame([], RAW_SCHEMAS["loan_test"])
    got = {r.listing_id: r for r in loan_labels(train, test).collect()}
    assert [got[i].label for i in (1, 2, 3)] == [0, 1, 32]
    assert got[1].due_date_day == "01" and got[1].due_date_weekday == 1
