"""Declared schemas of the raw loan tables and shared constants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Number of repayment-day classes: 0 = overdue, k = repaid k - 1 days before the due date.
N_CLASSES = 33
# Largest label: repaid 31 or more days early.
MAX_LABEL = N_CLASSES - 1
# Cap on days repaid early in the repayment-habit features.
PREPAY_CAP = 31
# Audit months held out as the evaluation split.
EVAL_MONTHS = ("2018-11", "2018-12")
# Repayment-log marker for an instalment that was never repaid.
OVERDUE_DATE = _dt.date(2200, 1, 1)

MONEY = T.DecimalType(18, 4)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "listing_info": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("auditing_date", T.DateType()),
        T.StructField("term", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("principal", T.LongType()),
    ]),
    "loan_train": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("auditing_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("due_amt", MONEY),
        T.StructField("repay_date", T.DateType()),
        T.StructField("repay_amt", MONEY),
    ]),
    "loan_test": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("auditing_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("due_amt", MONEY),
    ]),
    "submission_template": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("repay_date", T.DateType()),
    ]),
    "user_repay_logs": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("order_id", T.IntegerType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("due_amt", MONEY),
        T.StructField("repay_date", T.DateType()),
        T.StructField("repay_amt", MONEY),
    ]),
    "user_info": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("reg_mon", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("cell_province", T.StringType()),
        T.StructField("id_province", T.StringType()),
        T.StructField("id_city", T.StringType()),
        T.StructField("insertdate", T.DateType()),
    ]),
    "user_taglist": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("taglist", T.StringType()),
        T.StructField("insertdate", T.DateType()),
    ]),
    "user_behavior_logs": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior_time", T.TimestampNTZType()),
        T.StructField("behavior_type", T.IntegerType()),
    ]),
}

# Tables that carry a borrower key, in the order reports list them.
USER_TABLES = (
    "listing_info", "loan_train", "loan_test", "user_repay_logs",
    "user_info", "user_taglist", "user_behavior_logs",
)
