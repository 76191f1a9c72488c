"""Labelling and splitting of first instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repaycast.functions.dates import day_of_month_text, is_weekday, month_text
from repaycast.functions.repay import repay_label
from repaycast.schemas import EVAL_MONTHS

LOAN_KEYS = ["user_id", "listing_id", "auditing_date", "due_date", "due_amt"]


def split_by_month(auditing_date, eval_months=EVAL_MONTHS):
    """'eval' for loans audited in one of ``eval_months`` (``yyyy-MM``), else 'train'."""
    return F.when(month_text(auditing_date).isin(list(eval_months)), "eval").otherwise("train")


def label_train(train: DataFrame, eval_months=EVAL_MONTHS) -> DataFrame:
    """Labelled loans with their class and split (train or eval)."""
    return train.select(
        *LOAN_KEYS,
        repay_label("due_date", "repay_date").alias("label"),
        split_by_month(F.col("auditing_date"), eval_months).alias("set_type"),
    )


def loan_labels(train: DataFrame, test: DataFrame, eval_months=EVAL_MONTHS) -> DataFrame:
    """Stack labelled and unlabelled first instalments with label, split and due-date fields.

    Test rows have a null label; their split is 'test'.
    """
    unlabelled = test.select(*LOAN_KEYS, F.lit(None).cast("int").alias("label"), F.lit("test").alias("set_type"))
    stacked = label_train(train, eval_months).unionByName(unlabelled)
    return stacked.withColumns({
        "due_date_day": day_of_month_text("due_date"),
        "due_date_weekday": is_weekday("due_date"),
    })


def tag_source(train: DataFrame, test: DataFrame, *cols: str) -> DataFrame:
    """Union of the two loan sets with a ``source`` column ('train' or 'test')."""
    return (train.select(*cols, F.lit("train").alias("source"))
            .unionByName(test.select(*cols, F.lit("test").alias("source"))))
