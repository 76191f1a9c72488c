"""How the features of later loans differ from those the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators.assemble import CATEGORY_COLUMNS
from repaycast.operators.shift import feature_shifts
from repaycast.plans.boosted import numeric_features
from repaycast.plans.tables import model_table_as_of


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the point-in-time model table: how far eval and test loans lie from train loans, and overdue loans
    from repaid ones.

    A large shift of ``eval`` or ``test`` warns that a feature means something else today; a large one of ``overdue``
    shows that the feature alone tells much about the outcome.
    """
    part, label = F.col("set_type"), F.col("label")
    groups = {"in_train": part == "train", "in_eval": part == "eval", "in_test": part == "test",
              "is_overdue": label == 0, "is_repaid": label > 0}
    comparisons = {"eval": ("in_eval", "in_train"), "test": ("in_test", "in_train"), "overdue": ("is_overdue", "is_repaid")}
    return feature_shifts(model_table_as_of(spark, data_dir), numeric_features() + CATEGORY_COLUMNS, groups, comparisons)
