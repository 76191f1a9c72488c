"""Exported model files read back exactly, and feature selection by role."""

import glob

import pytest
from pyspark.sql import functions as F

from repaycast.operators.assemble import build_model_table, select_features
from repaycast.plans.pipeline import MODEL_INPUTS, export_splits
from repaycast.sources.store import run_dir
from repaycast.sources.tables import load_tables


@pytest.fixture(scope="module")
def table(spark, sf0001):
    return build_model_table(load_tables(spark, sf0001, *MODEL_INPUTS)).cache()


def test_export_lines_sorted_by_user(spark, table):
    path = run_dir(spark, "export_order_test")
    export_splits(table, path)
    folder = path.removeprefix("file:") + "/set_type=train"
    users = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            users += [int(line.split("\t")[1]) for line in fh]
    assert users and users == sorted(users)


def test_select_features_roles(table):
    assert len(select_features(table, "all").columns) == 202
    assert select_features(table, "category").columns[3:] == ["due_date_day", "gender", "cell_province",
                                                               "id_province", "id_city"]
    assert "age" in select_features(table, "used", unused=["tag_cnt"]).columns
    assert "tag_cnt" not in select_features(table, "used", unused=["tag_cnt"]).columns
    with pytest.raises(ValueError):
        select_features(table, "used", unused=["no_such_column"])


def test_cutoff_hides_later_history(spark, sf0001):
    import datetime as dt
    tables = load_tables(spark, sf0001, *MODEL_INPUTS)
    cut = dt.date(2018, 1, 1)
    full = build_model_table(tables)
    early = build_model_table(tables, cutoff=cut)
    assert early.count() == full.count()
    logs = tables["user_repay_logs"].where(F.col("due_date") < cut).groupBy("user_id").count()
    joined = early.select("user_id", (F.col("prepay_time") + F.col("normal_times") + F.col("default_times")).alias("n"))
    check = joined.distinct().join(logs, "user_id", "left").where(F.col("n") != F.coalesce(F.col("count"), F.lit(0)))
    assert check.count() == 0
