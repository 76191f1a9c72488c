"""Jobs around the 33-class boosted model: cross-validation, learning curve, scoring, forecast, calibration and importance.

Fitted models are kept by the version of their input and their settings. A job uses the model that fits, and trains one
if there is none, so changed tables always lead to a new model and a restarted job does not train twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators import evaluation as ev
from repaycast.operators.assemble import CATEGORY_COLUMNS, model_columns
from repaycast.operators.boosting import BoostedModel, BoostingSettings, fit_boosted, importance
from repaycast.operators.forecast import allocate_repayments
from repaycast.operators.tree_inputs import store_encoders, tree_inputs
from repaycast.plans.pipeline import MODEL_INPUTS
from repaycast.plans.tables import model_table
from repaycast.schemas import N_CLASSES
from repaycast.sources.store import VersionedTable, run_dir, shared_dir, stored_table
from repaycast.sources.tables import data_version, read_table
from repaycast.sources.text import read_csv, read_json_arrays, write_csv

NON_FEATURES = ["label", "user_id", "listing_id", "tag_list"]
SCORES_SCHEMA = "listing_id BIGINT, probabilities STRING"


def numeric_features() -> list[str]:
    return [c for c in model_columns() if c not in NON_FEATURES + CATEGORY_COLUMNS]


def _encoded(table: DataFrame, path: str) -> DataFrame:
    """The loans of the model table as inputs of the trees, stored."""
    inputs = tree_inputs(table, numeric_features(), CATEGORY_COLUMNS, path)
    return stored_table(inputs.select("listing_id", "set_type", "label", "due_amt", "due_date", "features", "tags"), "tree_inputs")


def _fit(rows: DataFrame, models: int, path: str, settings: BoostingSettings) -> list[BoostedModel]:
    """Fit one model per fold; save them and their losses by round below ``path``."""
    spark = rows.sparkSession
    tags = spark.read.parquet(f"{path}/tags").count()
    fitted, curve = fit_boosted(rows, models, len(numeric_features() + CATEGORY_COLUMNS), tags, N_CLASSES, settings)
    for number, model in enumerate(fitted):
        model.save(spark, f"{path}/models/fold={number}")
    spark.createDataFrame([(r.model, r.round, r.train_log_loss, r.eval_log_loss, r.eval_accuracy) for r in curve],
                          "fold int, round int, train_log_loss double, eval_log_loss double, eval_accuracy double"
                          ).write.parquet(f"{path}/curve")
    return fitted


def saved_results(spark: SparkSession, data_dir: str, job: str, settings, train: Callable[[str], None]) -> str:
    """Folder of the results of ``job`` for these tables and settings; ``train(folder)`` makes them if there are none."""
    version = data_version(spark, data_dir, *MODEL_INPUTS)
    log = VersionedTable(spark, f"{shared_dir(spark)}/repaycast/{job}/{version}")
    done = log.current()
    found = None if done is None else done.where(F.col("settings") == repr(settings)).first()
    if found:
        return found["path"]
    path = run_dir(spark, job)
    train(path)
    entry = spark.createDataFrame([(repr(settings), path)], "settings string, path string")
    log.commit(entry if done is None else done.unionByName(entry))
    return path


# --- five folds -----------------------------------------------------------------------------

def cross_validation(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings(), k: int = 5,
                     seed: int = 2019) -> str:
    """Train a model per stratified fold and store all scores; returns the folder.

    Below it: ``models/fold=…``, ``curve`` (losses by round), ``out_of_fold`` (every labelled loan, scored by the model
    that did not train on it), ``metrics`` of each fold as CSV, and ``test`` (each test loan's mean scores).
    """
    def train(path: str) -> None:
        table = model_table(spark, data_dir)
        store_encoders(table.where("label IS NOT NULL"), CATEGORY_COLUMNS, path)
        loans = _encoded(table, path)
        folded = stored_table(ev.stratified_folds(loans.where("label IS NOT NULL"), k, seed), "folded_loans")
        models = _fit(folded, k, path, settings)
        own = [folded.where(F.col("fold") == f).withColumn("probabilities", m.probabilities("features", "tags"))
               for f, m in enumerate(models)]
        reduce(DataFrame.unionByName, own).drop("features", "tags").write.parquet(f"{path}/out_of_fold")
        scores = spark.read.parquet(f"{path}/out_of_fold")
        write_csv(ev.log_loss(scores, by=["fold"]).join(ev.accuracy(scores, by=["fold"]).drop("rows"), "fold")
                  .join(ev.amount_rmse(scores, by=["fold"]).drop("rows"), "fold"), f"{path}/metrics")
        test = loans.where("set_type = 'test'")
        every = [test.select("listing_id", m.probabilities("features", "tags").alias("probabilities")) for m in models]
        ev.average_fold_scores(reduce(DataFrame.unionByName, every)).write.parquet(f"{path}/test")

    return saved_results(spark, data_dir, f"boosted_folds_{k}_{seed}", settings, train)


def train_boosted_repay_model(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Cross-validated boosted trees; returns each test loan's mean scores, which are also written as CSV."""
    scores = spark.read.parquet(f"{cross_validation(spark, data_dir, settings)}/test")
    path = write_csv(scores, run_dir(spark, "test_scores"))
    return read_json_arrays(read_csv(spark, path, SCORES_SCHEMA), "probabilities")


def out_of_fold_scores(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Every labelled loan scored by the fold model that did not train on it."""
    path = cross_validation(spark, data_dir, settings)
    return spark.read.parquet(f"{path}/out_of_fold").select("listing_id", "fold", "label", "probabilities")


# --- train and eval split -----------------------------------------------------------------------

def saved_model(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> str:
    """Folder of a model trained on the train split, with the eval split to find its best round."""
    def train(path: str) -> None:
        table = model_table(spark, data_dir)
        store_encoders(table.where("set_type = 'train'"), CATEGORY_COLUMNS, path)
        labelled = _encoded(table.where("label IS NOT NULL"), path)
        _fit(labelled.withColumn("fold", F.when(F.col("set_type") == "eval", 0).otherwise(1)), 1, path, settings)

    return saved_results(spark, data_dir, "boosted_model", settings, train)


def score_loans(table: DataFrame, path: str) -> DataFrame:
    """Loans of the model table with the ``probabilities`` of the saved model below ``path``."""
    model = BoostedModel.load(table.sparkSession, f"{path}/models/fold=0")
    return _encoded(table, path).withColumn("probabilities", model.probabilities("features", "tags"))


def boosted_learning_curve(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Losses on the train and eval split after every round, with the round whose model was kept."""
    curve = spark.read.parquet(f"{saved_model(spark, data_dir, settings)}/curve")
    best = curve.agg(F.min(F.struct("eval_log_loss", "round"))["round"]).scalar()
    return curve.select("round", "train_log_loss", "eval_log_loss", "eval_accuracy", (F.col("round") == best).alias("best"))


def score_test_loans(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """33 class probabilities of every test loan from the saved model, written as CSV with arrays as JSON."""
    table = model_table(spark, data_dir).where("set_type = 'test'")
    scores = score_loans(table, saved_model(spark, data_dir, settings)).select("listing_id", "probabilities")
    out = write_csv(scores, run_dir(spark, "test_scores"))
    return read_json_arrays(read_csv(spark, out, SCORES_SCHEMA), "probabilities")


def boosted_model_calibration_report(spark: SparkSession, data_dir: str, bins: int = 10,
                                     settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Reliability of the saved model on the eval split, per class and probability bin.

    Eval loans only decide how many trees are kept and never shape them, so their scores show whether a predicted
    probability of a class matches how often such loans repay on that day.
    """
    table = model_table(spark, data_dir).where("set_type = 'eval'")
    return ev.calibration_table(score_loans(table, saved_model(spark, data_dir, settings)).select("label", "probabilities"), bins)


def daily_repay_forecast(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Each test loan's due amount spread over its days by the saved model; written as CSV and read back."""
    table = model_table(spark, data_dir).where("set_type = 'test'")
    scored = score_loans(table, saved_model(spark, data_dir, settings))
    forecast = allocate_repayments(read_table(spark, data_dir, "submission_template"),
                                   scored.select("listing_id", "due_date", "due_amt", "probabilities"))
    out = write_csv(forecast, run_dir(spark, "daily_repay_forecast"))
    return read_csv(spark, out, "listing_id BIGINT, repay_date DATE, repay_amt DOUBLE")


# --- feature importance --------------------------------------------------------------------------

def feature_importance_report(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings(
        rounds=300, learning_rate=0.1)) -> DataFrame:
    """Loss reduction and number of splits per model-table feature in a shallow 33-class boosted model.

    Features are the 198 model columns other than label, ids and the tag list, categories as ordered codes; the model
    trains on all labelled loans. The table is written as CSV.
    """
    features = numeric_features() + CATEGORY_COLUMNS
    labelled = model_table(spark, data_dir).where("label IS NOT NULL")
    path = run_dir(spark, "importance_encoders")
    store_encoders(labelled, CATEGORY_COLUMNS, path)
    rows = _encoded(labelled, path).withColumns({"fold": F.lit(1), "tags": F.array().cast("array<int>")})
    (model,), _ = fit_boosted(rows, 1, len(features), 0, N_CLASSES, settings)
    report = spark.createDataFrame(importance(model.trees, features),
                                   "feature string, importance_gain double, importance_split bigint")
    out = write_csv(report, run_dir(spark, "feature_importance"))
    return read_csv(spark, out, "feature STRING, importance_gain DOUBLE, importance_split BIGINT")
