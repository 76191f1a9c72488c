"""Model-table jobs: the table all models train on, its point-in-time variant, and inputs derived from it.

Every job stores its table with one named column per feature. The returned rows pack the long feature families
into arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators import encoding as enc
from repaycast.operators.asof import as_of_key
from repaycast.operators.assemble import (
    PROFILE_COLUMNS,
    behavior_features_as_of,
    build_model_table,
    build_model_table_as_of,
    repay_features_as_of,
)
from repaycast.operators.features import behavior, listing, repay
from repaycast.operators.labels import tag_source
from repaycast.plans.encoding import AGE_BOUNDARIES, REG_INTERVAL_BOUNDARIES
from repaycast.plans.pipeline import MODEL_INPUTS
from repaycast.sources.store import stored_table
from repaycast.sources.tables import load_tables

#: Feature families that the returned rows hold as arrays, in the column order of each family.
PACKED = {
    "repay_habit": list(repay.REPAY_COLUMNS),
    "behavior_activity": behavior.activity_columns(),
    "behavior_dawn": behavior.dawn_columns(),
    "listing_history": listing.listing_feature_columns(),
}


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, stored in the shared folder with one named column per feature."""
    return stored_table(build_model_table(load_tables(spark, data_dir, *MODEL_INPUTS)), "model_table")


def model_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-in-time model table, stored like :func:`model_table`."""
    return stored_table(build_model_table_as_of(load_tables(spark, data_dir, *MODEL_INPUTS)), "model_table_as_of")


def _numbers(columns: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def packed(table: DataFrame) -> DataFrame:
    """The model table with its four long feature families as arrays."""
    return table.select(
        "label", "user_id", "listing_id", "due_amt", "due_date_day", *behavior.GAP_COLS, *PROFILE_COLUMNS,
        "tag_cnt", "tag_list", "due_date_weekday", "auditing_date", "due_date", "set_type",
        *[_numbers(columns).alias(name) for name, columns in PACKED.items()])


def packed_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train and test loan with its borrower's features."""
    return packed(model_table(spark, data_dir))


def packed_model_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train and test loan with its borrower's features as known when the loan started."""
    return packed(model_table_as_of(spark, data_dir))


# --- point-in-time families -----------------------------------------------------------

def _loan_starts(tables: dict[str, DataFrame]) -> DataFrame:
    loans = tag_source(tables["loan_train"], tables["loan_test"], "listing_id", "user_id", "auditing_date")
    return loans.withColumn("_known", as_of_key("user_id", "auditing_date"))


def repay_habit_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the 27 repayment-habit features over instalments due before the loan started.

    A loan without such instalments has counts of 0 and null elsewhere.
    """
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "user_repay_logs")
    loans = _loan_starts(t)
    features = repay_features_as_of(t["user_repay_logs"], loans).withColumnRenamed("user_id", "_known")
    counts = ("prepay_time", "normal_times", "default_times")
    columns = [F.coalesce(c, F.lit(0).cast("long")).alias(c) if c in counts else F.col(c) for c in repay.REPAY_COLUMNS]
    return stored_table(loans.join(features, "_known", "left").select("listing_id", "source", *columns),
                        "features/repay_habit_as_of")


def loan_behavior_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the 108 app-behaviour features over events before the loan started, one array per slice.

    A slice without events has 0 events, a burst of 0 and null elsewhere; so has every slice of a loan without events.
    """
    t = load_tables(spark, data_dir, "loan_train", "loan_test", "user_behavior_logs")
    loans = _loan_starts(t)
    features = behavior_features_as_of(t["user_behavior_logs"], loans).withColumnRenamed("user_id", "_known")
    zero_if_none = {c for c in features.columns if c in behavior.GAP_COLS or c.endswith(("_cnt", "_max_click_cnt_day"))}
    named = loans.join(features, "_known", "left").select("listing_id", "source", *[
        F.coalesce(F.col(c), F.lit(0).cast(features.schema[c].dataType)).alias(c) if c in zero_if_none else F.col(c)
        for c in features.columns if c != "_known"])
    table = stored_table(named, "features/behavior_as_of")
    stats = behavior.ACTIVITY_STATS + behavior.DAWN_STATS
    return table.select("listing_id", "source", *behavior.GAP_COLS, *[
        _numbers([f"{prefix}_{s}" for s in stats]).alias(prefix) for _, _, prefix in behavior.slice_prefixes()])


# --- inputs of the boosted model --------------------------------------------------------

#: Loan-level columns on a logarithmic scale; the four location and gender columns become codes.
LOGGED = ("due_amt", "mean_month_diff", "min_month_diff", "sum_month_diff")
CODED = ("gender", "cell_province", "id_province", "id_city")
#: Dawn shares that are on a logarithmic scale although shares usually are not.
LOGGED_SHARES = ("last_1_bhmonth_type23_dawn_click_pct", "last_3_bhmonth_type23_dawn_click_pct")


def is_logged(column: str) -> bool:
    """Whether the boosted model sees ln(1 + x) of a feature. Features in which -1 means overdue keep their values."""
    if column in PACKED["repay_habit"]:
        return column == "prepay_time" or column.endswith("_continue_repay_times_once") or column.startswith(
            ("normal_amt_", "weighted_amt_", "first_prepay_due_amt_"))
    if column in PACKED["listing_history"]:
        return "_term_" not in column and "_rate_" not in column
    if column in PACKED["behavior_dawn"]:
        return not column.endswith("_dawn_click_pct") or column in LOGGED_SHARES
    return column in PACKED["behavior_activity"] or column in LOGGED


def boosted_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-number table of the boosted model: counts and amounts as logarithms, categories as ordered codes."""
    table = model_table(spark, data_dir)
    families = [c for columns in PACKED.values() for c in columns]
    name = lambda c: f"log_{c}" if is_logged(c) else c
    value = lambda c: (enc.log1p(c) if is_logged(c) else F.col(c)).alias(name(c))
    coded = enc.ordinal_encode(table, list(CODED))
    loan_columns = ["due_amt", "due_date_day", *behavior.GAP_COLS, *PROFILE_COLUMNS, "tag_cnt", "due_date_weekday"]
    single = {c: F.col(f"{c}_code").alias(c) for c in CODED}
    single["due_date_day"] = F.col("due_date_day").cast("int").alias("due_date_day")
    stored = stored_table(coded.select("listing_id", "set_type", "label", *[single.get(c, value(c)) for c in loan_columns],
                                       *[value(c) for c in families]), "boosted_model_inputs")
    return stored.select("listing_id", "set_type", "label", *[name(c) for c in loan_columns], *[
        _numbers([name(c) for c in columns]).alias(family) for family, columns in PACKED.items()])


# --- feature crosses -----------------------------------------------------------------------

#: Crossed columns of the wide and deep model by number of hash buckets.
CROSSES = {
    2000: ["due_date_day&cell_province", "due_date_day&id_province", "min_rate_6m&min_rate_12m&min_rate_24m",
           "max_rate_6m&max_rate_12m&max_rate_24m"],
    6000: ["id_city&age"],
    600: ["cell_province&age", "id_province&age"],
    250: ["max_interval&reg_interval"],
    200: ["max_continue_repay_times_once&first_prepay_days_mode", "max_continue_repay_times_once&prepay_days_mode"],
    150: ["tag_cnt&max_interval", "min_term_6m&min_term_12m&min_term_24m"],
    80: ["tag_cnt&reg_interval"],
    66: ["due_date_weekday&first_prepay_days_max", "due_date_weekday&first_prepay_days_mode",
         "due_date_weekday&prepay_days_mode", "due_date_weekday&prepay_days_max"],
    50: ["age&gender", "max_term_6m&max_term_12m"],
    40: ["cell_change&age"],
}
#: Numbers that are put into buckets before they are crossed.
CROSS_BOUNDARIES = {
    "age": AGE_BOUNDARIES,
    "reg_interval": REG_INTERVAL_BOUNDARIES,
    "max_continue_repay_times_once": [0, 2, 4, 6, 8, 10, 12],
}


def cross_buckets() -> dict[str, tuple[Column, int]]:
    """Hash bucket and number of buckets of each of the 20 crosses, by the names of the crossed columns."""
    part = lambda c: enc.bucketize(c, CROSS_BOUNDARIES[c]) if c in CROSS_BOUNDARIES else F.col(c)
    return {cross: (enc.cross([part(c) for c in cross.split("&")], size), size)
            for size, crosses in CROSSES.items() for cross in crosses}


def loan_feature_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash buckets of the 20 feature crosses, one row per loan and cross."""
    table = build_model_table(load_tables(spark, data_dir, *MODEL_INPUTS))
    buckets = [F.struct(F.lit(cross).alias("cross"), bucket.alias("bucket")) for cross, (bucket, _) in cross_buckets().items()]
    return table.select("listing_id", "set_type", F.inline(F.array(*buckets)))
