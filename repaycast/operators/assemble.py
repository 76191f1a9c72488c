"""The model table: one row per first instalment with every feature family attached.

All five families are keyed by ``user_id`` and each already leaves its final
aggregation hash-partitioned on ``user_id``, so the five left joins share that
partitioning: the loans are shuffled once and no family is shuffled again
(adaptive execution broadcasts any family that turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repaycast.operators.asof import as_of_key, known_by
from repaycast.operators.features import behavior, listing, profile, repay, tags
from repaycast.operators.labels import loan_labels
from repaycast.operators.spread import tasks_for
from repaycast.schemas import EVAL_MONTHS

HEAD_COLUMNS = ["label", "user_id", "listing_id", "due_amt", "due_date_day"]
PROFILE_COLUMNS = ["gender", "age", "cell_province", "id_province", "id_city", "max_interval", "reg_interval",
                   "cell_change"]
TAIL_COLUMNS = ["tag_cnt", "tag_list", "due_date_weekday"]
# Columns kept beside the model columns but never exported or used as features.
SIDE_COLUMNS = ["auditing_date", "due_date", "set_type"]
ID_COLUMNS = ["label", "user_id", "listing_id"]
CATEGORY_COLUMNS = ["gender", "cell_province", "id_province", "id_city", "due_date_day"]
# Day-valued features treated as categories by the models (never log-scaled).
DAY_COLUMNS = ["first_prepay_days_max", "first_prepay_days_min", "first_prepay_days_mode", "prepay_days_max",
               "prepay_days_mode"]
UNKNOWN = "UNK"
# Loan starts whose borrowers' active days one task ranks and sums up.
STARTS_PER_TASK = 10_000


def model_columns() -> list[str]:
    """The model table's columns in file order: label and keys, then each family sorted by name."""
    return (HEAD_COLUMNS
            + sorted(repay.REPAY_COLUMNS)
            + sorted(behavior.activity_columns() + behavior.dawn_columns())
            + list(behavior.GAP_COLS)
            + PROFILE_COLUMNS
            + sorted(listing.listing_feature_columns())
            + TAIL_COLUMNS)


def fill_missing(df: DataFrame, exclude: list[str]) -> DataFrame:
    """Strings become 'UNK', numbers 0 and a missing tag list ['UNK']; ``exclude`` is left alone."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in exclude:
            cols.append(c)
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit(UNKNOWN)).alias(field.name))
        elif isinstance(field.dataType, T.ArrayType):
            cols.append(F.coalesce(c, F.array(F.lit(UNKNOWN))).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


# Date column of each history table that places a row in time.
HISTORY_DATES = {
    "listing_info": "auditing_date",
    "user_repay_logs": "due_date",
    "user_info": "insertdate",
    "user_taglist": "insertdate",
    "user_behavior_logs": "behavior_time",
}


def history_before(tables: dict[str, DataFrame], cutoff) -> dict[str, DataFrame]:
    """The history tables restricted to rows dated before ``cutoff`` (a date), so features built from
    them never see later data. The filter reaches the Parquet scan."""
    out = dict(tables)
    for name, col in HISTORY_DATES.items():
        if name in out:
            out[name] = out[name].where(F.col(col) < F.lit(cutoff))
    return out


def build_model_table(tables: dict[str, DataFrame], eval_months=EVAL_MONTHS, cutoff=None) -> DataFrame:
    """Label the loans and left-join the five feature families on ``user_id``.

    Returns the 202 model columns in file order followed by ``auditing_date``,
    ``due_date`` and ``set_type``. Missing features are filled (strings 'UNK',
    numbers 0); the label of test loans stays null. With ``cutoff``, the
    families only use history dated before it (for honest hold-out evaluation).
    """
    if cutoff is not None:
        tables = history_before(tables, cutoff)
    loans = loan_labels(tables["loan_train"], tables["loan_test"], eval_months)
    families = [
        repay.repay_features(tables["user_repay_logs"]),
        behavior.behavior_features(tables["user_behavior_logs"]),
        profile.profile_features(tables["user_info"]),
        listing.listing_features(tables["listing_info"]),
        tags.tag_features(tables["user_taglist"]),
    ]
    for family in families:
        loans = loans.join(family, "user_id", "left")
    return _finished(loans)


def _finished(joined: DataFrame) -> DataFrame:
    table = joined.select(*model_columns(), *SIDE_COLUMNS)
    return fill_missing(table, exclude=["label"] + SIDE_COLUMNS)


def repay_features_as_of(logs: DataFrame, starts: DataFrame) -> DataFrame:
    """Repayment habits per (borrower, start day) over instalments due before that day."""
    groups = known_by(repay.instalment_groups(logs, by=("due_date",)), starts, "due_date")
    return repay.repay_features_of(groups.groupBy("user_id", "d", "due_amt", "first").agg(F.sum("n").alias("n")))


def behavior_features_as_of(events: DataFrame, starts: DataFrame) -> DataFrame:
    """App behaviour per (borrower, start day) over events before that day."""
    known = known_by(behavior.behavior_day_rollup(events), starts, "day")
    return behavior.behavior_features_of(known.repartition(tasks_for(starts, STARTS_PER_TASK), "user_id"))


def build_model_table_as_of(tables: dict[str, DataFrame], eval_months=EVAL_MONTHS) -> DataFrame:
    """The table of :func:`build_model_table` with every feature computed from what was known when the loan started.

    Instalments and app events count when dated before the start day; profile versions, tag snapshots and loans
    also when dated on it, so a loan belongs to its own history.
    """
    loans = loan_labels(tables["loan_train"], tables["loan_test"], eval_months)
    starts = loans.select("user_id", "auditing_date").distinct()
    profiles = tables["user_info"].distinct()
    families = [
        repay_features_as_of(tables["user_repay_logs"], starts),
        behavior_features_as_of(tables["user_behavior_logs"], starts),
        profile.profile_features(known_by(profiles, starts, "insertdate", same_day=True)),
        listing.listing_features_of(
            known_by(listing.listing_day_rollup(tables["listing_info"]), starts, "auditing_date", same_day=True)),
        tags.tag_features(known_by(tables["user_taglist"], starts, "insertdate", same_day=True)),
    ]
    joined = loans.withColumn("_known", as_of_key("user_id", "auditing_date"))
    for family in families:
        joined = joined.join(family.withColumnRenamed("user_id", "_known"), "_known", "left")
    return _finished(joined)


def model_schema(table: DataFrame, labelled: bool = True):
    """Schema of the exported model file: the model columns in order (without label for test files)."""
    from pyspark.sql import types as T
    fields = []
    for name in model_columns():
        if name == "label" and not labelled:
            continue
        dtype = table.schema[name].dataType
        if isinstance(dtype, T.ArrayType):
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


ROLES = ("all", "used", "unused", "category", "continuous")


def select_features(df: DataFrame, role: str = "all", unused: list[str] | None = None,
                    categories: list[str] | None = None) -> DataFrame:
    """Keep the model columns of one role: all, used (all but ``unused``), unused, category or continuous.

    Names in ``unused`` or ``categories`` that are not model columns are rejected.
    """
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    known = set(model_columns())
    unused = list(unused or [])
    categories = list(categories if categories is not None else CATEGORY_COLUMNS)
    unknown = sorted((set(unused) | set(categories)) - known)
    if unknown:
        raise ValueError(f"not model columns: {unknown}")
    features = [c for c in model_columns() if c not in ID_COLUMNS]
    chosen = {
        "all": features,
        "used": [c for c in features if c not in unused],
        "unused": [c for c in features if c in unused],
        "category": [c for c in features if c in categories],
        "continuous": [c for c in features if c not in categories and c != "tag_list"],
    }[role]
    return df.select(*[c for c in ID_COLUMNS if c in df.columns], *chosen)
