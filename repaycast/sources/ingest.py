"""Typed ingestion of the raw loan tables with validation and a quarantine.

Each table is read with its declared schema, every row is checked against the
table's rules, rejected rows go to a quarantine table with their reason, and
kept rows are normalised (overdue and unknown markers become null) and stored
as typed tables. Outputs are versioned tables: a rerun after a stop commits
new versions that replace the visible output without duplicating it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repaycast.schemas import OVERDUE_DATE, RAW_SCHEMAS
from repaycast.sources.store import VersionedTable, stored_table

# Dates (and times) each table always fills.
REQUIRED_DATES = {
    "listing_info": ["auditing_date"],
    "loan_train": ["auditing_date", "due_date"],
    "loan_test": ["auditing_date", "due_date"],
    "submission_template": ["repay_date"],
    "user_repay_logs": ["due_date", "repay_date"],
    "user_info": ["insertdate"],
    "user_taglist": ["insertdate"],
    "user_behavior_logs": ["behavior_time"],
}


def rules(name: str) -> list[tuple[str, F.Column]]:
    """(reason, rejected-when) pairs for a table, checked in order on the raw values."""
    key = "listing_id" if name == "submission_template" else "user_id"
    out = [("missing_key", F.col(key).isNull())]
    missing = [F.col(c).isNull() for c in REQUIRED_DATES.get(name, [])]
    if missing:
        out.append(("missing_date", reduce(lambda a, b: a | b, missing)))
    cols = RAW_SCHEMAS[name].fieldNames()
    if "behavior_type" in cols:
        out.append(("bad_behavior_type", ~F.coalesce(F.col("behavior_type").isin(1, 2, 3), F.lit(False))))
    if "order_id" in cols:
        out.append(("bad_order_id", F.coalesce(F.col("order_id") < 1, F.lit(False))))
    if "term" in cols:
        out.append(("bad_term", F.coalesce(F.col("term") < 1, F.lit(False))))
    for amount in ("due_amt", "principal"):
        if amount in cols:
            out.append(("negative_amount", F.coalesce(F.col(amount) < 0, F.lit(False))))
    if name == "loan_train":
        out.append(("repaid_before_start", F.coalesce(F.col("repay_date") < F.col("auditing_date"), F.lit(False))))
    return out


def with_reject_reason(df: DataFrame, name: str) -> DataFrame:
    """Add ``reason``: the first rule the row breaks, or null when it is kept."""
    reason = None
    for label, bad in rules(name):
        reason = F.when(bad, F.lit(label)) if reason is None else reason.when(bad, F.lit(label))
    return df.withColumn("reason", reason)


def _clean_text(c: F.Column) -> F.Column:
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed == F.lit("\\N"), F.lit(None).cast("string")).otherwise(trimmed)


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Overdue marker 2200-01-01 becomes null in the repayment log; in profiles the text \\N becomes
    null and strings lose surrounding white space."""
    if name == "user_repay_logs":
        return df.withColumn("repay_date", F.when(F.col("repay_date") != F.lit(OVERDUE_DATE), F.col("repay_date")))
    if name == "user_info":
        return df.select(*[
            _clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields])
    return df


def ingest_tables(tables: dict[str, DataFrame], out_root: str, malformed: DataFrame | None = None) -> DataFrame:
    """Validate, quarantine and store several tables; returns one count row per table.

    Each kept table is committed as a new version of ``<out_root>/tables/<name>``;
    the rejected rows of all tables (table name, reason and the row as JSON)
    form one new version of ``<out_root>/quarantine``, together with the
    ``malformed`` records found before. Counts are read back from the committed
    output.
    """
    spark = next(iter(tables.values())).sparkSession
    rejected_parts = [] if malformed is None else [malformed]
    summaries = []
    for name, df in tables.items():
        checked = with_reject_reason(df, name)
        kept = normalise(checked.where(F.col("reason").isNull()).drop("reason"), name)
        kept_path = VersionedTable(spark, f"{out_root}/tables/{name}").commit(kept, tag=name)
        rejected_parts.append(checked.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record")))
        summaries.append(spark.read.parquet(kept_path).agg(
            F.lit(name).alias("table_name"), F.lit(df.count()).cast("long").alias("rows_read"),
            F.count(F.lit(1)).alias("rows_kept")))
    quarantine_path = VersionedTable(spark, f"{out_root}/quarantine").commit(
        reduce(DataFrame.unionByName, rejected_parts), tag="quarantine")
    rejected = spark.read.parquet(quarantine_path).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected"))
    counts = reduce(DataFrame.unionByName, summaries)
    return counts.join(rejected, "table_name", "left").select(
        "table_name", "rows_read", "rows_kept", F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"))


def parse_exports(spark: SparkSession, folder: str, names: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse comma-separated exports ``<folder>/<name>.csv`` once; returns typed tables and malformed records.

    Files have a header with the declared columns. ``\\N`` is null; quoted values may hold commas, line breaks and
    doubled quotes. A record with too few or too many fields, or with a value that its column's type cannot hold, is
    malformed: it is returned with its whole text and leaves the records around it untouched.
    """
    tables, malformed = {}, []
    for name in names:
        schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField("_malformed", T.StringType())])
        parsed = stored_table(
            spark.read.schema(schema).csv(f"{folder.rstrip('/')}/{name}.csv", header=True, enforceSchema=False, multiLine=True, recursiveFileLookup=True,
                                          escape='"', nullValue="\\N", columnNameOfCorruptRecord="_malformed"), "parsed_exports")
        tables[name] = parsed.where("_malformed IS NULL").drop("_malformed")
        malformed.append(parsed.where("_malformed IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.lit("malformed").alias("reason"), F.col("_malformed").alias("record")))
    return tables, reduce(DataFrame.unionByName, malformed)


def ingest_exports(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Ingest all raw tables from text exports as :func:`ingest_tables` does; returns one count row per table.

    ``rows_read`` counts all records, ``rows_malformed`` those that could not be parsed, ``rows_invalid`` those that broke
    a rule, and ``rows_kept`` the rest.
    """
    tables, malformed = parse_exports(spark, folder, list(RAW_SCHEMAS))
    counts = ingest_tables(tables, out_root, malformed)
    broken = malformed.groupBy("table_name").agg(F.count("*").alias("_broken"))
    rows_malformed = F.coalesce("_broken", F.lit(0)).cast("long")
    return counts.join(broken, "table_name", "left").select(
        "table_name", (F.col("rows_read") + rows_malformed).alias("rows_read"), rows_malformed.alias("rows_malformed"),
        (F.col("rows_rejected") - rows_malformed).alias("rows_invalid"), "rows_kept")
