"""Pipeline jobs: ingestion, the current-profile table, streaming event counts, model-file export
and per-borrower custom functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repaycast.operators.assemble import build_model_table, model_columns
from repaycast.operators.entity import ACTIVITY_STREAKS_SCHEMA, activity_streaks, apply_per_entity
from repaycast.schemas import RAW_SCHEMAS
from repaycast.sources.ingest import ingest_tables
from repaycast.sources.store import cut_lineage, run_dir, shared_dir
from repaycast.sources.tables import data_version, load_tables, read_table, table_path
from repaycast.streaming.behavior_counts import run_daily_counts
from repaycast.streaming.profile_merge import merge_in_batches

MODEL_INPUTS = ("listing_info", "loan_train", "loan_test", "user_repay_logs", "user_info", "user_taglist",
                "user_behavior_logs")


def dataset_slug(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _home(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{shared_dir(spark)}/repaycast/{job}/{dataset_slug(data_dir)}"


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the eight raw tables; one count row per table.

    Kept rows become typed tables, rejected rows go to a quarantine with their
    reason, and markers for overdue and unknown values become null.
    """
    tables = load_tables(spark, data_dir, *RAW_SCHEMAS)
    return ingest_tables(tables, _home(spark, "ingest", data_dir))


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-profile table, built by merging profile versions year by year.

    A stopped run is continued; once the profiles have changed, the table is built afresh.
    """
    versions = read_table(spark, data_dir, "user_info")
    home = _home(spark, "latest_profile", data_dir)
    return merge_in_batches(spark, versions, f"{home}/{data_version(spark, data_dir, 'user_info')}")


def behavior_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event counts per borrower and type, maintained by a restartable streaming job."""
    home = _home(spark, "behavior_daily_counts_by_month", data_dir)
    return run_daily_counts(spark, table_path(data_dir, "user_behavior_logs"), RAW_SCHEMAS["user_behavior_logs"],
                            f"{home}/table", f"{home}/checkpoint")


def apply_per_entity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity streaks per borrower, computed by a pandas function over each borrower's active days.

    Events are first reduced to distinct (user, day) rows in Spark, so each
    borrower's group is bounded by the calendar, not by event volume.
    """
    events = read_table(spark, data_dir, "user_behavior_logs")
    days = events.select("user_id", F.to_date("behavior_time").alias("day")).distinct()
    return apply_per_entity(days, "user_id", activity_streaks, ACTIVITY_STREAKS_SCHEMA)


def export_splits(table: DataFrame, path: str) -> None:
    """Write each split as headerless tab-separated text, lines sorted by user_id.

    One folder per split (``set_type=train`` and so on); test lines omit the
    label and tag lists are joined with ','. A single range shuffle on
    (set_type, user_id) orders the lines, and part-file names follow that order.
    """
    cols = model_columns()
    with_label = F.concat_ws("\t", *[_field(table, c) for c in cols])
    without_label = F.concat_ws("\t", *[_field(table, c) for c in cols[1:]])
    out = table.select("set_type", "user_id",
                       F.when(F.col("set_type") == "test", without_label).otherwise(with_label).alias("value"))
    (out.repartitionByRange("set_type", "user_id")
        .sortWithinPartitions("set_type", "user_id")
        .select("set_type", "value")
        .write.partitionBy("set_type").text(path))


def _field(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, T.ArrayType):
        return F.coalesce(F.array_join(F.col(name), ","), F.lit(""))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def export_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table, export its splits, and report lines and fields per split as read back."""
    # Materialised once: the range shuffle samples its input before the write reads it again.
    table = cut_lineage(build_model_table(load_tables(spark, data_dir, *MODEL_INPUTS)))
    path = run_dir(spark, "export_model_splits")
    export_splits(table, path)
    written = spark.read.text(path)
    return written.groupBy("set_type").agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.max(F.size(F.split("value", "\t", -1))).cast("int").alias("fields_per_line"))


INGEST_RAW_TABLES_SQL = """
WITH c AS (
  SELECT 'listing_info' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE user_id IS NULL OR auditing_date IS NULL OR coalesce(term < 1, false)
                     OR coalesce(principal < 0, false)) AS rows_rejected FROM listing_info
  UNION ALL SELECT 'loan_train', count(*),
    count(*) FILTER (WHERE user_id IS NULL OR auditing_date IS NULL OR due_date IS NULL OR coalesce(due_amt < 0, false)
                     OR coalesce(repay_date < auditing_date, false)) FROM loan_train
  UNION ALL SELECT 'loan_test', count(*),
    count(*) FILTER (WHERE user_id IS NULL OR auditing_date IS NULL OR due_date IS NULL
                     OR coalesce(due_amt < 0, false)) FROM loan_test
  UNION ALL SELECT 'submission_template', count(*),
    count(*) FILTER (WHERE listing_id IS NULL OR repay_date IS NULL) FROM submission_template
  UNION ALL SELECT 'user_repay_logs', count(*),
    count(*) FILTER (WHERE user_id IS NULL OR due_date IS NULL OR repay_date IS NULL OR coalesce(order_id < 1, false)
                     OR coalesce(due_amt < 0, false)) FROM user_repay_logs
  UNION ALL SELECT 'user_info', count(*), count(*) FILTER (WHERE user_id IS NULL OR insertdate IS NULL) FROM user_info
  UNION ALL SELECT 'user_taglist', count(*),
    count(*) FILTER (WHERE user_id IS NULL OR insertdate IS NULL) FROM user_taglist
  UNION ALL SELECT 'user_behavior_logs', count(*),
    count(*) FILTER (WHERE user_id IS NULL OR behavior_time IS NULL
                     OR NOT coalesce(behavior_type IN (1, 2, 3), false)) FROM user_behavior_logs)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_kept, rows_rejected FROM c
"""

LATEST_PROFILE_SQL = """
SELECT user_id, reg_mon, gender, age, cell_province, id_province, id_city, insertdate FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY insertdate DESC, gender ASC NULLS FIRST,
      age ASC NULLS FIRST, cell_province ASC NULLS FIRST, id_province ASC NULLS FIRST, id_city ASC NULLS FIRST,
      reg_mon ASC NULLS FIRST) AS rn
  FROM user_info) WHERE rn = 1
"""

BEHAVIOR_DAILY_COUNTS_STREAM_SQL = """
SELECT user_id, CAST(behavior_time AS DATE) AS event_date, behavior_type, count(*) AS events
FROM user_behavior_logs GROUP BY ALL
"""

EXPORT_MODEL_SPLITS_SQL = """
SELECT set_type, count(*) AS rows_written, CASE WHEN set_type = 'test' THEN 201 ELSE 202 END AS fields_per_line
FROM (SELECT CASE WHEN strftime(auditing_date, '%Y-%m') IN ('2018-11', '2018-12') THEN 'eval' ELSE 'train' END
               AS set_type FROM loan_train
      UNION ALL SELECT 'test' FROM loan_test) GROUP BY set_type
"""
