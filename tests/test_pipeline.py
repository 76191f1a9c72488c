"""Ingestion, profile merging, streaming counts, export and per-borrower functions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from repaycast.operators.assemble import model_columns
from repaycast.operators.entity import ACTIVITY_STREAKS_SCHEMA, activity_streaks, apply_per_entity
from repaycast.plans import pipeline as pl
from repaycast.schemas import RAW_SCHEMAS
from repaycast.streaming.behavior_counts import run_daily_counts
from repaycast.streaming.profile_merge import upsert_profiles
from tests.compare import assert_same

CASES = [
    ("ingest_raw_tables", pl.ingest_raw_tables, pl.INGEST_RAW_TABLES_SQL),
    ("latest_profile", pl.latest_profile, pl.LATEST_PROFILE_SQL),
    ("behavior_daily_counts_stream", pl.behavior_daily_counts_stream, pl.BEHAVIOR_DAILY_COUNTS_STREAM_SQL),
    ("export_model_splits", pl.export_model_splits, pl.EXPORT_MODEL_SPLITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_ingest_rerun_gives_same_counts(spark, sf0001):
    first = sorted(pl.ingest_raw_tables(spark, sf0001).collect())
    second = sorted(pl.ingest_raw_tables(spark, sf0001).collect())
    assert first == second
    assert all(r.rows_kept + r.rows_rejected == r.rows_read for r in first)


def test_ingest_normalises_and_quarantines(spark):
    from repaycast.sources.ingest import ingest_tables
    from repaycast.sources.store import VersionedTable
    import datetime as dt
    # Made-up rows for the test: one overdue marker, one bad order number, one missing key.
    logs = spark.createDataFrame([
        (1, 10, 1, dt.date(2018, 1, 1), 5, dt.date(2200, 1, 1), None),
        (1, 10, 0, dt.date(2018, 2, 1), 5, dt.date(2018, 2, 1), 5),
        (None, 11, 1, dt.date(2018, 2, 1), 5, dt.date(2018, 2, 1), 5),
    ], "user_id long, listing_id long, order_id int, due_date date, due_amt int, repay_date date, repay_amt int")
    logs = logs.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["user_repay_logs"].fields])
    profiles = spark.createDataFrame([(1, "2017-01", "男", 30, " \\N ", "p01 ", "p01c1", dt.date(2018, 1, 1))],
                                     RAW_SCHEMAS["user_info"])
    root = tempfile.mkdtemp(prefix="ingest-")
    summary = {r.table_name: r for r in ingest_tables({"user_repay_logs": logs, "user_info": profiles}, root).collect()}
    assert (summary["user_repay_logs"].rows_kept, summary["user_repay_logs"].rows_rejected) == (1, 2)
    kept = VersionedTable(spark, f"{root}/tables/user_repay_logs").current().first()
    assert kept.repay_date is None
    prof = VersionedTable(spark, f"{root}/tables/user_info").current().first()
    assert prof.cell_province is None and prof.id_province == "p01"
    quarantine = VersionedTable(spark, f"{root}/quarantine").current().where("table_name = 'user_repay_logs'")
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["bad_order_id", "missing_key"]


def test_profile_merge_is_idempotent_and_order_free(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/user_info.parquet")
    a = versions.where("year(insertdate) <= 2017")
    b = versions.where("year(insertdate) > 2017")
    ab = upsert_profiles(upsert_profiles(None, a), b)
    ba = upsert_profiles(upsert_profiles(None, b), a)
    abb = upsert_profiles(ab, b)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(ab) == rows(ba) == rows(abb)


def test_stream_counts_late_rows_across_batches(spark, sf001):
    """Split the log into files in arrival order, stream them one per batch, and compare with a batch count."""
    src = tempfile.mkdtemp(prefix="events-")
    events = spark.read.parquet(f"{sf001}/user_behavior_logs.parquet")
    pdf = events.toPandas()
    chunks = 5
    size = len(pdf) // chunks + 1
    for i in range(chunks):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(src, f"part-{i:03d}.parquet"), coerce_timestamps="us")
    home = tempfile.mkdtemp(prefix="counts-")
    got = run_daily_counts(spark, src, RAW_SCHEMAS["user_behavior_logs"], f"{home}/table", f"{home}/ckpt")
    want = events.groupBy("user_id", F.to_date("behavior_time").alias("event_date"), "behavior_type").agg(
        F.count(F.lit(1)).alias("events"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart with no new input changes nothing.
    again = run_daily_counts(spark, src, RAW_SCHEMAS["user_behavior_logs"], f"{home}/table", f"{home}/ckpt")
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_export_lines(spark, sf0001):
    out = {r.set_type: r for r in pl.export_model_splits(spark, sf0001).collect()}
    assert out["train"].fields_per_line == len(model_columns()) == 202
    assert out["test"].fields_per_line == 201


def test_activity_streaks_brute_force(spark):
    import datetime as dt
    days = [dt.date(2018, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([(7, d) for d in days] + [(8, dt.date(2018, 3, 1))], "user_id long, day date")
    got = {r.user_id: r for r in apply_per_entity(df, "user_id", activity_streaks, ACTIVITY_STREAKS_SCHEMA).collect()}
    assert (got[7].active_days, got[7].longest_streak, got[7].streaks) == (6, 3, 3)
    assert got[7].mean_gap_days == pytest.approx(8 / 5)
    assert (got[8].longest_streak, got[8].streaks, got[8].mean_gap_days) == (1, 1, 0.0)


def test_stream_restart_picks_up_new_files_once(spark, sf0001):
    """Stop after part of the log, restart with more files: every row is counted exactly once."""
    src = tempfile.mkdtemp(prefix="events-")
    events = spark.read.parquet(f"{sf0001}/user_behavior_logs.parquet")
    pdf = events.toPandas()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(os.path.join(src, "part-000.parquet"), coerce_timestamps="us")
    home = tempfile.mkdtemp(prefix="counts-")
    schema = RAW_SCHEMAS["user_behavior_logs"]
    run_daily_counts(spark, src, schema, f"{home}/table", f"{home}/ckpt")
    pdf.iloc[half:].to_parquet(os.path.join(src, "part-001.parquet"), coerce_timestamps="us")
    got = run_daily_counts(spark, src, schema, f"{home}/table", f"{home}/ckpt")
    want = events.groupBy("user_id", F.to_date("behavior_time").alias("event_date"), "behavior_type").agg(
        F.count(F.lit(1)).alias("events"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_counts_sink_rewrites_only_the_months_a_batch_touches(spark):
    """Two batches of made-up events: the second adds to one January key and brings a March day."""
    import datetime as dt

    from repaycast.sources.store import PartitionedVersionedTable
    from repaycast.streaming.behavior_counts import MONTH, CountsSink

    home = tempfile.mkdtemp(prefix="sink-")
    table = PartitionedVersionedTable(spark, f"{home}/table", MONTH)
    sink = CountsSink(table)
    jan, feb, mar = dt.date(2018, 1, 31), dt.date(2018, 2, 1), dt.date(2018, 3, 5)

    def events(*keys):
        rows = spark.createDataFrame(list(keys), "user_id BIGINT, day DATE, behavior_type INT")
        return rows.select("user_id", F.col("day").cast("timestamp_ntz").alias("behavior_time"), "behavior_type")

    sink(events((1, jan, 1), (1, jan, 1), (1, feb, 1), (2, jan, 3)), 0)
    feb_path = {r.part: r.path for r in spark.read.parquet(f"{home}/table/_commits").collect()}["24218"]
    sink(events((1, jan, 1), (7, mar, 2)), 1)
    # A replay of batch 1 is skipped.
    sink(events((1, jan, 1), (7, mar, 2)), 1)
    log = spark.read.parquet(f"{home}/table/_commits").collect()
    assert sorted((r.tag, r.part) for r in log) == [("0", "24217"), ("0", "24218"), ("1", "24217"), ("1", "24219")]
    newest = {}
    for r in sorted(log, key=lambda r: r.version):
        newest[r.part] = r.path
    assert newest["24218"] == feb_path
    got = sorted(tuple(r) for r in table.current().select("user_id", "event_date", "behavior_type", "events").collect())
    assert got == [(1, jan, 1, 3), (1, feb, 1, 1), (2, jan, 3, 1), (7, mar, 2, 1)]


def test_stream_counts_files_in_any_order_and_notices_replaced_ones(spark, sf0001):
    """Newest events first, one file per batch; then a file is replaced by a shorter one."""
    src, home = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="counts-")
    schema = RAW_SCHEMAS["user_behavior_logs"]
    log = spark.read.parquet(f"{sf0001}/user_behavior_logs.parquet").toPandas().sort_values("behavior_time", ascending=False)
    parts = [log.iloc[i:i + len(log) // 3] for i in range(0, len(log), len(log) // 3)]
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(src, f"part-{i}.parquet"), coerce_timestamps="us", index=False)
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))

    def total():
        counts = run_daily_counts(spark, src, schema, f"{home}/table", f"{home}/ckpt", batch_bytes=1)
        return counts.agg(F.sum("events")).first()[0]

    assert total() == sum(map(len, parts)) == len(log)
    parts[0].iloc[:10].to_parquet(os.path.join(src, "part-0.parquet"), coerce_timestamps="us", index=False)
    assert total() == len(log) - len(parts[0]) + 10


def test_unreadable_commit_log_is_an_error(spark):
    from repaycast.sources.store import VersionedTable
    home = tempfile.mkdtemp(prefix="store-")
    table = VersionedTable(spark, home)
    assert table.current() is None
    table.commit(spark.range(3))
    # A damaged log file, made for the test.
    with open(os.path.join(home, "_commits", "part-damaged.parquet"), "wb") as damaged:
        damaged.write(b"not parquet")
    with pytest.raises(Exception):
        table.current()


def test_other_event_types_keep_users_and_months(spark):
    """Made-up events: user 1 has only another type, user 2 has it in a month of its own."""
    import datetime as dt

    from repaycast.operators.features.behavior import behavior_features
    rows = [(1, dt.datetime(2018, 1, 5), 4), (2, dt.datetime(2018, 1, 5), 1), (2, dt.datetime(2018, 3, 5), 4)]
    events = spark.createDataFrame(rows, "user_id BIGINT, behavior_time TIMESTAMP_NTZ, behavior_type INT")
    gaps = {r.user_id: r.max_month_diff for r in behavior_features(events).collect()}
    assert gaps == {1: 0, 2: 2}


def test_profiles_follow_changed_input(spark, sf0001, tmp_path):
    folder = f"file:{tmp_path}/loans"
    people = spark.read.parquet(f"{sf0001}/user_info.parquet")
    people.write.parquet(f"{folder}/user_info.parquet")
    assert pl.latest_profile(spark, folder).count() == people.select("user_id").distinct().count()
    some = people.where("user_id % 2 = 0")
    some.write.mode("overwrite").parquet(f"{folder}/user_info.parquet")
    assert pl.latest_profile(spark, folder).count() == some.select("user_id").distinct().count()
