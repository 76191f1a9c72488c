"""The model table and its variants: against the borrower statements, and against history cut by hand per loan."""

import math
import random

import pytest

from repaycast.operators.features.behavior import GAP_COLS
from repaycast.plans import features as fp
from repaycast.plans import tables as tp
from tests.compare import _close, rows_of
from tests.conftest import duck

FAMILY_SQL = {
    "repay_habit": fp.REPAY_HABIT_FEATURES_SQL,
    "behavior_activity": fp.BEHAVIOR_ACTIVITY_STATS_SQL,
    "behavior_dawn": fp.BEHAVIOR_DAWN_STATS_SQL,
    "listing_history": fp.LISTING_HISTORY_FEATURES_SQL,
}
#: How far each table reaches for a loan that started on a day.
KNOWN = {
    "user_repay_logs": "due_date < DATE '{day}'",
    "user_behavior_logs": "behavior_time < TIMESTAMP '{day} 00:00:00'",
    "user_info": "insertdate <= DATE '{day}'",
    "user_taglist": "insertdate <= DATE '{day}'",
    "listing_info": "auditing_date <= DATE '{day}'",
}


def known_views(data_dir, user, day):
    """DuckDB views that hold one borrower's rows known on a day."""
    con = duck(data_dir)
    for name, condition in KNOWN.items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet') "
                    f"WHERE user_id = {user} AND {condition.format(day=day)}")
    return con


def one(con, columns, sql):
    found = rows_of(con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall())
    return found[0] if found else (None,) * len(columns)


def filled(values):
    return tuple(0.0 if v is None else float(v) for v in values)


def sample(rows, n=12):
    return random.Random(5).sample(rows, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_table_holds_the_borrower_features(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = tp.packed_model_table(spark, data_dir).collect()
    con = duck(data_dir)
    assert len(rows) == con.execute("SELECT (SELECT count(*) FROM loan_train) + (SELECT count(*) FROM loan_test)").fetchone()[0]
    for family, sql in FAMILY_SQL.items():
        columns = tp.PACKED[family]
        want = {r[0]: filled(r[1:]) for r in con.execute(f"SELECT user_id, {', '.join(columns)} FROM ({sql}) q").fetchall()}
        for row in rows:
            assert _close(tuple(row[family]), want.get(row.user_id, (0.0,) * len(columns)), 1e-9, 0.0101), (family, row.user_id)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_table_as_of_equals_features_of_the_history_known_then(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = tp.packed_model_table_as_of(spark, data_dir).collect()
    for row in sample(rows):
        con = known_views(data_dir, row.user_id, row.auditing_date)
        for family, sql in FAMILY_SQL.items():
            want = filled(one(con, tp.PACKED[family], sql))
            assert _close(tuple(row[family]), want, 1e-9, 0.0101), (family, row.listing_id)
        assert _close(tuple(float(row[c]) for c in GAP_COLS), filled(one(con, GAP_COLS, fp.MONTH_GAP_STATS_SQL)))
        profile = one(con, ["gender", "age", "max_interval", "reg_interval", "cell_change"], fp.USER_PROFILE_FEATURES_SQL)
        assert (row.gender, row.age) == (profile[0] or "UNK", profile[1] or 0)
        assert (row.max_interval, row.reg_interval, row.cell_change) == tuple(v or 0 for v in profile[2:])
        count, tags = one(con, ["tag_cnt", "tag_list"], fp.USER_TAG_FEATURES_SQL)
        assert (row.tag_cnt, tuple(row.tag_list)) == (count or 0, ("UNK",) if tags is None else tags)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_point_in_time_families_keep_missing_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    starts = {(r[0], r[1]): r[2:] for r in duck(data_dir).execute(
        "SELECT listing_id, 'train', user_id, auditing_date FROM loan_train "
        "UNION ALL SELECT listing_id, 'test', user_id, auditing_date FROM loan_test").fetchall()}
    habits = tp.repay_habit_features_as_of(spark, data_dir).collect()
    behaviour = tp.loan_behavior_features_as_of(spark, data_dir).collect()
    assert len(habits) == len(behaviour) == len(starts)
    columns = tp.PACKED["repay_habit"]
    for row in sample(habits):
        want = one(known_views(data_dir, *starts[row.listing_id, row.source]), columns, fp.REPAY_HABIT_FEATURES_SQL)
        if want[0] is None:
            want = tuple(0 if c in ("prepay_time", "normal_times", "default_times") else None for c in columns)
        assert _close(tuple(row[c] for c in columns), want, 1e-9, 1.01e-4)
    for row in sample(behaviour):
        con = known_views(data_dir, *starts[row.listing_id, row.source])
        for prefix in ("last_1_bhmonth_type1", "last_12_bhmonth_type23"):
            want = (one(con, [c for c in tp.PACKED["behavior_activity"] if c.startswith(prefix + "_")], fp.BEHAVIOR_ACTIVITY_STATS_SQL)
                    + one(con, [c for c in tp.PACKED["behavior_dawn"] if c.startswith(prefix + "_")], fp.BEHAVIOR_DAWN_STATS_SQL))
            assert _close(tuple(row[prefix]), (want[0] or 0, want[1] or 0, *want[2:]))


def test_boosted_inputs_keep_overdue_apart_and_code_categories(spark, sf0001):
    table = {(r.listing_id, r.set_type): r for r in tp.packed_model_table(spark, sf0001).collect()}
    levels = {c: sorted({r[c] for r in table.values()}) for c in tp.CODED}
    days_mean = tp.PACKED["repay_habit"].index("prepay_days_mean")
    paid_early = tp.PACKED["repay_habit"].index("prepay_time")
    inputs = tp.boosted_model_inputs(spark, sf0001).collect()
    assert len(inputs) == len(table)
    for row in inputs:
        source = table[row.listing_id, row.set_type]
        assert [row[c] for c in tp.CODED] == [levels[c].index(source[c]) for c in tp.CODED]
        assert row.due_date_day == int(source.due_date_day)
        assert row.repay_habit[days_mean] == source.repay_habit[days_mean]
        assert math.isclose(row.repay_habit[paid_early], math.log1p(source.repay_habit[paid_early]))
        assert math.isclose(row.log_due_amt, math.log1p(float(source.due_amt)))


def test_crosses_share_buckets_by_combination_and_spread_over_them(spark, sf001):
    rows = tp.loan_feature_crosses(spark, sf001).toPandas()
    table = tp.model_table(spark, sf001).select("listing_id", "set_type", "id_city", "age").toPandas()
    assert len(rows) == 20 * len(table) and rows.bucket.notna().all()
    sizes = {cross: size for size, crosses in tp.CROSSES.items() for cross in crosses}
    assert all(rows.bucket[rows.cross == c].between(0, n - 1).all() for c, n in sizes.items())
    city = table.merge(rows[rows.cross == "id_city&age"], on=["listing_id", "set_type"])
    city["band"] = sum((city.age >= b).astype(int) for b in tp.AGE_BOUNDARIES)
    combinations = city.groupby(["id_city", "band"]).bucket.nunique()
    assert (combinations == 1).all()
    assert city.bucket.nunique() >= min(len(combinations), 6000) / 2
