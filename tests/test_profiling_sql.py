"""Profiling and loan-level jobs against their DuckDB statements."""

import pytest
from repaycast.plans import profiling as pp
from tests.conftest import duck


def _exact_rank_ok(values, got, q, n, slack=0.01):
    """True when ``got`` is a value whose rank range overlaps q * n within slack * n."""
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    return lo - slack * n <= target <= hi + slack * n


def test_distinct_users_approx_within_five_percent(spark, sf001):
    got = {r.table_name: r for r in pp.distinct_users_approx(spark, sf001).collect()}
    exact = {r.table_name: r for r in pp.user_cardinality(spark, sf001).collect()}
    for name, row in got.items():
        assert row.rows == exact[name].rows
        assert abs(row.approx_users - exact[name].distinct_users) <= 0.05 * exact[name].distinct_users


def test_events_quantiles_approx_rank_error(spark, sf001):
    row = pp.events_per_user_quantiles_approx(spark, sf001).collect()[0]
    con = duck(sf001)
    counts = [r[0] for r in con.execute(
        "SELECT count(*) FROM user_behavior_logs GROUP BY user_id").fetchall()]
    assert row.users == len(counts)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _exact_rank_ok(counts, v, q, len(counts))


def test_tenure_quantiles_approx_rank_error(spark, sf001):
    con = duck(sf001)
    rows = con.execute(pp._TENURE_ROWS + "SELECT cohort, x FROM x").fetchall()
    for r in pp.tenure_quantiles_approx(spark, sf001).collect():
        xs = [x for c, x in rows if c == r.cohort]
        assert r.n == len(xs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in xs and _exact_rank_ok(xs, v, q, len(xs))
