"""Feature vectors and per-borrower functions checked against direct computations."""

import datetime as dt
import math
from collections import defaultdict
from repaycast.plans import pipeline as pl
from repaycast.plans.tables import CROSSES


def test_streaks_brute_force(spark, sf0001):
    got = {r.user_id: r for r in pl.apply_per_entity_streaks(spark, sf0001).collect()}
    days = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/user_behavior_logs.parquet").collect():
        days[r.user_id].add(r.behavior_time.date())
    assert set(got) == set(days)
    for user, ds in days.items():
        ordered = sorted(ds)
        runs, longest, current = 1, 1, 1
        for a, b in zip(ordered, ordered[1:]):
            if (b - a) == dt.timedelta(days=1):
                current += 1
            else:
                runs += 1
                current = 1
            longest = max(longest, current)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        mean_gap = sum(gaps) / len(gaps) if gaps else 0.0
        row = got[user]
        assert (row.active_days, row.longest_streak, row.streaks) == (len(ordered), longest, runs)
        assert math.isclose(row.mean_gap_days, mean_gap)
