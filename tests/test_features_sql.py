"""Feature tables against their DuckDB statements, on the sf0.01 tables and the odd copy."""

import pytest

from repaycast.plans import features as fp
from tests.compare import assert_same

CASES = [
    ("user_profile_features", fp.user_profile_features, fp.USER_PROFILE_FEATURES_SQL),
    ("user_tag_features", fp.user_tag_features, fp.USER_TAG_FEATURES_SQL),
    ("listing_history_features", fp.listing_history_features, fp.LISTING_HISTORY_FEATURES_SQL),
    ("repay_status_counts", fp.repay_status_counts, fp.REPAY_STATUS_COUNTS_SQL),
    ("repay_periods_ahead", fp.repay_periods_ahead, fp.REPAY_PERIODS_AHEAD_SQL),
    ("prepay_day_stats", fp.prepay_day_stats, fp.PREPAY_DAY_STATS_SQL),
    ("weighted_amount_stats", fp.weighted_amount_stats, fp.WEIGHTED_AMOUNT_STATS_SQL),
    ("amount_stats_by_status", fp.amount_stats_by_status, fp.AMOUNT_STATS_BY_STATUS_SQL),
    ("first_instalment_stats", fp.first_instalment_stats, fp.FIRST_INSTALMENT_STATS_SQL),
    ("repay_habit_features", fp.repay_habit_features, fp.REPAY_HABIT_FEATURES_SQL),
    ("instalment_prepay_days", fp.instalment_prepay_days, fp.INSTALMENT_PREPAY_DAYS_SQL),
    ("month_gap_stats", fp.month_gap_stats, fp.MONTH_GAP_STATS_SQL),
    ("behavior_activity_stats", fp.behavior_activity_stats, fp.BEHAVIOR_ACTIVITY_STATS_SQL),
    ("behavior_dawn_stats", fp.behavior_dawn_stats, fp.BEHAVIOR_DAWN_STATS_SQL),
    ("listing_peaks_per_loan", fp.listing_peaks_per_loan, fp.LISTING_PEAKS_PER_LOAN_SQL),
    ("repay_status_as_of_cutoff", fp.repay_status_as_of_cutoff, fp.REPAY_STATUS_AS_OF_CUTOFF_SQL),
    ("behavior_counts_before_loan", fp.behavior_counts_before_loan, fp.BEHAVIOR_COUNTS_BEFORE_LOAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
