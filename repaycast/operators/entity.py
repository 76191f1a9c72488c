"""Per-entity Python functions: the extension point for features Spark SQL cannot express.

A caller's pandas function sees all rows of one key at once, so the rows fed
to it should already be reduced to a size bounded per key (for example one row
per user and day); the built-in features never go through this path.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def apply_per_entity(df: DataFrame, key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Run ``fn`` on each key's rows (as a pandas DataFrame) and stack its outputs.

    Rows travel to Python in Arrow batches, one group at a time.
    """
    return df.groupBy(key).applyInPandas(fn, schema)


def activity_streaks(days: pd.DataFrame) -> pd.DataFrame:
    """One row for a user's active days: longest run of consecutive days, number of runs,
    and the mean gap in days between active days (0 with one day)."""
    dates = days["day"].to_numpy().astype("datetime64[D]")
    ordinal = np.unique(np.where(np.isnat(dates), np.nan, dates.astype(np.int64)))
    gaps = np.diff(ordinal)
    starts = np.flatnonzero(np.concatenate(([True], gaps != 1)))
    runs = np.diff(np.append(starts, len(ordinal)))
    return pd.DataFrame({
        "user_id": [int(days["user_id"].iloc[0])],
        "active_days": [len(ordinal)],
        "longest_streak": [int(runs.max())],
        "streaks": [len(runs)],
        "mean_gap_days": [float(gaps.mean()) if len(gaps) else 0.0],
    })


ACTIVITY_STREAKS_SCHEMA = ("user_id long, active_days long, longest_streak long, streaks long, "
                           "mean_gap_days double")
