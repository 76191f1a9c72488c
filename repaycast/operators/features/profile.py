"""Borrower profile features from versioned profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repaycast.functions.dates import elapsed_periods, month_text_start

# Columns that break ties between profile versions recorded on the same day.
TIE_BREAK = ("gender", "age", "cell_province", "id_province", "id_city", "reg_mon")
PROFILE_COLS = ("reg_mon", "gender", "age", "cell_province", "id_province", "id_city", "insertdate")


def latest_version_key() -> F.Column:
    """Sort key whose minimum is the latest version: newest insertdate, then the
    smallest tie-break values with nulls first (struct ordering is ascending, nulls first)."""
    return F.struct(
        (-F.unix_date("insertdate")).alias("newest_first"),
        *[F.col(c) for c in TIE_BREAK],
        *[F.col(c).alias(f"v_{c}") for c in PROFILE_COLS if c not in TIE_BREAK],
    )


def latest_profile_rows(profiles: DataFrame) -> DataFrame:
    """One row per user: the version with the greatest insertdate, ties broken by TIE_BREAK.

    A grouped ``min`` over a struct key, so versions are reduced map-side
    before the shuffle and the result never depends on input order.
    """
    best = profiles.groupBy("user_id").agg(F.min(latest_version_key()).alias("k"))
    return best.select(
        "user_id",
        F.col("k.reg_mon").alias("reg_mon"),
        *[F.col(f"k.{c}").alias(c) for c in TIE_BREAK if c != "reg_mon"],
        F.col("k.v_insertdate").alias("insertdate"),
    )


def profile_features(profiles: DataFrame) -> DataFrame:
    """Latest profile values plus record span, registration lag and phone-province change.

    * ``max_interval``: (last - first insertdate) // 30 days
    * ``reg_interval``: (first insertdate - first day of the latest row's reg_mon) // 30,
      negative allowed, null when reg_mon is not ``yyyy-MM``
    * ``cell_change``: 1 when the user's non-null phone provinces are not all equal
    """
    agg = profiles.groupBy("user_id").agg(
        F.min(latest_version_key()).alias("k"),
        F.min("insertdate").alias("first"),
        F.max("insertdate").alias("last"),
        F.min("cell_province").alias("cell_min"),
        F.max("cell_province").alias("cell_max"),
    )
    return agg.select(
        "user_id",
        F.col("k.gender").alias("gender"),
        F.col("k.age").alias("age"),
        F.col("k.cell_province").alias("cell_province"),
        F.col("k.id_province").alias("id_province"),
        F.col("k.id_city").alias("id_city"),
        elapsed_periods("first", "last").alias("max_interval"),
        elapsed_periods(month_text_start(F.col("k.reg_mon")), F.col("first")).alias("reg_interval"),
        F.when(F.col("cell_min") != F.col("cell_max"), 1).otherwise(0).cast("int").alias("cell_change"),
    )
