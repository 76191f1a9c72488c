"""Borrower tag features from tag snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repaycast.functions.tags import split_values


def tag_features(taglists: DataFrame, sep: str = "|") -> DataFrame:
    """``tag_cnt`` (snapshot rows) and ``tag_list`` (sorted distinct tags over all snapshots).

    Tags are kept exactly as written; empty pieces are dropped; a user whose
    lists are all null gets an empty list. A borrower has few snapshots, so the
    per-user list is bounded by the tag vocabulary.
    """
    return taglists.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tag_cnt"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(split_values("taglist", sep))))).alias("tag_list"),
    )


def user_tags_long(taglists: DataFrame, sep: str = "|") -> DataFrame:
    """Distinct (user_id, tag) pairs."""
    return (taglists.select("user_id", F.explode(split_values("taglist", sep)).alias("tag"))
            .distinct())
