"""A current-profile table kept up to date by merging batches of new profile versions.

The merge keeps, per borrower, the version with the greatest insertdate (ties
broken by the remaining columns). That choice is a minimum over a total order,
so merging is idempotent and order-free: applying a batch twice, or batches in
another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.operators.features.profile import latest_profile_rows
from repaycast.sources.store import VersionedTable

PROFILE_COLUMNS = ["user_id", "reg_mon", "gender", "age", "cell_province", "id_province", "id_city", "insertdate"]


def upsert_profiles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of profile versions into the current table (one row per user)."""
    incoming = batch.select(*PROFILE_COLUMNS)
    if current is None:
        return latest_profile_rows(incoming).select(*PROFILE_COLUMNS)
    # Only borrowers that appear in the batch can change.
    touched = incoming.select("user_id").distinct()
    unchanged = current.join(touched, "user_id", "left_anti")
    candidates = current.join(touched, "user_id", "left_semi").unionByName(incoming)
    return unchanged.unionByName(latest_profile_rows(candidates).select(*PROFILE_COLUMNS))


def merge_in_batches(spark: SparkSession, versions: DataFrame, table_root: str,
                     batch_key=None) -> DataFrame:
    """Feed ``versions`` to the keyed table in batches (by insertdate year by default).

    Each merge is committed as a new version of the table, which also cuts the
    lineage between batches. Returns the final table.
    """
    key = batch_key if batch_key is not None else F.year("insertdate")
    keyed = versions.withColumn("_batch", key)
    batches = sorted(r[0] for r in keyed.select("_batch").distinct().collect())
    table = VersionedTable(spark, table_root)
    for b in batches:
        current = table.current()
        batch = keyed.where(F.col("_batch") == b) if b is not None else keyed.where(F.col("_batch").isNull())
        table.commit(upsert_profiles(current, batch.drop("_batch")), tag=str(b))
    return table.current()
