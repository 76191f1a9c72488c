"""Per-borrower daily event counts maintained from the app event log read as a stream.

Each batch of files is counted on its own and its counts are added to a keyed
table, so rows may arrive in any order and however late. The table is stored
month by month: a batch rewrites only the months it touches, as new immutable
versions. Every version names the batch it includes, so a batch that is
replayed after a stop is not added twice.

Files are expected to stay as they are once written. If one that was already
read has changed or gone, its old counts cannot be taken back: the count then
starts over in fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.functions.dates import month_index
from repaycast.sources.store import PartitionedVersionedTable, VersionedTable, new_run_id

KEYS = ["user_id", "event_date", "behavior_type"]
MONTH = "event_month"
COUNTS_SCHEMA = "user_id BIGINT, event_date DATE, behavior_type INT, events BIGINT"


def daily_counts(events: DataFrame) -> DataFrame:
    """Counts per user, calendar day and behaviour type."""
    return events.groupBy("user_id", F.to_date("behavior_time").alias("event_date"), "behavior_type").agg(
        F.count(F.lit(1)).alias("events"))


class CountsSink:
    """foreachBatch sink: add the counts of a batch of events to a month-partitioned versioned table.

    Batch ids already committed are skipped, which makes replays after a restart harmless.
    """

    def __init__(self, table: PartitionedVersionedTable):
        self.table = table

    def last_batch(self) -> int:
        tag = self.table.latest_tag()
        return int(tag) if tag else -1

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return
        added = daily_counts(batch).withColumn(MONTH, month_index("event_date")).persist()
        try:
            # Distinct months of one batch: bounded by the calendar.
            months = sorted(str(r[0]) for r in added.select(MONTH).distinct().collect())
            stored = self.table.read(months)
            if stored is not None:
                both = stored.withColumn(MONTH, month_index("event_date")).unionByName(added)
                merged = both.groupBy(*KEYS, MONTH).agg(F.sum("events").alias("events"))
            else:
                merged = added
            self.table.commit(merged, months, tag=str(batch_id))
        finally:
            added.unpersist()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a glob naming a single stored file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{name[:-1]}[{name[-1]}]"


def current_generation(spark: SparkSession, source: str, files: VersionedTable) -> str:
    """The name of the folders that hold the count of the files now under ``source``.

    ``files`` remembers the files seen so far, with size and time of change.
    A new name is given when one of them is no longer as it was.
    """
    now = (spark.read.parquet(source).select("_metadata.file_path", "_metadata.file_size",
                                             "_metadata.file_modification_time").distinct())
    entry, seen = files.latest_entry(), files.current()
    if seen is not None and seen.exceptAll(now).isEmpty():
        generation = entry["tag"]
    else:
        generation = new_run_id()
    files.commit(now, tag=generation)
    return generation


def run_daily_counts(spark: SparkSession, source: str, schema, table_root: str, checkpoint: str,
                     batch_bytes: int = 16 << 30) -> DataFrame:
    """Process every file now available under ``source`` and return the maintained table.

    ``source`` is a Parquet file or folder; new files added there are picked up
    by the next run, which resumes from ``checkpoint``. A batch takes files of
    about ``batch_bytes`` together.
    """
    generation = current_generation(spark, source, VersionedTable(spark, f"{table_root}/files"))
    events = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
              .parquet(stream_source_path(spark, source)))
    table = PartitionedVersionedTable(spark, f"{table_root}/{generation}", MONTH)
    query = (events.writeStream
             .foreachBatch(CountsSink(table))
             .option("checkpointLocation", f"{checkpoint}/{generation}")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    current = table.current()
    if current is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return current.select(*KEYS, "events")
