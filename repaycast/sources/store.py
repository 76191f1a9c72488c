"""Shared storage for job outputs: run folders and versioned tables.

Jobs write into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local path. Outputs are never
overwritten in place: every write goes to a fresh folder, and a versioned table
records each finished write in an append-only commit log. Readers follow the
newest commit, so a rerun after a crash replaces the visible output without
duplicating it, and a half-written folder from a crashed run is simply never
referenced.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_commits"
_LOG_SCHEMA = "version string, path string, tag string"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job must not fall back to a folder
    that only one machine can see.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/repaycast/{job}/run-{run_id or new_run_id()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed data.
    """
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of ``job`` and read it back.

    Like :func:`cut_lineage`, but later steps read only the columns and rows they need.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Raises when the storage cannot tell."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class VersionedTable:
    """A table whose versions are immutable folders named in a commit log.

    ``commit`` writes a new version and then appends one row to the log;
    ``current`` reads the newest committed version. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self) -> str:
        return f"{self.root}/{_LOG}"

    def commit(self, df: DataFrame, tag: str = "", fmt: str = "parquet") -> str:
        """Write ``df`` as a new version; returns its folder."""
        version = new_run_id()
        path = f"{self.root}/v-{version}"
        df.write.format(fmt).save(path)
        entry = self.spark.createDataFrame(
            [(version, path, tag, fmt)], "version string, path string, tag string, format string")
        entry.coalesce(1).write.mode("append").parquet(self._log_path())
        return path

    def latest_entry(self):
        """The newest commit-log row, or None before the first commit."""
        if not path_exists(self.spark, self._log_path()):
            return None
        log = self.spark.read.schema(_LOG_SCHEMA + ", format string").parquet(self._log_path())
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def current(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        entry = self.latest_entry()
        if entry is None:
            return None
        return self.spark.read.format(entry["format"]).load(entry["path"])


class PartitionedVersionedTable:
    """A table stored as independently versioned partitions (for example one per month).

    ``commit`` writes only the partitions present in the given rows, as a new
    version folder, and appends one commit-log row per partition written;
    ``current`` reads the newest version of every partition. A change that
    touches a few partitions therefore costs work in proportion to those
    partitions, not to the whole table. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, partition: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition

    def _log_path(self) -> str:
        return f"{self.root}/{_LOG}"

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self._log_path()):
            return None
        return self.spark.read.schema(_LOG_SCHEMA + ", part string").parquet(self._log_path())

    def latest_tag(self) -> str | None:
        """The tag of the newest commit, or None before the first commit."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).limit(1).first()
        return None if row is None else row["tag"]

    def _newest_paths(self, values: list[str] | None = None) -> list[str]:
        log = self._log()
        if log is None:
            return []
        if values is not None:
            log = log.where(F.col("part").isin(values))
        newest = log.groupBy("part").agg(F.max_by("path", "version").alias("path"))
        # One row per partition value: bounded by the partitioning (months), not by the rows.
        return sorted(r["path"] for r in newest.collect())

    def read(self, values: list[str] | None = None) -> DataFrame | None:
        """The newest version of the given partitions (all partitions when ``values`` is None).

        Rows come back without the partition column, which lives only in the folder names.
        """
        paths = self._newest_paths(values)
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def current(self) -> DataFrame | None:
        return self.read()

    def commit(self, df: DataFrame, values: list[str], tag: str = "") -> str | None:
        """Write ``df`` (which carries the partition column) as a new version of partitions ``values``.

        ``values`` must list the partition values present in ``df``, as text.
        """
        if not values:
            return None
        version = new_run_id()
        path = f"{self.root}/v-{version}"
        df.write.partitionBy(self.partition).parquet(path)
        entries = self.spark.createDataFrame(
            [(version, f"{path}/{self.partition}={v}", tag, v) for v in values],
            "version string, path string, tag string, part string")
        entries.coalesce(1).write.mode("append").parquet(self._log_path())
        return path
