"""Dropping lines that earlier documents already hold.

Documents come in batches, in the order of their ids. The hashes of all lines seen so far lie in sorted runs, bucketed
by hash: a new batch is merged against them bucket by bucket, keeps the hashes that none of them holds, and becomes a
run itself. Whenever a level has gathered enough runs, they are merged into one run of the next level, so a hash is
rewritten only a few times however many batches follow. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import read_corpus
from repaycast.sources.store import new_run_id, run_dir

#: White space that does not count at both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
#: A line's hash has 128 bits, so that different lines never meet in practice, whatever the size of the corpus.
HASH = ["high", "low"]


class LineRuns:
    """Hashes of the lines seen so far, each with the ``owner`` that first held it.

    ``merge_at``: number of runs on a level that are merged into one run of the next.
    """

    def __init__(self, spark: SparkSession, merge_at: int = 3):
        self.spark = spark
        self.merge_at = merge_at
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]

    def _write(self, hashes: DataFrame) -> tuple[str, str]:
        """Store a run; returns its table, whose buckets need no shuffle to be merged, and its folder."""
        table, path = "line_run_" + new_run_id().replace("-", "_"), run_dir(self.spark, "line-runs")
        (hashes.repartition(self.buckets, *HASH).write.option("path", path)
         .bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(table))
        return table, path

    def _merge_full_levels(self) -> None:
        for number, level in enumerate(self.levels):
            if len(level) >= self.merge_at:
                if number + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[number + 1].append(self._write(reduce(DataFrame.union, map(self._read, level))))
                self._forget(level)

    def _read(self, run: tuple[str, str]) -> DataFrame:
        return self.spark.read.schema("high long, low long, owner long").parquet(run[1])

    def _forget(self, level: list[tuple[str, str]]) -> None:
        """Take runs out of the catalogue. Their files stay."""
        for table, _ in level:
            self.spark.sql(f"DROP TABLE {table}")
        level.clear()

    def add(self, hashes: DataFrame) -> DataFrame:
        """Add a batch of distinct hashes with their owners. Returns those that no earlier batch held."""
        self._merge_full_levels()
        new = hashes.select(*HASH, "owner")
        for table, _ in (run for level in self.levels for run in level):
            new = new.join(self.spark.table(table), HASH, "left_anti")
        self.levels[0].append(self._write(new))
        return self._read(self.levels[0][-1])

    def close(self) -> DataFrame:
        """All hashes with their owners, read from the files of the runs. No batch can follow."""
        every = reduce(DataFrame.union, [self._read(run) for level in self.levels for run in level])
        for level in self.levels:
            self._forget(level)
        return every


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters or more: ``doc_id``, ``text_hash``, ``line`` and hash.

    A line's key is the line without white space at its ends, with A-Z in lower case.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = F.transform(_lines(F.translate("text", upper, upper.lower())), lambda line: F.btrim(line, F.lit(BLANKS)))
    return (docs.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                    F.posexplode(lines).alias("line", "key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "text_hash", "line", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")))


def repeated_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """The lines that belong to another document. A frequent line spreads over many tasks, because its documents do."""
    return lines.join(owners.withColumnRenamed("owner", "doc_id"), [*HASH, "doc_id"], "left_anti")


def owners_of(lines: DataFrame) -> DataFrame:
    """The smallest document that holds each hash."""
    return lines.groupBy(*HASH).agg(F.min("doc_id").alias("owner"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Take the ``repeated`` lines out of the texts; adds ``n_lines`` (before) and ``n_dropped``."""
    dropped = (repeated.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_set("line").alias("_dropped")))
    # The lines are split before the join: an array that is at hand is read by position at no cost.
    split = docs.drop("n_lines", "n_dropped").withColumns({"_lines": _lines(F.col("text")), "_text": F.xxhash64("text")})
    marked = split.join(dropped, (F.col("doc_id") == F.col("_doc")) & (F.col("_text") == F.col("_hash")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    rest = F.array_join(F.transform(left, lambda line: F.get("_lines", line)), "\n")
    return (marked.withColumns({"n_lines": F.size("_lines").cast("long"),
                                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                                "text": F.when(F.col("_dropped").isNull(), F.array_join("_lines", "\n")).otherwise(rest)})
            .drop("_lines", "_text", "_doc", "_hash", "_dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` (a whole number) that holds it.

    Lines are compared by their keys (see :func:`line_hashes`); those with keys under ``min_chars`` characters always
    stay. A document keeps all of its own repeats of a line, or none. Returns every row with all its columns: ``text``
    without the dropped lines, ``n_lines`` before dropping, and ``n_dropped``. ``batches`` changes the work, never the
    result.

    A null text becomes an empty one, which is one empty line. Rows that share an id are one document. Rows without an
    id keep all lines and claim none. Columns named like the new ones are replaced.
    """
    shares = [n / batches for n in range(1, batches)] or [1.0]
    bounds = sorted(set(docs.select(F.percentile_approx(F.col("doc_id").cast("long"), shares)).first()[0] or []))
    lines = line_hashes(docs, min_chars)
    batch = sum(((F.col("doc_id") > bound).cast("int") for bound in bounds), F.lit(0))
    path = run_dir(docs.sparkSession, "lines")
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = docs.sparkSession.read.schema(lines.withColumn("batch", batch).schema).parquet(path)
    runs = LineRuns(docs.sparkSession)
    for number in range(len(bounds) + 1):
        runs.add(owners_of(lines.where(F.col("batch") == number)))
    return without_lines(docs, repeated_lines(lines.drop("batch"), runs.close()))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document of the corpus, how many an earlier document holds, and a fingerprint of the rest."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
