"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.sources.store import run_dir

#: A task works on pieces of a batch of at most this many characters, so its memory does not follow the batch size.
PIECE_CHARS = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of corpus tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared storage and read it back.

    Later steps start from the files: a lost executor costs them nothing, and they read only the columns they need.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, folds: int) -> Column:
    """The hold-out fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def pieces(texts: Iterable[str | None], limit: int = PIECE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts (null: empty) that hold about ``limit`` characters; a longer text comes alone."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def lookup_skewed(df: DataFrame, table: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Left-join ``table`` (one row per ``key``, with a column ``weight``: the key's rows in ``df``) to ``df``.

    Keys that hold more than ``share`` of all rows would each land in one task. There are fewer than ``1 / share``
    of them whatever the input, so they are broadcast; only the other rows are shuffled by key.
    ``weight`` is not returned. A null key matches nothing.
    """
    total = table.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    values = [c for c in table.columns if c not in (key, "weight")]
    packed = table.select(F.col(key).alias("_k"), F.struct(*values).alias("_v"), "weight")
    frequent = packed.where(F.col("weight") > total * share).select("_k", F.col("_v").alias("_hot"))
    rest = packed.where(F.col("weight") <= total * share).select(F.lit(False).alias("_done"), "_k", "_v")
    spread = F.col("_hot").isNotNull() | F.col(key).isNull()
    marked = (df.join(F.broadcast(frequent), F.col(key) == F.col("_k"), "left").drop("_k")
              .withColumn("_done", spread))
    # Rows that are settled already get a key of their own, so they spread over all tasks and match nothing.
    own = F.when(F.col("_done"), F.xxhash64(F.monotonically_increasing_id()).cast(table.schema[key].dataType))
    joined = (marked.withColumn("_key", F.coalesce(own, F.col(key)))
              .join(rest.withColumnsRenamed({"_done": "_no", "_k": "_rk"}),
                    (F.col("_done") == F.col("_no")) & (F.col("_key") == F.col("_rk")), "left"))
    value = F.coalesce(F.col("_hot"), F.col("_v"))
    return joined.select(*df.columns, *[value[c].alias(c) for c in values])
