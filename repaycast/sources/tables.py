"""Typed reads of the raw loan tables.

Tables are read from Parquet, the storage format of the pipeline. Every read is projected onto the declared
schema so later stages can rely on column names and types; the projection is
a no-op cast when the stored types already match, so Parquet column pruning and
filter push-down still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repaycast.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting each to its declared type."""
    cols = []
    for field in schema.fields:
        column = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            column = column.cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, RAW_SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several raw tables at once, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def data_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A name for the present content of several tables: it changes with the name, size or time of any of their files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(data_dir, name) for name in names]).select("path", "length", "modificationTime"))
    digest = files.agg(F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws("|", *files.columns))), ";"), 256))
    return digest.first()[0][:16]
