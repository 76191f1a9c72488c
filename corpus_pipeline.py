"""Turn a raw corpus into a training mixture.

Poor texts, near duplicates and texts that repeat benchmark passages are dropped, secrets are masked, and the sources
are mixed to balanced weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repaycast.llm.common import read_corpus, stored
from repaycast.llm.decontaminate import drop_contaminated
from repaycast.llm.mixing import mix_sources
from repaycast.llm.quality import drop_poor_texts
from repaycast.llm.secrets import mask_secrets
from repaycast.llm.simhash import keep_one_per_group


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return drop_poor_texts(docs, read_corpus(spark, data_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, words=4, max_bits=4)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are contaminated with benchmark passages."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return mask_secrets(docs)


def training_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of small sources, at most twice, and give every copy its place in the mixture."""
    return mix_sources(docs, max_repeats=2.0)


STAGES = [
    ("quality classifier", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scans", without_secrets),
    ("source mixing", training_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus. Each stage is stored, so a failure repeats one stage at most."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
