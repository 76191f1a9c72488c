"""Mixing text sources to target weights.

Each source gets a weight in proportion to its share of tokens raised to an exponent. An exponent of 1 keeps the
corpus as it is, 0 weighs all sources alike. The exponent is found by bisection: the smallest that keeps the mixture
within a limit on repetition and on entropy. The weights are then realised as passes over each source, every pass a new
permutation of its blocks, the last one cut where the budget ends. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repaycast.llm.common import read_corpus, stored

#: A source is dealt in this many blocks, each a random set of its documents.
BLOCKS = 4096


def _measures(sources: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the mixture, and how much more often its most repeated source is read than the least repeated."""
    weighed = sources.where("tokens > 0").withColumn("w", F.pow("tokens", F.lit(exponent)))
    row = weighed.agg(F.sum("w").alias("total"), F.sum(F.expr("w * ln(w)")).alias("spread"),
                      F.max(F.expr("w / tokens")).alias("most"), F.min(F.expr("w / tokens")).alias("least")).first()
    if row.total is None:
        return 0.0, 1.0
    return math.log(row.total) - row.spread / row.total, row.most / row.least


def find_exponent(sources: DataFrame, max_repeats: float | None, target_entropy: float | None = None,
                  steps: int = 30) -> float:
    """The smallest exponent from 0 to 1 whose mixture repeats no source more than ``max_repeats`` times.

    With ``target_entropy`` (in nats) the mixture is no more even than that either. ``sources`` has the ``tokens`` of
    each source; each step is one aggregation over it.
    """
    def allowed(exponent: float) -> bool:
        entropy, repeats = _measures(sources, exponent)
        return ((max_repeats is None or repeats <= max_repeats)
                and (target_entropy is None or entropy <= target_entropy))

    low, high = 0.0, 1.0
    if allowed(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def _place_in_pass(number: Column) -> Column:
    """The place of a block in a pass over its source, from 0 to 1: a new random order for each source and pass."""
    return (F.xxhash64("source", number.cast("int"), "block") / F.lit(2.0**64)) + 0.5


def plan_mixture(blocks: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                 budget: int | None = None) -> DataFrame:
    """How often each source is read, from its ``blocks``: ``source``, ``block`` and ``tokens``.

    Returns ``source``, ``weight``, ``repeats`` (passes over the source, with the fraction of the last one) and
    ``last_place``: the last pass reads the blocks up to this place, which are those that fit in the budget. Without a
    ``budget`` in tokens, the mixture is just large enough to leave out no document: the least repeated source is read
    once. A source without tokens has no weight and is read once. Every other source is read in part at least: if none of
    its blocks fits, one is read all the same, and the mixture exceeds the budget by that block.
    """
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").cast("double").alias("tokens")), "mixing-sources")
    exponent = find_exponent(sources, max_repeats, target_entropy)
    weighed = sources.withColumn("w", F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))))
    total, largest = weighed.agg(F.coalesce(F.sum("w"), F.lit(1.0)), F.max(F.expr("tokens / w"))).first()
    size = budget if budget is not None else total * (largest or 0.0)
    repeats = F.when(F.col("tokens") > 0, F.round(F.col("w") / total * size / F.col("tokens"), 6)).otherwise(1.0)
    planned = weighed.select("source", "tokens", F.coalesce(F.col("w") / total, F.lit(0.0)).alias("weight"),
                             repeats.alias("repeats"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    last = planned.select(F.col("source").alias("_source"), "repeats",
                          ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("rest"))
    in_order = Window.partitionBy("source").orderBy("place", "block")
    fitting = (blocks.join(last, same).withColumn("place", _place_in_pass(F.floor("repeats")))
               .withColumn("so_far", F.sum("tokens").over(in_order)).withColumn("order", F.row_number().over(in_order))
               .where("rest > 0 AND (so_far <= rest OR (order = 1 AND repeats < 1))")
               .groupBy(F.col("source").alias("_source")).agg(F.max("place").alias("last_place")))
    return planned.join(fitting, same, "left").select("source", "weight", "repeats", "last_place")


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """Repeat documents so that sources reach their weights.

    Every document comes once per pass over its source, with all its columns and: ``pass`` (from 0), ``weight`` of the
    source, and ``position`` from 0 to 1. Reading by ``position`` mixes the sources in their weights from start to
    end, and keeps the documents of a block together. A null source is a source of its own. Null and blank texts have
    no tokens but stay with their source. Repeated rows are repeated documents. Columns named like the new ones are
    replaced.

    Only sums per source and block are shuffled: the documents meet the plan, one row per source, where they are.
    """
    docs = docs.drop("pass", "weight", "position")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    blocks = stored(docs.select("source", block.alias("block"), words.alias("tokens")).groupBy("source", "block")
                    .agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    plan = stored(plan_mixture(blocks, max_repeats, target_entropy, budget).withColumnRenamed("source", "_source"),
                  "mixing-plan")
    passes = F.sequence(F.lit(0), F.floor("repeats").cast("int"))
    read = (docs.withColumn("block", block).join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("pass", F.explode(passes)).withColumn("place", _place_in_pass(F.col("pass"))))
    due = (F.col("pass") < F.floor("repeats")) | (F.col("place") <= F.col("last_place"))
    position = F.least((F.col("pass") + F.col("place")) / F.col("repeats"), F.lit(1.0))
    return read.where(due).select(*docs.columns, "pass", "weight", position.alias("position"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of the corpus: which document is read in which pass, and where. No source is read more than twice
    as often as another, and no document is left out."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")
