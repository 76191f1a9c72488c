"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repaycast.llm.common import lookup_skewed, stored


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``low``: the smallest of a node and all its neighbours, for rows ``(node, neighbour)``.

    The smallest member of a large component is a neighbour of all others, so its rows are spread over the tasks.
    """
    lowest = pairs.groupBy("node").agg(F.min("neighbour").alias("low"), F.count("*").alias("weight"))
    return lookup_skewed(pairs, lowest, "node").withColumn("low", F.least("node", "low"))


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    pairs = links.unionByName(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    return _with_smallest(pairs).where("neighbour > node").select(F.col("neighbour").alias("node"),
                                                                  F.col("low").alias("neighbour")).distinct()


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    known = _with_smallest(links)
    pairs = known.select("neighbour", "low").unionByName(known.select(F.col("node").alias("neighbour"), "low"))
    return pairs.where("neighbour <> low").select(F.col("neighbour").alias("node"),
                                                  F.col("low").alias("neighbour")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("node", "neighbour").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node that has a link to another.

    ``links`` has columns ``src`` and ``dst``; direction, repeats, loops and rows with a null do not matter. Returns
    ``node`` and ``component``. Two steps alternate until the links no longer change: nodes pass their smallest
    neighbour up, then down. The rounds needed grow with the logarithm of the longest chain. Each round is stored, so
    neither lineage nor driver memory grows.
    """
    edges = stored(links.where("src <> dst").select(F.greatest("src", "dst").alias("node"),
                                                    F.least("src", "dst").alias("neighbour")).distinct(), "components")
    before, now = None, _digest(edges)
    while now[0] and now != before:
        edges = stored(_smaller_neighbours(_larger_neighbours(edges)), "components")
        before, now = now, _digest(edges)
    roots = edges.select(F.col("neighbour").alias("node"), F.col("neighbour").alias("component")).distinct()
    return edges.select("node", F.col("neighbour").alias("component")).unionByName(roots)
