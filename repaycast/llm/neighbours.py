"""Nearest neighbours by collision counting.

A vector is projected on random lines, and the projections on each line are sorted. A query opens a window around its
own place on every line and counts, for each vector, on how many lines it falls inside. Vectors that collide often
enough are compared exactly. Windows are widened step by step ("virtual rehashing": wider buckets without a new index)
until enough vectors have been compared.

Inner products become distances by one more coordinate, which lifts all vectors to the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repaycast.llm.common import read_corpus


@dataclass(frozen=True)
class SearchSettings:
    """Cost and recall of the search.

    ``lines``: projections per vector. ``threshold``: share of lines on which a vector must collide to be compared.
    ``compared``: windows widen until this share of the vectors (and twenty times the neighbours asked for) qualify.
    ``shard``, ``block``: vectors and queries that one task handles at a time.
    """

    lines: int = 48
    threshold: float = 0.6
    compared: float = 0.33
    shard: int = 8192
    block: int = 16384
    seed: int = 7


class CollisionIndex:
    """Sorted projections of a set of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, settings: SearchSettings):
        self.settings = settings
        self.longest = longest
        rng = np.random.default_rng(settings.seed)
        self.directions = rng.standard_normal((vectors.shape[1] + 1, settings.lines))
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        projected = np.column_stack([vectors, lift]) @ self.directions
        count, lines = projected.shape
        order = np.argsort(projected, axis=0, kind="stable")
        # The sorted lines stand one behind another, far enough apart to be searched as one.
        self.apart = 8 * (float(np.abs(projected).max()) + longest)
        self.line_starts = np.arange(lines) * self.apart
        self.places = (np.take_along_axis(projected, order, axis=0).T + self.line_starts[:, None]).ravel()
        # Where each vector stands on each line.
        self.ranks = np.empty((lines, count), np.uint16 if count < 1 << 16 else np.uint32)
        np.put_along_axis(self.ranks, order.T, np.arange(count, dtype=self.ranks.dtype)[None, :], axis=1)
        self.level = 0

    def collisions(self, centre: np.ndarray, level: int) -> np.ndarray:
        """On how many lines each vector lies in the query's window of a level."""
        width = min(self.longest * 0.5 * 1.15**level, self.apart / 4)
        count = self.ranks.shape[1]
        limits = np.concatenate([centre - width, centre + width]).reshape(2, -1) + self.line_starts
        low, high = self.places.searchsorted(limits) - np.arange(len(centre)) * count
        # Ranks below the window wrap around to large numbers.
        inside = (self.ranks - low.astype(self.ranks.dtype)[:, None]) < (high - low).astype(self.ranks.dtype)[:, None]
        return inside.view(np.uint8).sum(0, dtype=np.uint8 if len(centre) < 256 else np.int64)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with the query on enough lines, in the narrowest windows that give enough of them."""
        count, settings = self.ranks.shape[1], self.settings
        # A query's own length does not change its neighbours; at this length it is nearest to them. Windows cover
        # the whole line in the end, so every query finds enough.
        centre = (query * (self.longest / np.sqrt((query**2).sum()))) @ self.directions[:-1]
        centre = np.clip(centre, -self.apart / 8, self.apart / 8)
        enough = min(count, max(20 * wanted, int(settings.compared * count)))

        def qualified(level: int) -> np.ndarray:
            return np.flatnonzero(self.collisions(centre, level) >= settings.threshold * settings.lines)

        # Wider windows never lose a vector, so the search may start where the last one ended.
        found = qualified(self.level)
        while len(found) < enough and self.level < 60:
            self.level += 1
            found = qualified(self.level)
        while self.level > 0 and len(narrower := qualified(self.level - 1)) >= enough:
            self.level -= 1
            found = narrower
        return found


def _search(settings: SearchSettings, neighbours: int, longest: float):
    """Search one block of queries in one shard of vectors."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(vectors) and len(queries):
            ids = vectors["vec_id"].to_numpy(np.int64)
            matrix = np.array(vectors["vector"].tolist(), float)
            single = matrix.astype(np.float32)
            index = CollisionIndex(matrix, longest, settings)
            for query_id, query in zip(queries["vec_id"], queries["vector"]):
                query = np.asarray(query, float)
                near = index.candidates(query, neighbours + 1)
                near = near[ids[near] != query_id]
                if len(near) > neighbours:
                    # Single precision settles all but the closest, whose scores differ by less than its error.
                    rough = single.take(near, axis=0) @ query.astype(np.float32)
                    error = 1e-6 * len(query) * longest * np.sqrt((query**2).sum())
                    near = near[rough >= np.partition(rough, -neighbours)[-neighbours] - error]
                scores = (matrix[near] * query).sum(1)
                best = np.lexsort((ids[near], -scores))[:neighbours]
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20,
            settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The vectors with the largest inner products for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. A vector with the query's own id is not returned.
    Vectors that are null, zero or hold a null or non-finite component take no part, and vectors meet only those of
    the same number of components. Repeated vectors are all found. Queries that share an id are one query, the first of them
    in the order of their components. Other columns are ignored.

    Vectors are dealt into shards and queries into blocks of fixed size; each pair is one task's work, so memory is
    bounded, and equal vectors spread over all shards. Of every shard a query keeps only its best.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def usable(table: DataFrame) -> DataFrame:
        table = table.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        return table.where(~F.exists("vector", bad)).withColumn("length", F.sqrt(length)).where("length > 0")

    vectors = usable(vectors)
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = asked.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    count, longest = vectors.agg(F.count("*"), F.max("length")).first()
    shards = max(1, -(-count // settings.shard))
    blocks = max(1, -(-queries.count() // settings.block))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    key = ["size", "shard", "block"]
    left = vectors.select("vec_id", "vector", F.size("vector").alias("size"), dealt(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("vec_id", "vector", F.size("vector").alias("size"), every(shards).alias("shard"), dealt(blocks).alias("block"))
    found = (left.groupBy(*key).cogroup(right.groupBy(*key))
             .applyInPandas(_search(settings, neighbours, longest or 0.0), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the corpus."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)
