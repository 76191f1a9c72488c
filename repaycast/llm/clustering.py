"""Clustering vectors around centroids, with a vantage-point tree over the centroids.

Vectors become integers, so every distance and every mean is exact and a rerun gives the same clusters. Each round
builds a tree over the current centroids and broadcasts it; its size depends on the number of clusters only. Every
vector then searches the tree best first: it opens the part with the smallest possible distance, and stops once no part
left can hold a centroid as near as the best one found. Parts that could hold one at equal distance are still opened,
so ties always go to the smaller cluster number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import read_corpus, stored

#: Scaled components beyond this size could overflow a squared distance of up to 512 components.
LARGEST = 2**26
#: A task searches for this many vectors at a time.
STEP = 4096


class VantagePointTree:
    """Centroids in nested shells around vantage points.

    Node ``i`` holds the centroids ``members[i]`` to compare. An inner node holds only its vantage point, and
    ``children[i]`` lists ``(child, nearest, farthest)``: the range of distances from the vantage point to all
    centroids below that child.
    """

    def __init__(self, centroids: np.ndarray, leaf: int = 3):
        self.centroids = centroids
        self.members: list[list[int]] = []
        self.children: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            # Large trees get larger leaves, which keeps the nodes below a few hundred.
            self._build(list(range(len(centroids))), max(leaf, len(centroids) // 64))

    def _build(self, members: list[int], leaf: int) -> int:
        node = len(self.members)
        self.members.append(members)
        self.children.append([])
        if len(members) > leaf:
            vantage, others = members[0], np.array(members[1:])
            away = np.sqrt(((self.centroids[others] - self.centroids[vantage])**2).sum(1))
            order = np.argsort(away, kind="stable")
            self.members[node] = [vantage]
            for part in np.array_split(order, 2):
                child = self._build(others[np.sort(part)].tolist(), leaf)
                self.children[node].append((child, away[part].min(), away[part].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared distance to it."""
        rows = np.arange(len(vectors))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        # The least distance that each vector can have to the centroids of each node it may still open.
        bound = np.full((len(vectors), len(self.members)), np.inf)
        bound[:, 0] = 0
        while len(rows):
            node = bound[rows, :].argmin(1)
            # The slack covers the rounding of square roots: a part at equal distance is never skipped.
            open_ = bound[rows, node] <= np.sqrt(best[rows]) * (1 + 1e-9) + 1e-9
            rows, node = rows[open_], node[open_]
            for number in np.unique(node):
                here = rows[node == number]
                for centroid in self.members[number]:
                    away = vectors[here] - self.centroids[centroid]
                    squared = np.einsum("ij,ij->i", away, away)
                    nearer = (squared < best[here]) | ((squared == best[here]) & (centroid < cluster[here]))
                    best[here[nearer]] = squared[nearer]
                    cluster[here[nearer]] = centroid
                for child, nearest, farthest in self.children[number]:
                    distance = np.sqrt(squared)
                    gap = np.maximum(nearest - distance, distance - farthest)
                    bound[here, child] = np.maximum(gap, bound[here, number])
                bound[here, number] = np.inf
        return cluster, best


def _batches(tree, batches: Iterator[pa.RecordBatch]):
    """Ids, vectors, clusters and distances, for a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            part = batch.slice(start, STEP)
            vectors = part["vector"].flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)
            yield part["vec_id"], vectors, *tree.value.nearest(vectors)


def _sums(tree):
    """Count and sum of the vectors near each centroid: one row per cluster and component for a whole task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, size = tree.value.centroids.shape
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for _, vectors, cluster, _ in _batches(tree, batches):
            counts += np.bincount(cluster, minlength=clusters)
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, size).astype(np.int32), "component": np.tile(np.arange(size, dtype=np.int32), len(used)),
            "members": np.repeat(counts[used], size), "total": sums[used].ravel()})

    return run


def _assignments(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _batches(tree, batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return run


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """The usable vectors, each component as ``floor(scale * x)``: columns ``vec_id`` and ``vector``."""
    values = F.col("embedding").cast("array<double>")
    # A null component makes the test null, which drops the vector as well.
    usable = F.forall(values, lambda x: F.abs(x * scale) <= LARGEST)
    return (vectors.where((F.size("embedding") == components) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``. The first centroids are the vectors whose ids have the smallest SHA-256
    of ``seed:vec_id``; each round moves every centroid to the mean of its vectors, rounded down. A centroid without
    vectors stays.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared, in scaled units), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null if beyond a long), and ``centroid``.

    Vectors take no part if they are null, of another length than ``components``, or hold a component that is null, not
    finite or beyond ``LARGEST / scale``. Repeated rows all count. A vector without an id is assigned but is never a
    first centroid. With fewer vectors than clusters, there are as many clusters as vectors; none give no rows. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, components, scale), "clustering-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id IS NOT NULL").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        tree = spark.sparkContext.broadcast(VantagePointTree(centroids))
        sums = points.mapInArrow(_sums(tree), "cluster int, component int, members long, total long")
        moved = sums.groupBy("cluster", "component").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
        # As many rows as the centroids have components, whatever the number of vectors.
        new = moved.toPandas()
        centroids = centroids.copy()
        centroids[new["cluster"], new["component"]] = new["total"] // new["members"]
        tree.unpersist()
    tree = spark.sparkContext.broadcast(VantagePointTree(centroids))
    schema = "vec_id long, cluster int, distance long"
    assigned = stored((points if first else points.limit(0)).mapInArrow(_assignments(tree), schema), "clustering-result")
    found = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()
    total = sum(row.d for row in found)
    as_long = lambda number: int(number) if number < 2**63 else None
    table = spark.createDataFrame(
        [(row.cluster, as_long(row.d), as_long(total), centroids[row.cluster].tolist()) for row in found],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every vector of the corpus, with a fingerprint of the cluster's centroid."""
    found = cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
