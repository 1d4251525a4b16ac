"""K-means clusters of embeddings, exact to the last bit.

Components become integers, so sums, means and distances don't depend on the
order in which Spark adds them up.  The nearest centroid is found by the threshold
algorithm: every dimension keeps its centroids in a sorted list, which is walked
outward from the vector's own value.  A centroid that comes up is compared in full.
All others are at least as far as the lists have been walked, so the search stops
once the squares of these distances add up to more than the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize

CLUSTERS = 40
ROUNDS = 5
SCALE = 256  # steps that a component of 1.0 is divided into
MOST = 1 << 26  # of a component, in steps: distances then fit 64 bits
BATCH = 4096  # vectors searched together
_FAR = np.iinfo(np.int64).max >> 1


def integer_vectors(embeddings: DataFrame, size: int = 64) -> DataFrame:
    """``vec_id`` and ``vector`` of ``embeddings(vec_id, embedding)``: each component
    as the integer below its ``SCALE`` fold.

    Vectors that are null, of another size, or hold a component that is null,
    not finite or beyond ``MOST`` are left out.  Repeated rows are kept."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MOST)
    fits = (F.size("embedding") == size) & F.forall(scaled, usable)
    return embeddings.where(fits).select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector"))


class SortedLists:
    """The centroids' components, sorted within each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        edge = np.full((centroids.shape[1], 1), _FAR)
        self.values = np.hstack([-edge, np.sort(centroids, axis=0).T, edge])  # walks end at values that are never reached

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smallest number of equally near
        ones, and its squared distance."""
        n, k = len(vectors), len(self.centroids)
        dims = np.arange(vectors.shape[1])
        above = np.stack([np.searchsorted(v[1:-1], x) for v, x in zip(self.values, vectors.T)], axis=1) + 1
        below = above - 1
        distances = np.full((n, k), _FAR)
        active = np.arange(n)
        while len(active):
            x, low, high = vectors[active], below[active], above[active]
            down, up = x - self.values[dims, low], self.values[dims, high] - x
            unseen = (distances[active] == _FAR).any(axis=1)  # or its lists may be at their ends
            going = unseen & ((np.minimum(down, up) ** 2).sum(axis=1) <= distances[active].min(axis=1))
            active, lower, low, high = active[going], (down <= up)[going], low[going], high[going]
            come_up = np.zeros((len(active), k), bool)
            np.put_along_axis(come_up, self.order[dims, np.where(lower, low, high) - 1], True, axis=1)
            row, centroid = np.nonzero(come_up & (distances[active] == _FAR))
            distances[active[row], centroid] = ((vectors[active[row]] - self.centroids[centroid]) ** 2).sum(axis=1)
            below[active], above[active] = low - lower, high + ~lower
        found = distances.argmin(axis=1)
        return found, distances[np.arange(n), found]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, up to ``BATCH`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part.column("vec_id"), part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids)
        for ids, found in _batches(batches):
            cluster, distance = lists.nearest(found)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after their vectors' means, rounded down; one without vectors
    stays.  Every task adds up its own vectors, so only sums are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, found in _batches(batches):
            cluster, _ = lists.nearest(found)
            np.add.at(sums, cluster, found)
            counts += np.bincount(cluster, minlength=len(counts))
        there = np.flatnonzero(counts)
        columns = [pa.array(there, pa.int32()), pa.array(counts[there]), pa.array(list(sums[there]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("dim", "part"))
    mean = F.expr("sum(part) div sum(n) - if(sum(part) % sum(n) < 0, 1, 0)")  # div rounds towards 0
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dim").agg(mean.alias("mean")).collect():  # a number for each component of a centroid
        moved[row.cluster, row.dim] = row.mean
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in their order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


def clusters(embeddings: DataFrame, size: int = 64, n: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector (see
    ``integer_vectors``), the distances added up over its cluster
    (``cluster_inertia``) and over all (``inertia``), and its final ``centroid``.

    With fewer vectors than ``n``, each begins a cluster.  Of equal vectors that begin
    clusters, all but the first stay without members.  Vectors without an id are
    clustered like others, but begin a cluster only where ids run out."""
    spark = embeddings.sparkSession
    vectors = materialize(spark, integer_vectors(embeddings, size))
    centroids = first_centroids(vectors, n, seed)
    if not len(centroids):
        empty = F.lit(None)
        return vectors.select("vec_id", *(empty.cast(t).alias(c) for c, t in _COLUMNS.items()))
    for _ in range(rounds):
        centroids = means(vectors, centroids)
    assigned = materialize(spark, assign(vectors, centroids))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance").alias("inertia"))
    final = spark.createDataFrame([(k, c) for k, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    named = final.join(inertia, "cluster").join(F.broadcast(whole))  # a row for each cluster
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", *_COLUMNS)


_COLUMNS = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid": "array<long>"}


def vector_digest(vector: Column) -> Column:
    """The SHA-256 of a vector's integers, with commas between them."""
    return F.sha2(F.array_join(vector.cast("array<string>"), ","), 256)


def clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    found = clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", vector_digest(F.col("centroid"))).drop("centroid")
