import hashlib
import math

import numpy as np
import pytest

from stallworks.llm.clusters import SortedLists, clusters, clusters_job

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, vector string"


def brute_force(rows, n, rounds, seed):
    """The same clusters, comparing every vector with every centroid."""
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:n]
    centroids = [vectors[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {i: (*nearest(v)[::-1], centroids[nearest(v)[1]]) for i, v in vectors.items()}


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_clusters_match_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * spread).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    frame = spark.createDataFrame([(i, v, 0, 0, "") for i, v in rows], SCHEMA).repartition(5)
    found = {r.vec_id: r for r in clusters(frame, size=6, n=12, rounds=3, seed=9).collect()}
    expected = brute_force(rows, 12, 3, 9)
    assert {i: (r.cluster, r.distance, r.centroid) for i, r in found.items()} == expected
    assert {r.inertia for r in found.values()} == {sum(d for _, d, _ in expected.values())}
    for r in found.values():
        assert r.cluster_inertia == sum(d for k, d, _ in expected.values() if k == r.cluster)


def test_nearest_takes_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(6)
    for dims in (1, 2, 9):
        centroids = rng.integers(-3, 4, (15, dims))
        vectors = rng.integers(-5, 6, (400, dims))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = SortedLists(centroids).nearest(vectors)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    good = [0.5, -0.25]
    rows = [(1, good), (1, good), (None, [0.1, 0.1]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [math.nan, 0.0]), (7, [math.inf, 0.0]), (8, [1e30, 0.0])]
    frame = spark.createDataFrame([(i, v, 0, 0, "") for i, v in rows], SCHEMA)
    found = clusters(frame, size=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    empty = clusters(frame.limit(0), size=2)
    assert empty.count() == 0 and empty.columns == found.columns


def test_all_embeddings_get_a_cluster(spark, sf001):
    found = clusters_job(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert found.select("inertia").distinct().count() == 1 and found.where("length(centroid_sha256) = 64").count() == found.count()
