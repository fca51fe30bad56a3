"""Clusters of compressed vectors against plain k-means on whole numbers."""

import hashlib
import math
import random

import pytest

from strata.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, cells int"


def plain_clusters(rows, k, rounds, dimensions, seed=3):
    kept = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [tuple(sum(x) // len(groups[c]) for x in zip(*groups[c])) if c in groups else centroids[c]
                     for c in range(len(centroids))]
    found = [(i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in kept]
    return sorted(((i, c, d, sum(e for _, o, e in found if o == c), sum(e for *_, e in found), list(centroids[c]))
                   for i, c, d in found), key=repr)


@pytest.mark.parametrize("dimensions", [3, 8])
def test_clusters_equal_plain_k_means(spark, dimensions):
    rng = random.Random(dimensions)
    numbers = lambda: [rng.choice([0.0, -0.25, rng.gauss(0, 0.2), rng.gauss(1, 0.1)]) for _ in range(dimensions)]
    odd = [None, [], [0.5], [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions]
    rows = [(i, v, "own", 0) for i, v in enumerate([numbers() for _ in range(300)] + odd)]
    rows += [rows[3]] * 40 + [(None, rows[5][1], None, None)]  # one vector many times
    got = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), dimensions, 5, 4)
    # Single precision is exact for what the rows hold once read back.
    read = [(r.vec_id, r.embedding) for r in spark.createDataFrame(rows, SCHEMA).collect()]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_clusters(read, 5, 4, dimensions)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5], "", 0), (2, [0.5, 0.5], "", 0)], SCHEMA)
    assert [(r.cluster, r.distance) for r in vector_clusters.cluster_vectors(one, 2).collect()] == [(0, 0)] * 2
    assert vector_clusters.cluster_vectors(one, 64).count() == 0
    assert vector_clusters.cluster_vectors(one.limit(0), 2).count() == 0


def test_too_large_components_raise(spark):
    with pytest.raises(Exception, match="must stay below"):
        vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0], "", 0)], SCHEMA), 2)
