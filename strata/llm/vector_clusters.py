"""Cluster embeddings around centroids, mostly from compressed vectors (a VA-file)."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

CELLS = 256  # per dimension, so that each fills a byte
LARGEST = 1 << 26  # squared distances of larger components could exceed 64 bits


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(column: pa.BinaryArray) -> np.ndarray:
    """The cells of a batch, one vector per row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def cell_edges(least: np.ndarray, most: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Where each dimension's cells begin, and the end of the last one.  Cells
    hold about equally many values if these are normally distributed."""
    inner = np.array([NormalDist().inv_cdf(i / CELLS) for i in range(1, CELLS)])
    edges = np.rint(mean[:, None] + spread[:, None] * inner).astype(np.int64)
    return np.column_stack([least, np.clip(edges, least[:, None], most[:, None] + 1), most + 1])


def to_cells(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(own[1:-1], vectors[:, d], "right") for d, own in enumerate(edges)],
                    axis=1).astype(np.uint8)


def interval_table(centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For every dimension and cell, the least and the largest amount that it can
    add to the squared distance from each centroid.

    A vector's squared distance from the middle of all centroids is left out: it
    is the same for each, and intervals without it are far narrower."""
    middle = centroids.sum(axis=0) // len(centroids)
    at = (centroids - middle).T[:, None, :]
    ends = [at * (at - 2 * (end - middle[:, None])[:, :, None]) for end in (edges[:, :-1], edges[:, 1:] - 1)]
    return np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector from each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; equal distances take the smaller number.

    Cells give an interval of distances for every centroid.  Only where another
    interval overlaps that of the best one are the vectors themselves compared."""
    bounds = np.zeros((len(cells), table.shape[2]), np.int64)
    for dimension, amounts in enumerate(table):
        bounds += amounts[cells[:, dimension]]
    low, high = np.split(bounds, 2, axis=1)
    possible = low <= high.min(axis=1, keepdims=True)
    cluster = possible.argmax(axis=1)
    unsure = np.flatnonzero(possible.sum(axis=1) > 1)
    cluster[unsure] = distances(vectors[unsure], centroids).argmin(axis=1)
    return cluster


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = matrix(batch["vector"])
            least, most = vectors.min(axis=0), vectors.max(axis=0)
            if max(-least.min(), most.max()) >= LARGEST:
                raise ValueError(f"vector components times the scale must stay below {LARGEST}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(least)), pa.int32()), pa.array([len(vectors)] * len(least), pa.int64()),
                 pa.array(least), pa.array(most), pa.array(vectors.sum(axis=0).astype(float)),
                 pa.array((vectors.astype(float) ** 2).sum(axis=0))],
                ["dimension", "n", "least", "most", "total", "squares"])


def _with_cells(edges: np.ndarray):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = [c.tobytes() for c in to_cells(matrix(batch["vector"]), edges)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())],
                                                 ["vec_id", "vector", "cells"])
    return compress


def _moves(before: np.ndarray | None, now: np.ndarray, edges: np.ndarray):
    """How the clusters' sizes and sums change when centroids move."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [None if c is None else interval_table(c, edges) for c in (before, now)]
        change = np.zeros((len(now), now.shape[1] + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            cells, vectors = packed(batch["cells"]), matrix(batch["vector"])
            new = nearest(cells, vectors, now, tables[1])
            old = np.full(len(new), -1) if before is None else nearest(cells, vectors, before, tables[0])
            moved = old != new
            for cluster in range(len(now)):
                for sign, members in ((1, moved & (new == cluster)), (-1, moved & (old == cluster))):
                    change[cluster, 0] += sign * members.sum()
                    change[cluster, 1:] += sign * vectors[members].sum(axis=0, dtype=np.int64)
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(change[cluster, place])],
                                         ["cluster", "place", "change"])
    return compare


def _assigned(centroids: np.ndarray, edges: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = interval_table(centroids, edges)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                cluster = nearest(packed(batch["cells"]), vectors, centroids, table)
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    return assign


ASSIGNED = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 8, rounds: int = 10,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) around centroids by k-means, exactly.

    Components become the integers floor(scale * x), so sums are exact and the
    result is the same for any partitioning.  The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256.  Every round moves
    each centroid to the floor of its members' mean; one without members stays.
    Rounds end early if no vector changes its cluster, as nothing moves then.

    Each vector is stored with a code of one byte per dimension.  Tables turn the
    code into an interval of distances for each centroid, and the vector itself
    is only looked at where intervals overlap, or when it changes its cluster:
    sums are kept from round to round.  Both stand in one row, so no round
    shuffles vectors; tasks return one sum per cluster and dimension.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and the centroid, for every
    vector with ``dimensions`` components, all present and finite.  Others are
    left out.  Repeated rows count each time.  With fewer vectors than
    ``clusters``, each starts one.  Other columns are ignored.  Components of
    2^26 / scale or more raise an error, as distances might overflow.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == dimensions)).where(finite)
             .select(F.col("vec_id").cast("long"), F.transform(
                 "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    ranges = whole.select("vector").mapInArrow(
        _ranges, "dimension int, n long, least long, most long, total double, squares double")
    stats = (ranges.groupBy("dimension").agg(F.sum("n"), F.min("least"), F.max("most"), F.sum("total"), F.sum("squares"))
             .orderBy("dimension").collect())
    if not stats:
        return spark.createDataFrame([], ASSIGNED)
    _, n, least, most, total, squares = map(np.array, zip(*stats))
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
    edges = cell_edges(least, most, total / n, spread)
    coded = saved(whole.withColumn("vector", F.col("vector").cast("array<int>"))
                  .mapInArrow(_with_cells(edges), "vec_id long, vector array<int>, cells binary"), "vector-cells")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    now = np.array([r.vector for r in coded.orderBy(order, "vector").limit(clusters).select("vector").collect()], np.int64)
    before, sums = None, np.zeros((len(now), dimensions + 1), np.int64)
    for _ in range(rounds):
        moves = (coded.select("vector", "cells").mapInArrow(_moves(before, now, edges), "cluster long, place long, change long")
                 .groupBy("cluster", "place").agg(F.sum("change")).collect())
        if not moves:
            break
        for cluster, place, change in moves:
            sums[cluster, place] += change
        held = sums[:, :1]
        before, now = now, np.where(held > 0, sums[:, 1:] // np.maximum(held, 1), now)

    assigned = saved(coded.mapInArrow(_assigned(now, edges), "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, d, sum(inertia.values()), now[c].tolist()) for c, d in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
