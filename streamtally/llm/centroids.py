"""Clusters of vectors around centroids, in exact integer arithmetic.

Components are scaled and floored to integers, so a vector's nearest centroid,
every distance and every new centroid are the same on any cluster. The nearest
centroid is searched in the order of component means: centroids are sorted by
mean, the scan starts at the vector's own mean and goes outwards. For vectors
of n components with means m and deviations v (both times n), n times the
squared distance is at least (m1 - m2)^2 + (v1 - v2)^2. The first term ends
the scan, both together skip a centroid, and only what is left is compared
component by component.

A round reads the vectors once. Its tasks send sums per centroid, so what the
caller's process gets depends on the number of centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import saved
from streamtally.llm.vectors import matrices, usable

# Largest size of a scaled component, for which all sums of up to 1,024 components fit 64 bits.
LARGEST = 2**20
_FAR = 2**52


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", length: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """One row per vector: its cluster and squared distance, with totals of the cluster and of all.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. A round moves each centroid to the floored mean of its
    vectors; one without vectors stays. Of equally near centroids the one with
    the smaller number wins. Fewer vectors than ``clusters`` give as many
    centroids as vectors.

    Left out are null vectors, those of another length than ``length``, and
    those holding a null, a non-finite number or a component beyond ``LARGEST``
    once scaled. Rows without an id take part but never start a cluster while
    others can; repeated rows each count. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    fits = F.forall(vector, lambda x: F.abs(x * scale) < LARGEST)
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("int"))
    vectors = saved(table.where((F.size(vector_col) == length) & usable(vector) & fits)
                    .select(F.col(id_col).alias("vec_id"), scaled.alias("vector")), "centroid-vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(start.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, length)
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    assigned = saved(vectors.mapInArrow(_assign(centroids), _with_id(vectors, "cluster int, distance long")), "centroid-clusters")
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = totals.agg(F.sum("cluster_inertia")).first()[0]
    digests = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    named = totals.join(table.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # At most one row per centroid.
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256")


def _with_id(vectors: DataFrame, columns: str) -> str:
    return f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {columns}"


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without any stays."""
    k, length = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        sums, counts = np.zeros((k, length), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, matrix in matrices(batch):
                cluster, _ = nearest(matrix.astype(np.int64))
                counts += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, matrix)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
              .agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect())
    moved = centroids.copy()
    for row in totals:
        moved[row["cluster"], row["at"]] = row["total"] // row["n"]
    return moved


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            for rows, matrix in matrices(batch):
                cluster, distance = nearest(matrix.astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return assign


class NearestCentroid:
    """Exact search of the nearest centroid by mean and deviation, for many vectors at a time."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.means, self.deviations = _moments(self.centroids)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) of each row of integers."""
        k, length = self.centroids.shape
        means, deviations = _moments(vectors)
        best, number = np.full(len(vectors), _FAR), np.full(len(vectors), k)
        above = np.searchsorted(self.means, means)
        below = above - 1
        live = np.arange(len(vectors))
        while len(live):
            down, up = below[live], above[live]
            gap_down = np.where(down >= 0, means[live] - self.means[down], _FAR)
            gap_up = np.where(up < k, self.means[np.minimum(up, k - 1)] - means[live], _FAR)
            at = np.where(gap_down <= gap_up, down, up)
            gap = np.minimum(gap_down, gap_up)
            # No centroid further out can be as near as the best one so far.
            reached = (gap < _FAR) & (np.where(gap < _FAR, gap, 0) ** 2 <= length * best[live])
            live, at, gap = live[reached], at[reached], gap[reached]
            below[live] -= at == below[live]
            above[live] += at == above[live]
            # Deviations are rounded, so the bound is taken a little lower.
            bound = gap.astype(float) ** 2 + (deviations[live] - self.deviations[at]) ** 2
            near = bound * (1 - 1e-9) - 1 <= length * best[live]
            rows, at = live[near], at[near]
            distance = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (self.number[at] < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], self.number[at[better]]
        return number, best


def _moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the components of each row, both times their number."""
    sums = rows.sum(axis=1)
    return sums, np.sqrt((rows.shape[1] * (rows * rows).sum(axis=1) - sums * sums).astype(float))
