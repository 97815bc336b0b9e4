"""Centroid clustering that rescans only vectors whose cluster may have changed.

For every vector the gap between its nearest and its second nearest centroid is
known.  Centroids that move use gaps up: each cluster adds up how far its own
centroid and the fastest other one have moved, and a vector can only change
sides once that sum reaches its gap.  A vector keeps its gap plus the sum at
that time, so the key never changes and the keys of a cluster form a heap: those
that the sum has reached are popped and compared with all centroids again.

The heaps lie on disk.  Each pass writes only popped vectors, sorted by key, and
a vector's last row counts.  A pass reads rows whose key lies between the last
sum and the new one, which file statistics find without reading the others.
Centroids follow from running totals, to which only vectors that changed sides
add.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masteraudit.llm.nearest import whole_components
from masteraudit.llm.shared import written
from masteraudit.llm.vectors import one_per_id

# Against rounding in square roots, as a share of the distances: gaps count for less, movements for more.
SLACK = 1e-9
PLACED = "id long, vector binary, was int, cluster int, key double"


def of_cluster(values: Sequence, cluster: str = "cluster") -> Column:
    """The value that belongs to a row's cluster."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(cluster))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact for whole components: no sum comes near the limit of a double."""
    return (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def matrix_of(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, length)


def placed(rows: DataFrame, centroids: np.ndarray, used: np.ndarray, label: str) -> DataFrame:
    """Rows of ``id``, ``vector`` and ``was`` with their nearest centroid and new key, written in order of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = squared_distances(matrix_of(batch.column("vector"), centroids.shape[1]), centroids)
            cluster = far.argmin(axis=1)  # of several, the smallest number
            near = np.sqrt(far[np.arange(len(far)), cluster])
            far[np.arange(len(far)), cluster] = np.inf
            second = np.sqrt(far.min(axis=1))
            gap = np.where(np.isinf(second), np.inf, second - near - SLACK * (1 + np.where(np.isinf(second), 0, second)))
            columns = [*batch.columns, pa.array(cluster, pa.int32()), pa.array(used[cluster] + gap)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "was", "cluster", "key"])

    return written(rows.select("id", "vector", "was").mapInArrow(run, PLACED).sortWithinPartitions("key"), label)


def add_moves(rows: DataFrame, counts: np.ndarray, sums: np.ndarray) -> None:
    """Bring the clusters' sizes and component sums up to date with vectors that changed sides."""
    clusters, length = sums.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((clusters, length + 1), np.int64)
        for batch in batches:
            vectors = matrix_of(batch.column("vector"), length).astype(np.int64)
            vectors = np.hstack([vectors, np.ones((len(vectors), 1), np.int64)])
            was = batch.column("was").fill_null(-1).to_numpy(zero_copy_only=False)
            np.add.at(change, batch.column("cluster").to_numpy(), vectors)
            np.subtract.at(change, was[was >= 0], vectors[was >= 0])
        cluster, place = np.nonzero(change)
        columns = [pa.array(x, pa.int64()) for x in (cluster, place, change[cluster, place])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "change"])

    moved = rows.where("was is null or was != cluster").mapInArrow(run, "cluster long, place long, change long")
    for row in moved.groupBy("cluster", "place").agg(F.sum("change").alias("change")).collect():
        if row.place == length:
            counts[row.cluster] += row.change
        else:
            sums[row.cluster, row.place] += row.change


def clustered(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    length: int = 64,
    scale: float = 256.0,
    seed: int = 2,
    vec_id: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Every vector's ``cluster`` and squared ``distance``, sums of these distances, and the centroid's hash.

    Components are multiplied by ``scale`` and rounded down, and centroids are
    rounded down too, so results are exact for scaled components of up to a
    million.  The first centroids are the vectors with the smallest hashes of
    ``seed`` and id; ties go to the smaller cluster number, and a cluster that
    loses all vectors stays where it is.  Left out are rows without an id and
    vectors of another length or with null or non-finite components.  Repeated
    ids count as one vector.  Other columns are ignored.
    """
    known = one_per_id(vectors, vec_id, column).where(F.size(column) == length)
    rows = written(whole_components(known, vec_id, column, scale), "whole-vectors").withColumn("was", F.lit(None).cast("int"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [np.frombuffer(r.vector) for r in rows.orderBy(order).limit(clusters).select("vector").collect()]
    centroids = np.stack(first) if first else np.zeros((1, length))
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    used = np.zeros(len(centroids))
    # Every pass's rows that still are their vectors' last.
    heaps = [placed(rows, centroids, used, "cluster-heap")]
    for _ in range(rounds):
        add_moves(heaps[-1], counts, sums)
        held = counts > 0
        new = centroids.copy()
        new[held] = sums[held] // counts[held, None]
        moved = np.sqrt(((new - centroids) ** 2).sum(axis=1)) * (1 + SLACK)
        if not moved.any():
            break
        others = np.array([np.delete(moved, c).max(initial=0) for c in range(len(moved))])
        centroids, used = new, used + moved + others
        due = (F.col("key") <= float(used.max())) & (F.col("key") <= of_cluster(used.tolist()))
        popped = reduce(DataFrame.unionByName, [heap.where(due) for heap in heaps])
        again = placed(popped.select("id", "vector", F.col("cluster").alias("was")), centroids, used, "cluster-heap")
        heaps = [heap.where(F.col("key") > of_cluster(used.tolist())) for heap in heaps] + [again]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix_of(batch.column("vector"), length) - centroids[batch.column("cluster").to_numpy()]
            distance = pa.array((away**2).sum(axis=1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), distance], ["id", "cluster", "distance"])

    last = reduce(DataFrame.unionByName, heaps).select("id", "vector", "cluster")
    found = written(last.mapInArrow(measure, "id long, cluster int, distance long"), "clusters")
    inertia = [0] * len(centroids)
    for row in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect():
        inertia[row.cluster] = row.sum
    hashes = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    return found.select(
        F.col("id").alias(vec_id),
        "cluster",
        "distance",
        of_cluster(inertia).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster(hashes).alias("centroid_sha256"),
    )
