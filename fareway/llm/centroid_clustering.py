"""Exact k-means on integer vectors with a table of distances to fixed pivots.

The distance of every vector to every pivot is measured once and stored. In each round the
distances between pivots and centroids then bound those between vectors and centroids from
below: |d(vector, pivot) - d(centroid, pivot)| <= d(vector, centroid). Only centroids whose
bound does not exceed the distance to the most promising one are measured, in exact integers.
The pivots are the first centroids, so in the first round the bounds are the distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.integer_vectors import as_integers, is_usable, nearest_of, total_over_tasks
from fareway.llm.storage import stored

# Roots and differences of distances are inexact by less than this.
SLACK = 1e-5


def squares(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances between all vectors (rows) and all points (columns)."""
    return np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)


def assign(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on ties, and the squared distance."""
    between = np.sqrt(squares(pivots, centroids))
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot, known in enumerate(np.sqrt(to_pivots).T):
        np.maximum(bound, np.abs(known[:, None] - between[pivot]), out=bound)
    promising = ((vectors - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, columns = np.nonzero(np.maximum(bound - SLACK, 0) ** 2 <= promising[:, None])
    return nearest_of(rows, columns, ((vectors[rows] - centroids[columns]) ** 2).sum(axis=1))


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, scale: int = 64, dimension: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Clusters and centroids: rows of vec_id, cluster, distance, cluster_inertia and inertia; one row of integers per centroid.

    A component x counts as the integer floor(scale * x). The first centroids are the vectors
    with the smallest SHA-256 of '1:<id>'; each round assigns all vectors and moves every
    centroid that has any to the floor of their mean. Distances are squared; inertia is their
    sum over a cluster or over all. Vectors that are null, of another dimension or hold null,
    NaN or infinite components are left out. Repeated rows count each time; with fewer vectors
    than clusters each one starts a cluster; no vectors give no rows; other columns are ignored.
    """
    kept = vectors.where(is_usable(vector_col, dimension)).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(n_clusters).select("vector").toArrow()["vector"].combine_chunks()
    pivots = centroids = as_integers(first, scale).reshape(-1, dimension)
    id_type = kept.schema["vec_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = as_integers(batch.column("vector"), scale)
                lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], "i4"), x.ravel())
                         for x in (rows.astype("i4"), squares(rows, pivots))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *lists], ["vec_id", "vector", "to_pivots"])

    table = stored(kept.mapInArrow(measured, f"vec_id {id_type}, vector array<int>, to_pivots array<long>"), "pivot-distances")

    def nearest(batch: pa.RecordBatch, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, to_pivots = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("vector", "to_pivots"))
        return rows.astype("i8"), *assign(rows.astype("i8"), to_pivots, pivots, points)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        """Per cluster the sum of its vectors, followed by their number."""
        rows, cluster, _ = nearest(batch, centroids)
        members = [rows[cluster == c] for c in range(len(centroids))]
        return np.array([[*m.sum(axis=0), len(m)] for m in members])

    for _ in range(rounds if len(pivots) else 0):
        totals = total_over_tasks(table, sums, (len(pivots), dimension + 1))
        n = totals[:, -1:]
        centroids = np.where(n > 0, totals[:, :-1] // np.maximum(n, 1), centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = nearest(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype("i4")), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    by_cluster = F.array(*[F.lit(inertia.get(c, 0)) for c in range(len(centroids))]).cast("array<long>")
    return found.withColumns({"cluster_inertia": by_cluster[F.col("cluster")],
                              "inertia": F.lit(sum(inertia.values())).cast("long")}), centroids
