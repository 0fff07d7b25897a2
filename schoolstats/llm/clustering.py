"""Group vectors around centroids, with distances to fixed pivots to skip most work.

The vectors that start the clusters are also the pivots. Every vector's distances to
them are computed once and stored beside it (a LAESA pivot table). In each round a
centroid's distances to the same pivots are a lower bound, by the triangle
inequality, on its distance to every vector; only centroids that the bound can't rule
out get an exact distance, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.session import checkpoint_dir

# Components are held within this bound, so that a squared distance fits a long.
LARGEST = 2 ** 27
# Rounding of square roots can't rule out a centroid that is as near as the best.
_SLACK = 1e-12

_RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
           "centroid_sha256 string")


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Components as whole numbers: the floor of ``scale`` times each."""
    scaled = F.transform(embedding, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return scaled.cast("array<int>")


def usable(embedding: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, each a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(embedding) == size) & finite, F.lit(False))


def _matrix(column: pa.Array, size: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, size)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to the row beside it."""
    gap = vectors - others
    return np.einsum("ij,ij->i", gap, gap)


def _measure(pivots: np.ndarray) -> Callable:
    """Adds each vector's distances to the pivots."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), pivots.shape[1], np.int64)
            table = np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))
            lists = pa.ListArray.from_arrays(
                np.arange(0, table.size + 1, len(pivots), dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists],
                                             ["vec_id", "vector", "table"])
    return measure


def nearest(vectors: np.ndarray, table: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (the first of those equally near), its squared
    distance, and how many exact distances were needed."""
    bound = np.zeros((len(vectors), len(centroids)))
    for p, pivot in enumerate(pivots):
        gaps = np.sqrt(squared_distances(centroids, pivot))
        ours = table[:, p, None]
        np.maximum(bound, np.abs(ours - gaps) - (ours + gaps) * _SLACK, out=bound)
    rows = np.arange(len(vectors))
    guess = bound.argmin(axis=1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[rows, guess] = squared_distances(vectors, centroids[guess])
    open_ = bound <= np.sqrt(found[rows, guess])[:, None] * (1 + _SLACK)
    open_[rows, guess] = False
    row, centroid = np.nonzero(open_)
    found[row, centroid] = squared_distances(vectors[row], centroids[centroid])
    chosen = found.argmin(axis=1)
    return chosen, found[rows, chosen], len(rows) + len(row)


def _assigned(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, centroids: np.ndarray):
    for batch in batches:
        vectors = _matrix(batch.column(1), pivots.shape[1], np.int64)
        table = _matrix(batch.column(2), len(pivots), np.float64)
        chosen, distance, _ = nearest(vectors, table, pivots, centroids)
        yield batch.column(0), vectors, chosen, distance


def _add_up(pivots: np.ndarray, centroids: np.ndarray) -> Callable:
    """Each task's totals: (cluster, part, total) with the sum of every component, then
    the number of vectors and the sum of their distances."""
    size = pivots.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), size + 2), dtype=object)
        for _, vectors, chosen, distance in _assigned(batches, pivots, centroids):
            for cluster in np.unique(chosen):
                ours = chosen == cluster
                far = distance[ours]
                totals[cluster, :size] += vectors[ours].sum(axis=0).astype(object)
                totals[cluster, size] += len(far)
                totals[cluster, size + 1] += (int((far >> 32).sum()) << 32) + int((far & 0xFFFFFFFF).sum())
        cluster, part = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(part, pa.int32()),
             pa.array([str(t) for t in totals[cluster, part]], pa.string())], ["cluster", "part", "total"])
    return add_up


def _round(measured: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Totals of every cluster: one row per centroid, whatever the number of vectors."""
    sums = (measured.mapInArrow(_add_up(pivots, centroids), "cluster int, part int, total string")
            .groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    totals = np.zeros((len(centroids), pivots.shape[1] + 2), dtype=object)
    for row in sums.collect():
        totals[row.cluster, row.part] = int(row.total)
    return totals


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster of every vector of ``vectors`` (vec_id, embedding).

    Rows: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), the
    distances squared. Clusters start at the vectors whose id has the smallest salted
    hash. Each round gives every vector to its nearest centroid (of those equally near,
    the first) and moves the centroid to the floor of the mean; a centroid without
    vectors stays. Only the centroids and their totals reach the driver.

    Vectors of another size, or with a missing or infinite component, are left out.
    Components beyond two million are held at that. Rows that repeat an id are rows of
    their own. With fewer vectors than clusters, each starts one; none give no rows.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    kept = (vectors.where(usable(F.col("embedding"), size))
            .select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("vector")))
    salted = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(salted.asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        return spark.createDataFrame([], _RESULT)
    pivots = np.array([row.vector for row in start], dtype=np.int64)
    measured = kept.mapInArrow(_measure(pivots), "vec_id long, vector array<int>, table array<double>"
                               ).checkpoint()
    centroids = pivots
    for _ in range(rounds):
        totals = _round(measured, pivots, centroids)
        centroids = np.array([[int(t) // row[size] for t in row[:size]] if row[size] else old
                              for row, old in zip(totals, centroids.tolist())], dtype=np.int64)
    inertia = _round(measured, pivots, centroids)[:, size + 1]
    return measured.mapInArrow(_label(pivots, centroids, inertia), _RESULT)


def _label(pivots: np.ndarray, centroids: np.ndarray, inertia: np.ndarray) -> Callable:
    longest = 2 ** 63 - 1
    own = np.array([min(int(i), longest) for i in inertia], dtype=np.int64)
    total = min(int(inertia.sum()), longest)
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
                      for c in centroids.tolist()], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, distance in _assigned(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(chosen, pa.int32()), pa.array(distance), pa.array(own[chosen]),
                 pa.array(np.full(len(chosen), total)), pa.array(names[chosen], pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])
    return label
