"""Centroid clusters against a plain loop over all centroids, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from schoolstats.llm.clustering import cluster_vectors, nearest, squared_distances

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string"


def plain_clusters(rows, clusters, rounds, size, scale):
    """Every vector compared with every centroid, in Python's whole numbers."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def assign():
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            yield i, v, distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        given = list(assign())
        for c in range(len(centroids)):
            ours = [v for _, v, g, _ in given if g == c]
            if ours:
                centroids[c] = [sum(x) // len(ours) for x in zip(*ours)]
    final = list(assign())
    total = sum(d for *_, d in final)
    return sorted((i, g, d, sum(e for *_, h, e in final if h == g), total,
                   hashlib.sha256(",".join(map(str, centroids[g])).encode()).hexdigest())
                  for i, _, g, d in final)


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(4)], "x", "y") for i in range(300)]
    rows += [(i, rows[0][1], None, None) for i in range(300, 360)]
    rows += [(400, None, "x", "y"), (401, [], "x", "y"), (402, [1.0, None, 0.0, 0.0], "x", "y"),
             (403, [math.nan, 0.0, 0.0, 0.0], "x", "y"), (404, [math.inf, 0.0, 0.0, 0.0], "x", "y"),
             (405, [0.0] * 5, "x", "y"), (406, [1e6, -1e6, 0.0, 0.0], "x", "y"), (0, [9.0] * 4, "x", "y"),
             (0, rows[0][1], "x", "y")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = cluster_vectors(table, clusters=7, rounds=3, size=4)
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(rows, 7, 3, 4, 64)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, -0.5], "x", "y"), (2, [0.5, -0.5], "x", "y"), (3, [-0.01, 0.0], None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = cluster_vectors(table, clusters=16, size=2)
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(rows, 16, 3, 2, 64)
    none = cluster_vectors(table.limit(0), size=2)
    assert none.columns == got.columns and none.isEmpty()


def test_pivots_spare_distances():
    rng = np.random.default_rng(2)
    middles = rng.integers(-500, 500, (16, 64))
    vectors = np.repeat(middles, 50, axis=0) + rng.integers(-20, 20, (800, 64))
    pivots, centroids = vectors[::50], middles
    table = np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))
    chosen, distance, computed = nearest(vectors, table, pivots, centroids)
    every = np.stack([squared_distances(vectors, c) for c in centroids], axis=1)
    assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < every.size / 8
