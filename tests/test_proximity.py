"""Links between near points join the same groups as all near pairs do."""

import random

from pyspark.sql import functions as F

from schoolstats.operators import geo
from schoolstats.operators.graph import connected_components
from schoolstats.session import checkpoint_dir


def groups(points, links):
    nodes = points.select(F.col("school_id").alias("node"))
    return {tuple(r) for r in connected_components(nodes, links).collect()}


def test_a_dense_town_has_few_links(spark):
    checkpoint_dir(spark)
    rng = random.Random(6)
    towns = [(12.9, 77.6, 300, 0.01), (12.95, 77.6, 60, 0.03), (0.0, 179.999, 40, 0.02), (89.99, 10.0, 30, 0.01)]
    rows, number = [], 0
    for lat, lon, count, spread in towns:
        for _ in range(count):
            number += 1
            east = lon + rng.gauss(0, spread)
            rows.append((number, lat + rng.gauss(0, spread) * (lat < 80), east - 360 * (east > 180)))
    rows += [(1, 13.2, 77.6), (500, 50.0, 50.0)]
    points = spark.createDataFrame(rows, "school_id long, lat double, lon double")
    links = geo.proximity_links(points)
    pairs = geo.within_radius(points).select(F.col("school_id").alias("src"), F.col("other_school_id").alias("dst"))
    assert groups(points, links) == groups(points, pairs)
    dense = links.where("src <= 300 and dst <= 300").count()
    assert dense < 2 * 300 < pairs.where("src <= 300").count() / 20


def test_long_chains_keep_plans_small(spark):
    nodes = [n * 7919 % 1009 for n in range(1, 41)]
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    known = spark.createDataFrame([(n,) for n in [*nodes, 2000]], "node long")
    labels = connected_components(known, chain)
    assert {tuple(r) for r in labels.collect()} == {(n, min(nodes)) for n in nodes} | {(2000, 2000)}
    # Planning costs as much as the estimated size has digits.
    assert len(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 12
