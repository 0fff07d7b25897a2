"""Iterative graph jobs: ancestor closure of the area tree and connected
components. Each round is a join and an aggregate; the driver only decides
whether another round is needed. Every round's output is kept in the
cluster's checkpoint folder so lineage stays short and a lost executor only
recomputes the current round."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.session import checkpoint_dir


def ancestor_closure(boundary: DataFrame) -> DataFrame:
    """Every ancestor of every area, following parent pointers.

    A walk stops at a root (parent 0 or NULL), at a parent id with no row, or
    on reaching a row it already visited. Rows: (area_id, ancestor_id, depth,
    complete), where complete is true when the area's walk ended at a root.
    """
    spark = boundary.sparkSession
    checkpoint_dir(spark)
    nodes = boundary.select(F.col("id").alias("node"), F.col("parent").alias("node_parent"))
    frontier = boundary.select(F.col("id").alias("area_id"), F.col("id").alias("cur"),
                               F.col("parent").alias("cur_parent"), F.lit(0).alias("depth"),
                               F.array(F.col("id")).alias("path"))
    emitted, endings = [], []
    while True:
        at_root = F.col("cur_parent").isNull() | (F.col("cur_parent") == 0)
        step = frontier.join(nodes, frontier["cur_parent"] == nodes["node"], "left")
        ending = step.select(
            "area_id",
            F.when(at_root, "root").when(F.col("node").isNull(), "missing")
            .when(F.array_contains("path", F.col("node")), "repeat").alias("end"))
        ending = ending.where(F.col("end").isNotNull()).checkpoint()
        endings.append(ending)
        moving = step.where(~at_root & F.col("node").isNotNull()
                            & ~F.array_contains("path", F.col("node")))
        frontier = moving.select(
            "area_id", F.col("node").alias("cur"), F.col("node_parent").alias("cur_parent"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array(F.col("node"))).alias("path")).checkpoint()
        emitted.append(frontier.select("area_id", F.col("cur").alias("ancestor_id"), "depth"))
        if frontier.isEmpty():
            break
    pairs = reduce(DataFrame.unionByName, emitted)
    ends = reduce(DataFrame.unionByName, endings).select(
        "area_id", (F.col("end") == "root").alias("complete"))
    return pairs.join(ends, "area_id").select(
        "area_id", "ancestor_id", F.col("depth").cast("int").alias("depth"), "complete")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and read back from a table in the checkpoint folder.

    A checkpoint keeps the size that Spark estimated for its plan. Where each round joins
    the last one's rows with each other, that estimate is a number whose digits double
    every round, until the driver is busy with nothing else. A table has its real size.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/rounds-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes``: column ``node``. ``edges``: ``src``, ``dst`` (either direction); one that
    leads to an id outside ``nodes`` joins nothing.
    In each round a node merges into its first neighbour, unless it comes first itself,
    and edges between merged nodes go on to the next round. By turns, first means the
    smallest id, which merges all around a small one at once, and the smallest hash,
    which halves chains whatever their order. So rounds grow with the logarithm of a
    component's size, and each has less to do than the one before.
    """
    nodes = _stored(nodes.select("node").distinct())
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    for end in ("src", "dst"):
        links = links.join(nodes.withColumnRenamed("node", end), end, "left_semi")
    links = _stored(links.select("src", "dst").unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    rounds = []
    while not links.isEmpty():
        def place(end: str, number: int = len(rounds)) -> Column:
            return F.xxhash64(F.lit(number), end) if number % 2 else F.col(end)

        first = links.groupBy("src").agg(F.min_by("dst", place("dst")).alias("dst"))
        merged = _stored(first.select(F.col("src").alias("node"), F.when(
            place("dst") < place("src"), F.col("dst")).otherwise(F.col("src")).alias("root")))
        rounds.append(merged)
        for end in ("src", "dst"):
            links = (links.join(merged.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("root", end))
        links = _stored(links.where(F.col("src") != F.col("dst")).distinct())
    if not rounds:
        return nodes.withColumn("label", F.col("node"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = _stored(rounds.pop().join(later, "root", "left")
                        .select("node", F.coalesce("last", "root").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("node").alias("label"))
    labels = roots.join(smallest, "root").select("node", "label")
    return _stored(nodes.join(labels, "node", "left")
                   .select("node", F.coalesce("label", "node").alias("label")))
