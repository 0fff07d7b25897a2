"""Map jobs: area and school points, layers, and schools near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import geo, graph
from schoolstats.plans.inputs import Sources
from schoolstats.session import checkpoint_dir
from schoolstats.sources.sinks import store_and_export


def area_points(spark: SparkSession, root: str) -> DataFrame:
    """Every area with a point: id, title-cased name, position, in name order per kind."""
    s = Sources(spark, root)
    return geo.area_points(s.geo_point, s.boundary)


def school_points(spark: SparkSession, root: str) -> DataFrame:
    """Every school with a point: upper-cased name, tree type and position."""
    s = Sources(spark, root)
    return geo.school_points(s.geo_point, s.school, s.boundary)


def schools_within_radius(spark: SparkSession, root: str, km: float = 2.0) -> DataFrame:
    """For every school with a point, the other schools within ``km`` and the distance."""
    s = Sources(spark, root)
    return geo.within_radius(geo.school_points(s.geo_point, s.school, s.boundary), km)


def school_proximity_groups(spark: SparkSession, root: str, km: float = 2.0) -> DataFrame:
    """Schools grouped by chains of neighbours within ``km``: each group is named
    by its smallest school id."""
    s = Sources(spark, root)
    checkpoint_dir(spark)
    points = geo.school_points(s.geo_point, s.school, s.boundary)
    labels = graph.connected_components(points.select(F.col("school_id").alias("node")),
                                        geo.proximity_links(points, km))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("school_id"),
                                              F.col("label").alias("group_id"), "group_size")


def map_layers(spark: SparkSession, root: str) -> DataFrame:
    """All map layers with their zoom ranges, exported as JSON documents."""
    s = Sources(spark, root)
    layers = geo.map_layers(geo.located_areas(s.geo_point, s.boundary),
                            geo.school_points(s.geo_point, s.school, s.boundary),
                            s.address.select(F.col("area").alias("village")).distinct())
    return store_and_export(layers, f"{s.store}/map_layers")
