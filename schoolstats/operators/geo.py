"""Points of areas and schools, map layers, and distance joins."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.functions import digits_id, distance_km, parse_point, title_case
from schoolstats.functions.numbers import EARTH_RADIUS_KM
from schoolstats.operators.ordering import number_within

AREA_KINDS = ("district", "block", "cluster", "preschooldistrict", "project", "circle")

# Zoom range of each map layer; exactly one point layer shows at each zoom 0-99.
LAYER_ZOOM = {"district": (0, 7), "block": (8, 8), "cluster": (9, 10), "school": (11, 99),
              "village": (None, None)}


def _points(geo_point: DataFrame, kinds) -> DataFrame:
    return (geo_point.where(F.col("kind").isin(*kinds))
            .select("kind", digits_id(F.col("ref_id")).alias("ref"),
                    parse_point(F.col("coord")).alias("p"))
            .where(F.col("ref").isNotNull() & F.col("p").isNotNull())
            .select("kind", "ref", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))


def located_areas(geo_point: DataFrame, boundary: DataFrame) -> DataFrame:
    """Areas with a readable point, under their stored names."""
    areas = boundary.select(F.col("id").alias("ref"), "name")
    return _points(geo_point, AREA_KINDS).join(areas, "ref").select(
        "kind", F.col("ref").alias("area_id"), F.col("name").alias("_stored"), "lon", "lat")


def area_points(geo_point: DataFrame, boundary: DataFrame) -> DataFrame:
    """Areas with a readable point: id, title-cased name and position, numbered
    within each kind by stored name, then id, lon and lat."""
    numbered = number_within(located_areas(geo_point, boundary), ["kind"], [F.col("_stored").asc(), F.col("area_id").asc(),
                                              F.col("lon").asc(), F.col("lat").asc()])
    return numbered.select("kind", "area_id", title_case(F.col("_stored")).alias("name"),
                           "lon", "lat", "position")


def school_points(geo_point: DataFrame, school: DataFrame, boundary: DataFrame) -> DataFrame:
    """Schools with a readable point: upper-cased name, tree type of the school's
    area row, and position; a school with two points has two rows."""
    schools = (school.select(F.col("id").alias("ref"), "name", "bid")
               .join(boundary.select(F.col("id").alias("bid"), "type"), "bid"))
    return (_points(geo_point, ["school"]).join(schools, "ref")
            .select(F.col("ref").alias("school_id"), "type", F.upper("name").alias("name"),
                    "lon", "lat").distinct())


def _unit_vector(lat, lon):
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def within_radius(points: DataFrame, km: float = 2.0, key: str = "school_id") -> DataFrame:
    """Ordered pairs of different keys with some points at most ``km`` apart, and
    the smallest such distance.

    Points are placed on the unit sphere and bucketed into cubes whose side is
    the chord of ``km``; two points within ``km`` along the surface are in the
    same or a neighbouring cube, with no special case at the poles or at 180
    degrees. Each point probes its own cube and the 13 neighbours that come
    after it in (x, y, z) order, through an equi-join, so every unordered pair
    of nearby points is compared exactly once; matches are then emitted in
    both directions.
    """
    side = 2 * math.sin(km / (2 * EARTH_RADIUS_KM)) * 1.0001
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    cells = points.select(key, "lat", "lon",
                          F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"),
                          F.floor(z / side).alias("cz"))
    forward = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)
               if (i, j, k) >= (0, 0, 0)]
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"),
                                 F.lit((i, j, k) == (0, 0, 0)).alias("same"))
                        for i, j, k in forward])
    probes = (cells.withColumn("o", F.explode(offsets))
              .select(F.col(key).alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
                      F.col("o.same").alias("same"),
                      (F.col("cx") + F.col("o.i")).alias("cx"), (F.col("cy") + F.col("o.j")).alias("cy"),
                      (F.col("cz") + F.col("o.k")).alias("cz")))
    targets = cells.select(F.col(key).alias("b"), F.col("lat").alias("b_lat"),
                           F.col("lon").alias("b_lon"), "cx", "cy", "cz")
    once = F.when(F.col("same"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))
    pairs = (probes.join(targets, ["cx", "cy", "cz"]).where(once)
             .select("a", "b", distance_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"),
                                           F.col("b_lon")).alias("d"))
             .where(F.col("d") <= km))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "d"))
    return both.groupBy("a", "b").agg(F.min("d").alias("distance_km")).select(
        F.col("a").alias(key), F.col("b").alias(f"other_{key}"), "distance_km")


def proximity_links(points: DataFrame, km: float = 2.0, key: str = "school_id") -> DataFrame:
    """Links (src, dst) whose chains join the same points as links between all pairs at
    most ``km`` apart.

    Points fall into cubes so small that all points of one are near each other: each
    links to the cube's smallest key. Two cubes get one link if any of their points are
    near. A dense town so has about one link a point, where pairs grow with the square.
    """
    side = 2 * math.sin(km / (2 * EARTH_RADIUS_KM)) / math.sqrt(3) * 0.9999
    cube = ["cx", "cy", "cz"]
    where = [F.floor(v / side).alias(c) for v, c in zip(_unit_vector(F.col("lat"), F.col("lon")), cube)]
    placed = points.select(F.col(key).alias("key"), "lat", "lon", *where)
    cubes = placed.groupBy(*cube).agg(F.min("key").alias("hub")).checkpoint()
    inside = placed.join(cubes, cube).select("key", "hub", "lat", "lon")
    # Near points are at most two cubes apart in every direction.
    around = range(-2, 3)
    offsets = F.array(*[F.array(*map(F.lit, o)) for o in product(around, around, around) if o > (0, 0, 0)])
    ahead = (cubes.withColumn("o", F.explode(offsets))
             .select(F.col("hub").alias("src"), *[(F.col(c) + F.col("o")[i]).alias(c) for i, c in enumerate(cube)],
                     *[F.col(c).alias(f"own_{c}") for c in cube]))
    facing = ahead.join(cubes.withColumnRenamed("hub", "dst"), cube)
    ours = placed.select(*[F.col(c).alias(f"own_{c}") for c in cube], F.col("lat").alias("a_lat"),
                         F.col("lon").alias("a_lon"))
    apart = distance_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon"))
    between = (facing.join(ours, [f"own_{c}" for c in cube]).join(placed, cube)
               .groupBy("src", "dst").agg(F.min(apart).alias("km")).where(F.col("km") <= km))
    return (inside.where(F.col("key") != F.col("hub")).select(F.col("key").alias("src"), F.col("hub").alias("dst"))
            .unionByName(between.select("src", "dst"))).distinct()


def map_layers(areas: DataFrame, schools: DataFrame, villages: DataFrame) -> DataFrame:
    """District, block, cluster and school points and villages in one table, with
    the zoom range in which each layer shows. ``areas`` come from ``located_areas``."""
    area_rows = areas.where(F.col("kind").isin("district", "block", "cluster")).select(
        F.col("kind").alias("layer"), F.col("area_id").alias("id"), title_case(F.col("_stored")).alias("name"),
        "lon", "lat")
    school_rows = schools.where(F.col("type") == 1).select(
        F.lit("school").alias("layer"), F.col("school_id").alias("id"), "name", "lon", "lat")
    village_rows = villages.select(F.lit("village").alias("layer"), F.lit(None).cast("long").alias("id"),
                                   F.col("village").alias("name"),
                                   F.lit(None).cast("double").alias("lon"),
                                   F.lit(None).cast("double").alias("lat"))
    rows = area_rows.unionByName(school_rows).unionByName(village_rows)
    zoom_min = zoom_max = None
    for layer, (lo, hi) in LAYER_ZOOM.items():
        zoom_min = (F.when(F.col("layer") == layer, F.lit(lo)) if zoom_min is None
                    else zoom_min.when(F.col("layer") == layer, F.lit(lo)))
        zoom_max = (F.when(F.col("layer") == layer, F.lit(hi)) if zoom_max is None
                    else zoom_max.when(F.col("layer") == layer, F.lit(hi)))
    return rows.select("layer", "id", "name", "lon", "lat",
                       zoom_min.cast("int").alias("min_zoom"), zoom_max.cast("int").alias("max_zoom"))
