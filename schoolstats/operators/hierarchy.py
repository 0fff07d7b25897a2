"""The area tree: each school's chain of cluster, block and district, and the
directory listings built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.functions import display_text
from schoolstats.operators.ordering import number_all, number_within

LEVELS = ("school", "cluster", "block", "district")
AREA_LEVELS = ("cluster", "block", "district")


def flatten_hierarchy(boundary: DataFrame, school: DataFrame) -> DataFrame:
    """One row per school whose chain is complete: the boundary row ``bid`` is its
    cluster, that row's parent its block and the block's parent its district.

    Levels come from position in the chain, not from ``hid``. ``type`` is the
    district's. The three boundary lookups are equi-joins on unique ids, so
    they never multiply rows; the optimizer broadcasts the boundary side when
    its measured size allows.
    """
    cluster = boundary.select(F.col("id").alias("cluster_id"), F.col("name").alias("cluster_name"),
                              F.col("parent").alias("block_id"))
    block = boundary.select(F.col("id").alias("block_id"), F.col("name").alias("block_name"),
                            F.col("parent").alias("district_id"))
    district = boundary.select(F.col("id").alias("district_id"),
                               F.col("name").alias("district_name"), "type")
    schools = school.select(F.col("id").alias("school_id"), F.col("name").alias("school_name"),
                            F.col("bid").alias("cluster_id"))
    return (schools.join(cluster, "cluster_id").join(block, "block_id")
            .join(district, "district_id")
            .select("school_id", "school_name", "cluster_id", "cluster_name", "block_id",
                    "block_name", "district_id", "district_name", "type"))


def explode_levels(df: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Repeat each row once per level, adding ``level`` and ``entity_id`` (the row's
    ``<level>_id``). Aggregating afterwards answers every level in one pass."""
    entities = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"{lv}_id").alias("entity_id"))
                         for lv in levels])
    return (df.withColumn("_entity", F.explode(entities))
            .withColumn("level", F.col("_entity.level"))
            .withColumn("entity_id", F.col("_entity.entity_id"))
            .drop("_entity"))


def within_scope(facts: DataFrame, dim: DataFrame, level: str, ids: Sequence[int],
                 key: str = "school_id") -> DataFrame:
    """Rows of ``facts`` whose school lies under one of ``ids`` at ``level``.

    A semi join: facts come back unchanged and never repeated.
    """
    scope = dim.where(F.col(f"{level}_id").isin(list(ids))).select(F.col("school_id").alias(key))
    return facts.join(scope, key, "left_semi")


def child_areas(boundary: DataFrame) -> DataFrame:
    """Children of every district (blocks that have a child) and of every block
    (its clusters), numbered by name in binary order, ties by id."""
    b = boundary.select("id", "parent", "name")
    districts = b.where(F.col("parent") == 0).select(F.col("id").alias("parent_id"))
    has_child = b.select(F.col("parent").alias("id")).distinct()
    blocks_of_districts = (b.join(districts, b["parent"] == districts["parent_id"])
                           .join(has_child, "id", "left_semi")
                           .select("parent_id", F.lit("district").alias("parent_level"),
                                   F.col("id").alias("child_id"), F.col("name").alias("child_name")))
    block_ids = (b.join(districts, b["parent"] == districts["parent_id"], "left_semi")
                 .select(F.col("id").alias("parent_id")))
    clusters_of_blocks = (b.join(block_ids, b["parent"] == block_ids["parent_id"])
                          .select("parent_id", F.lit("block").alias("parent_level"),
                                  F.col("id").alias("child_id"),
                                  F.col("name").alias("child_name")))
    children = blocks_of_districts.unionByName(clusters_of_blocks).distinct()
    return number_within(children, ["parent_id"],
                         [F.col("child_name").asc(), F.col("child_id").asc()])


def cluster_schools(dim: DataFrame) -> DataFrame:
    """Schools of every cluster numbered by name in binary order, ties by id."""
    rows = dim.select("cluster_id", "school_id", "school_name").distinct()
    return number_within(rows, ["cluster_id"],
                         [F.col("school_name").asc(), F.col("school_id").asc()])


def villages(address: DataFrame) -> DataFrame:
    """Distinct village names exactly as stored, numbered in binary order, NULL last."""
    rows = address.select(F.col("area").alias("village")).distinct()
    return number_all(rows, [F.col("village").asc_nulls_last()])


def village_schools(school: DataFrame, address: DataFrame) -> DataFrame:
    """Schools of each village, matched by exact, case-sensitive name."""
    places = address.where(F.col("area").isNotNull()).select(
        F.col("id").alias("aid"), F.col("area").alias("village"))
    rows = (school.select("aid", F.col("id").alias("school_id"), F.col("name").alias("school_name"))
            .join(places, "aid").select("village", "school_id", "school_name").distinct())
    return number_within(rows, ["village"],
                         [F.col("school_name").asc(), F.col("school_id").asc()])


def school_profile(dim: DataFrame, school: DataFrame, address: DataFrame,
                   medium_default: str = "Kannada") -> DataFrame:
    """Directory page of every school with a complete chain, in display form.
    School and address ids are keys, so the joins keep one row per school."""
    addr = address.select(F.col("id").alias("aid"), F.col("address").alias("_address"),
                          F.col("area").alias("_village"), F.col("pincode").alias("_pincode"))
    base = (school.select(F.col("id").alias("school_id"), "aid", "cat", "sex", "moi", "mgmt",
                          "dise_code", "status")
            .join(dim, "school_id").join(addr, "aid", "left"))
    return base.select(
        "school_id",
        display_text(F.col("school_name"), None).alias("name"),
        display_text(F.col("district_name"), None).alias("district"),
        display_text(F.col("block_name"), None).alias("block"),
        display_text(F.col("cluster_name"), None).alias("cluster"),
        "type",
        display_text(F.col("cat"), "-").alias("cat"),
        display_text(F.col("sex"), "-").alias("sex"),
        display_text(F.col("moi"), medium_default).alias("moi"),
        display_text(F.col("mgmt"), "-").alias("mgmt"),
        display_text(F.col("dise_code"), "-").alias("dise_code"),
        "status",
        (F.col("status") != 0).alias("open"),
        display_text(F.col("_address"), "-").alias("address"),
        display_text(F.col("_village"), "-").alias("village"),
        display_text(F.col("_pincode"), "-").alias("pincode"),
    )
