"""Uploaded photos: content-addressed names, the blob store and per-school lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.functions import digits_id


def photo_name(content: Column) -> Column:
    """Equal bytes give equal names, whatever the file was called."""
    return F.concat(F.md5(content), F.lit(".jpg"))


def named_photos(visits: DataFrame) -> DataFrame:
    """Reports whose photos have ``hash_file`` and ``size`` in place of their bytes.
    Applied right after the scan, it keeps the bytes out of every shuffle."""
    return visits.withColumn("photos", F.transform("photos", lambda p: F.struct(
        p["filename"].alias("filename"), p["verified"].alias("verified"),
        photo_name(p["content"]).alias("hash_file"),
        F.length(p["content"]).cast("long").alias("size"))))


def photo_contents(visits: DataFrame) -> DataFrame:
    """Every photo's bytes by name: (hash_file, content, size)."""
    content = F.col("_p.content")
    return visits.select(F.explode("photos").alias("_p")).select(
        photo_name(content).alias("hash_file"), content.alias("content"),
        F.length(content).cast("long").alias("size"))


def photo_uploads(visits: DataFrame) -> DataFrame:
    """One row per photo entry of each report from ``named_photos``: its place in the
    list, the report's school id (when digits), the file name, the name by content,
    size and whether it is verified."""
    rows = visits.select("submission_id", digits_id(F.col("schoolid")).alias("school_id"),
                         F.posexplode("photos").alias("_pos", "_p"))
    return rows.select(
        "submission_id", (F.col("_pos") + 1).cast("int").alias("photo_pos"), "school_id",
        F.col("_p.filename").alias("original_file"), "_p.hash_file", "_p.size",
        F.coalesce(F.col("_p.verified") == "Y", F.lit(False)).alias("verified"))


def distinct_uploads(reports: DataFrame) -> DataFrame:
    """One row per photo entry of ``reports``, which may hold copies of a report.
    Photos are hashed where they are read, so their bytes never cross the network."""
    return photo_uploads(named_photos(reports)).dropDuplicates(["submission_id", "photo_pos"])


def distinct_blobs(contents: DataFrame) -> DataFrame:
    """One row per distinct content, named by its hash. Copies are dropped before
    the shuffle as far as each task can, so popular photos cost little."""
    return contents.select("hash_file", "content", "size").dropDuplicates(["hash_file"])


def verified_paths(uploads: DataFrame, school: DataFrame, prefix: str = "photos/") -> DataFrame:
    """Sorted paths of each school's verified uploads, one entry per upload."""
    ids = school.select(F.col("id").alias("school_id")).distinct()
    return (uploads.where(F.col("verified")).join(ids, "school_id")
            .groupBy("school_id")
            .agg(F.sort_array(F.collect_list(F.concat(F.lit(prefix), F.col("hash_file"))))
                 .alias("paths")))


def duplicate_groups(uploads: DataFrame) -> DataFrame:
    """Contents uploaded two or more times, with their uploads, reports and schools."""
    return (uploads.groupBy("hash_file")
            .agg(F.count(F.lit(1)).alias("num_uploads"),
                 F.count_distinct("submission_id").alias("num_reports"),
                 F.count_distinct("school_id").alias("num_schools"))
            .where(F.col("num_uploads") >= 2)
            .select("hash_file", F.col("num_uploads").cast("long"),
                    F.col("num_reports").cast("long"), F.col("num_schools").cast("long")))
