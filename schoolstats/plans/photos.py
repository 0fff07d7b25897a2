"""Photo jobs: content-addressed storage, per-school photo lists and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import exif
from schoolstats.operators import photos as ops
from schoolstats.plans.inputs import Sources
from schoolstats.sources.blobs import store_blobs
from schoolstats.sources.sinks import write_table

UPLOAD_COLUMNS = ["submission_id", "photo_pos", "school_id", "original_file", "hash_file", "size",
                  "verified"]


def photo_blob_store(spark: SparkSession, root: str) -> DataFrame:
    """Name each upload by the hash of its content, store each content once, and
    keep one row per upload."""
    s = Sources(spark, root)
    store_blobs(ops.photo_contents(s.visit_submission), f"{s.store}/photo_blobs", batch_id=0)
    write_table(ops.distinct_uploads(s.visit_submission).select(*UPLOAD_COLUMNS), f"{s.store}/photo_uploads")
    return spark.read.parquet(f"{s.store}/photo_uploads")


def verified_photo_paths(spark: SparkSession, root: str, prefix: str = "photos/") -> DataFrame:
    """Sorted paths of each school's verified photos."""
    s = Sources(spark, root)
    return ops.verified_paths(ops.distinct_uploads(s.visit_submission), s.school, prefix)


def duplicate_photo_groups(spark: SparkSession, root: str) -> DataFrame:
    """Photo contents uploaded more than once."""
    s = Sources(spark, root)
    return ops.duplicate_groups(ops.distinct_uploads(s.visit_submission))


def _photo_files(s: Sources) -> DataFrame:
    """Each distinct content of the photo files, named by its hash."""
    files = s.photo_file.where(F.col("content").isNotNull())
    return ops.distinct_blobs(files.select(
        F.concat(F.md5("content"), F.lit(".jpg")).alias("hash_file"), "content",
        F.length("content").cast("long").alias("size")))


def photo_exif_tags(spark: SparkSession, root: str) -> DataFrame:
    """EXIF tags of every distinct photo file, with an error row for contents that
    break the JPEG or TIFF layout."""
    return exif.exif_tags(_photo_files(Sources(spark, root)))


def photo_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Embedded JPEG thumbnails cut out of the photo files."""
    blobs = _photo_files(Sources(spark, root))
    return exif.thumbnails(blobs, exif.exif_tags(blobs))
