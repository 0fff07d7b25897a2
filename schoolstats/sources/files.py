"""A directory of files as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Name, path, size and modification time of the files in ``folder`` whose
    names match ``pattern``. File contents are never read: only the listing
    columns are selected."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder))
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "path",
                        F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
