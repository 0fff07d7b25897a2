"""A store of photo contents, each kept once and found by its hash.

Contents lie in folders named after the first digits of their hash. Whoever adds
photos looks only into the folders that their hashes lead to, and there reads names,
not contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.sources.tables import read_stored

# Digits of the hash that name a folder: 256 folders.
_DIGITS = 2
_SCHEMA = "hash_file string, content binary, size long, shelf string, batch_id long"


def _shelf() -> Column:
    return F.substring("hash_file", 1, _DIGITS)


def stored_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Everything in the store: (hash_file, content, size, shelf, batch_id)."""
    return read_stored(spark, path, _SCHEMA)


def missing_blobs(names: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Names (``hash_file``) that no other batch has stored, with their shelf."""
    wanted = names.select(_shelf().alias("shelf"), "hash_file").distinct()
    shelves = [row.shelf for row in wanted.select("shelf").distinct().collect()]
    stored = stored_blobs(names.sparkSession, path).where(
        F.col("shelf").isin(shelves) & (F.col("batch_id") != batch_id))
    return wanted.join(stored.select("shelf", "hash_file"), ["shelf", "hash_file"], "left_anti")


def _first_copies(contents: DataFrame) -> DataFrame:
    """Contents without copies of one that the same task has had already."""
    @F.pandas_udf("boolean")
    def new(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = set()
        for names in batches:
            yield ~(names.duplicated() | names.isin(seen))
            seen.update(names)

    return contents.where(new.asNondeterministic()("hash_file"))


def chosen_blobs(contents: DataFrame, missing: DataFrame) -> DataFrame:
    """The missing contents, each once. They meet the missing names in the one exchange
    that the bytes cross. It deals by folder, so each folder gets one file and not one
    from every task."""
    wanted = missing.select("hash_file", F.lit(None).cast("binary").alias("content"),
                            F.lit(None).cast("long").alias("size"), "shelf")
    return (_first_copies(contents).select("hash_file", "content", "size", _shelf().alias("shelf"))
            .unionByName(wanted).repartition("shelf").groupBy("shelf", "hash_file")
            .agg(F.first("content", ignorenulls=True).alias("content"),
                 F.first("size", ignorenulls=True).alias("size"), F.bool_or(F.col("content").isNull()).alias("missing"))
            .where(F.col("missing") & F.col("content").isNotNull()).drop("missing"))


def store_blobs(contents: DataFrame, path: str, batch_id: int) -> None:
    """Add the contents (hash_file, content, size) that the store at ``path`` lacks.

    A batch that is repeated writes the same files again. With nothing new, contents
    are read for their hashes only. They are hashed once for all lookups.
    """
    names = contents.select("hash_file").distinct().persist()
    missing = missing_blobs(names, path, batch_id).persist()
    if not missing.isEmpty():
        (chosen_blobs(contents, missing).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("shelf", "batch_id").parquet(path))
    missing.unpersist()
    names.unpersist()
