"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Configuration key naming the folder where jobs store the tables they build.
STORE_CONF = "schoolstats.store.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime statistics, splits skewed join partitions and
# only broadcasts a side whose measured size is below the threshold.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "schoolstats", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Folder for built tables: the store setting, else under the warehouse."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/schoolstats"
    return root.rstrip("/")


def dataset_store(spark: SparkSession, source_root: str) -> str:
    """Per-source folder under the store, so two inputs never share outputs."""
    source = source_root.rstrip("/")
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    return f"{store_root(spark)}/{os.path.basename(source)}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; only when none is set, one in the store."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()
