"""Student jobs: probable repeats for clerks, and results for download."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import students as ops
from schoolstats.plans.assessment import Results, assessed_detail
from schoolstats.plans.inputs import Sources
from schoolstats.sources.sinks import write_table


def probable_duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    """Students who were probably recorded more than once, in groups."""
    return ops.probable_duplicates(Sources(spark, root).student)


def publish_raw_data(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Results of single students as compressed CSV files, a folder for each programme,
    with nothing that names a student.

    The same ``secret`` gives a student the same key in every run. Without one, a new
    random secret is drawn, so keys of two runs cannot be matched.
    """
    r = Results(spark, root)
    path = f"{r.src.store}/raw_results"
    write_table(ops.anonymous_results(assessed_detail(r), r.src.assessment,
                                      secret or secrets.token_hex(32)), path)
    stored = spark.read.parquet(path)
    (stored.withColumn("folder", F.col("pid")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("folder")
     .option("header", True).option("compression", "gzip").csv(f"{path}_csv"))
    return stored
