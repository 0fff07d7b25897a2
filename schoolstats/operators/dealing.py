"""Dealing the rows of large tables to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def dealt(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows``, about ``count`` of them, dealt by ``key`` to tasks of about
    ``ROWS_PER_TASK`` at most.

    Spark sizes partitions by their bytes. Of rows with a few numbers each, one then
    holds many millions, and tables hashed or sorted by row outgrow a worker.
    """
    spark = rows.sparkSession
    tasks = -(-count // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(key)
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)
