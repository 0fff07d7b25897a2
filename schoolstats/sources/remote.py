"""Tables held in another database, read over JDBC and cast for local joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schoolstats.sources.tables import conform


def read_remote(spark: SparkSession, url: str, table: str, schema: StructType,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, partitions: int = 1,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` from the database at ``url`` and cast it to ``schema``.

    With ``partition_column`` and its bounds, the read is split into
    ``partitions`` range queries that run in parallel; filters and column
    selections on the result are pushed into those queries by the JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return conform(reader.load(), schema)
