"""Typed reads of the source tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolstats.schemas import DEFAULTS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema.

    Declaring the schema skips inference and lets the scan prune columns and
    push filters into Parquet.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a job stores, or an empty one if it has stored nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Cast ``df`` to ``schema``; a column absent from the input gets its default.

    A column that is present keeps its nulls: defaults only stand in for columns
    the input does not carry at all.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load rows of table ``name`` from ``path`` into its declared schema."""
    raw = spark.read.format(fmt).load(path)
    return conform(raw, TABLES[name], DEFAULTS.get(name))
