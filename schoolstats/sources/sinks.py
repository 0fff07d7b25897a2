"""Writers for built tables and exported documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from schoolstats.sources.tables import read_stored


def write_partitions(df: DataFrame, path: str, column: str,
                     rebuilt: Iterable[int] | None = None) -> DataFrame:
    """Replace in the table at ``path``, stored by ``column`` (a number or boolean), the
    partitions that ``df`` has, and return the stored table.

    Files of other partitions are left alone, so a failed run never takes the rest of the
    table with it. Then partitions that ``df`` lacks are emptied: of those in ``rebuilt``,
    or of all that are stored. The values written are gathered while writing.
    """
    written = Observation()
    (df.observe(written, F.collect_set(column).alias("values"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    stored = read_stored(df.sparkSession, path, df.schema)
    if rebuilt is None:
        rebuilt = [row[0] for row in stored.select(column).distinct().collect()]
    for value in set(rebuilt) - set(written.get["values"]):
        if value is not None:
            _empty_partition(stored.drop(column), f"{path}/{column}={str(value).lower()}")
    return read_stored(df.sparkSession, path, df.schema)


def _empty_partition(rows: DataFrame, path: str) -> None:
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON document per row; NULL fields are written, not dropped. Documents repeat
    their field names, so the files are compressed (gzip)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path, compression="gzip")


def store_and_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as the Parquet table ``path``, export it as JSON documents
    under ``path + '_json'``, and return the stored table, so the result is
    computed once however many outputs it has."""
    write_table(df, path)
    stored = df.sparkSession.read.parquet(path)
    export_json(stored, f"{path}_json")
    return stored
