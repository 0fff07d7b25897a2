"""Checks on delivered rows, where a rejected parent takes its child rows with it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolstats.operators.dealing import dealt


def distinct_by_key(rows: DataFrame, key: Sequence[str], dealt_by: str, count: int) -> DataFrame:
    """Distinct rows of ``count``, with ``conflict``: whether rows that differ share the key.

    Rows are dealt by one column of the key. That is enough to find repeats, to
    compare the rows of a key, and to join by that column, so they cross the network
    once.
    """
    same = Window.partitionBy(*key)
    return (dealt(rows, dealt_by, count).dropDuplicates()
            .withColumn("conflict", F.count(F.lit(1)).over(same) > 1))


def with_reasons(rows: DataFrame, broken: Column, parents: Mapping[str, DataFrame],
                 key: Sequence[str] = ()) -> DataFrame:
    """Rows with ``reasons``: every ground on which they must be rejected, none if good.

    ``broken`` names broken rules. ``parents`` has for a column the accepted keys (column
    ``id``, each once) that it may name; a null names none. For keyed rows see
    ``distinct_by_key``.
    """
    columns, found, count = rows.columns, [], rows.count()
    if key:
        rows = distinct_by_key(rows, key, key[-1], count)
        found.append(F.when(F.col("conflict"), "key_conflict"))
        found += [F.when(F.col(part).isNull(), f"{part}_missing") for part in key]
    for column, accepted in parents.items():
        known = accepted.select(F.col("id").alias(column), F.lit(True).alias(f"known_{column}"))
        if not key:
            rows = dealt(rows, column, count)
        rows = rows.join(known, column, "left")
        found.append(F.when(F.col(f"known_{column}").isNull(), f"{column}_unknown"))
    reasons = F.concat(broken, F.array_compact(F.array(*found).cast("array<string>")))
    return rows.select(*columns, F.array_sort(reasons).alias("reasons"))
