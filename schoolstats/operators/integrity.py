"""Checks the database enforced on insert, as jobs that return the bad rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A child table, its column that names a parent's key, and the parent table.
Reference = tuple[str, str, str]

# Grades a graded question can have.
GRADES = ("A", "B", "C", "D", "E")

# Keeps rows apart that differ in a NULL or in a fraction of a second.
_EXACT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def duplicate_keys(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many
    distinct whole rows hold each. Values are compared exactly as stored; keys with
    a NULL part are left out. The scan reduces each row to a digest, so that wide
    columns never cross the network."""
    key = list(key)
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    whole_row = F.sha2(F.to_json(F.struct(*df.columns), _EXACT_JSON), 256)
    return (df.dropna(subset=key).groupBy(*key, whole_row.alias("_digest"))
            .agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(*key).agg(F.sum("_copies").alias("num_rows"),
                               F.count(F.lit(1)).alias("num_distinct_rows"))
            .where(F.col("num_rows") > 1)
            .select(F.lit(table).alias("table_name"), key_text.alias("key_value"),
                    F.col("num_rows").cast("long"), F.col("num_distinct_rows").cast("long")))


def broken_rules(domains: Mapping[str, Sequence[str]], lengths: Mapping[str, int]) -> Column:
    """Names of the domain and length rules that a row breaks, applied to non-NULL
    values as stored; lengths count characters."""
    checks = [(f"{c}_domain", F.col(c).isNotNull() & ~F.col(c).isin(*values))
              for c, values in domains.items()]
    checks += [(f"{c}_length", F.char_length(F.col(c)) > limit) for c, limit in lengths.items()]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
                           .cast("array<string>"))


def invalid_rows(df: DataFrame, table: str, domains: Mapping[str, Sequence[str]],
                 lengths: Mapping[str, int]) -> DataFrame:
    """One row per (row id, broken rule); see ``broken_rules``. ``row_id`` is the
    table's first column as text."""
    first = df.columns[0]
    return (df.select(F.col(first).cast("string").alias("row_id"), F.explode(broken_rules(domains, lengths)).alias("reason"))
            .select(F.lit(table).alias("table_name"), "row_id", "reason").distinct())


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str,
                root_value=None) -> DataFrame:
    """Foreign-key values of ``child`` with no parent row, with how many child
    rows hold each. NULL (and ``root_value``, when given) is not an orphan.
    Child rows are counted per value before the anti join, so a value held by
    many rows is one row in the join."""
    values = child.where(F.col(fk).isNotNull())
    if root_value is not None:
        values = values.where(F.col(fk) != root_value)
    counts = values.groupBy(F.col(fk).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    parents = parent.select(F.col(pk).alias("value"))
    return counts.join(parents, "value", "left_anti").select(
        F.lit(relation).alias("relation"), F.col("value").cast("long"),
        F.col("num_rows").cast("long"))


def mark_anomalies(student_eval: DataFrame, question: DataFrame) -> DataFrame:
    """Marks and grades that cannot be used as entered: one row per (qid, stuid,
    anomaly). Rows are reduced per (qid, stuid) before the shuffle, and repeats are
    found by comparing the smallest with the greatest entry."""
    asked = question.select(F.col("id").alias("qid"), "qtype", "minmarks", "maxmarks",
                            F.lit(True).alias("_known"))
    mark, grade = F.col("mark"), F.col("grade")
    checks = {
        "no_question": F.col("_known").isNull(),
        "out_of_range": (F.col("qtype") == 1) & ((mark < F.col("minmarks")) | (mark > F.col("maxmarks"))),
        "bad_grade": (F.col("qtype") == 0) & ~F.upper(F.trim(grade)).isin(*GRADES),
        "both_values": mark.isNotNull() & grade.isNotNull(),
        "missing_value": mark.isNull() & grade.isNull(),
    }
    entry = F.struct("mark", "grade")
    per_key = (student_eval.join(asked, "qid", "left").groupBy("qid", "stuid")
               .agg(*[F.bool_or(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()],
                    (F.min(entry) != F.max(entry)).alias("conflicting_repeat")))
    found = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name))
                                      for name in (*checks, "conflicting_repeat")]))
    return per_key.select("qid", "stuid", F.explode(found).alias("anomaly"))


def doomed_keys(tables: Mapping[str, DataFrame], start: Mapping[str, DataFrame],
                references: Sequence[Reference], key: str = "id") -> dict[str, DataFrame]:
    """Keys of everything that goes when the ``start`` keys go, by parent table.

    Walks the references downwards, level by level: each round looks only for rows that
    name a key found in the round before, so every reference is followed once, and loops
    in the data end. ``start`` frames have one column, ``key``. Tables that nothing
    refers to need no keys; ``without_doomed`` finds their rows.
    """
    parents = {parent for _, _, parent in references}
    doomed = {name: keys.select(key).distinct() for name, keys in start.items()}
    fresh = dict(doomed)
    while fresh:
        found: dict[str, DataFrame] = {}
        for child, column, parent in references:
            if parent in fresh and child in parents and child in tables:
                hit = tables[child].join(fresh[parent].withColumnRenamed(key, column), column, "left_semi")
                found[child] = found[child].union(hit.select(key)) if child in found else hit.select(key)
        fresh = {}
        for name, keys in found.items():
            new = keys.dropna().distinct()
            if name in doomed:
                new = new.join(doomed[name], key, "left_anti")
            new = new.checkpoint()
            if not new.isEmpty():
                fresh[name] = new
                doomed[name] = doomed[name].union(new) if name in doomed else new
    return doomed


def without_doomed(tables: Mapping[str, DataFrame], doomed: Mapping[str, DataFrame],
                   references: Sequence[Reference], key: str = "id") -> dict[str, DataFrame]:
    """The tables without doomed rows and without rows that refer to one. A row whose
    reference is null, or names a row that never was, stays."""
    kept = {}
    for name, rows in tables.items():
        columns = [(column, parent) for child, column, parent in references if child == name]
        for column, parent in [(key, name), *columns]:
            if parent in doomed:
                rows = rows.join(doomed[parent].withColumnRenamed(key, column), column, "left_anti")
        kept[name] = rows.select(tables[name].columns)
    return kept


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
