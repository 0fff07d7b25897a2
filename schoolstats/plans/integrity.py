"""Integrity jobs over the source tables: duplicate keys, invalid values,
orphaned references and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import integrity as ops
from schoolstats.plans.inputs import Sources
from schoolstats.schemas import DOMAINS, MAX_LENGTHS, PRIMARY_KEYS
from schoolstats.session import checkpoint_dir
from schoolstats.sources.sinks import write_table

# Foreign keys: (child table, column, parent table, parent column, root value).
RELATIONS = [
    ("school", "aid", "address", "id", None),
    ("school", "bid", "boundary", "id", None),
    ("boundary", "parent", "boundary", "id", 0),
    ("classroom", "sid", "school", "id", None),
    ("enrolment", "stuid", "student", "id", None),
    ("enrolment", "clid", "classroom", "id", None),
    ("student_eval", "qid", "question", "id", None),
    ("student_eval", "stuid", "student", "id", None),
    ("question", "assid", "assessment", "id", None),
]

# The same keys for deletions, with the academic year that two tables name.
REFERENCES = [(child, column, parent) for child, column, parent, *_ in RELATIONS] + [
    ("enrolment", "ayid", "academic_year"), ("assessment", "ayid", "academic_year")]


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Every primary-key value held by more than one row, per keyed table."""
    s = Sources(spark, root)
    return ops.union_all([ops.duplicate_keys(s.table(t), key, t) for t, key in PRIMARY_KEYS.items()])


def invalid_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared domains and lengths, one row per broken rule."""
    s = Sources(spark, root)
    tables = ["school", "student", "classroom", "student_eval", "visit_submission"]
    return ops.union_all([ops.invalid_rows(s.table(t), t, DOMAINS.get(t, {}), MAX_LENGTHS.get(t, {}))
                          for t in tables])


def orphan_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values with no parent row."""
    s = Sources(spark, root)
    return ops.union_all([
        ops.orphan_rows(s.table(child), col, s.table(parent), pk, f"{child}.{col}", root_value)
        for child, col, parent, pk, root_value in RELATIONS])


def mark_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Marks and grades that cannot be used as entered, with the kind of problem."""
    s = Sources(spark, root)
    return ops.mark_anomalies(s.student_eval, s.question)


def _cascade(spark: SparkSession, root: str, names: Sequence[str], start: Mapping[str, DataFrame],
             folder: str) -> DataFrame:
    """Store the named tables without the ``start`` keys and all that hangs on them, and
    count each table's rows before and after."""
    s = Sources(spark, root)
    checkpoint_dir(spark)
    tables = {name: s.table(name) for name in names}
    doomed = ops.doomed_keys(tables, start, REFERENCES)
    counts = []
    for name, rows in ops.without_doomed(tables, doomed, REFERENCES).items():
        path = f"{s.store}/{folder}/{name}"
        write_table(rows, path)
        stored = spark.read.schema(rows.schema).parquet(path)
        counts += [df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(side).alias("side"), "rows")
            for side, df in (("before", tables[name]), ("after", stored))]
    before, after = (F.sum(F.when(F.col("side") == side, F.col("rows"))) for side in ("before", "after"))
    return (ops.union_all(counts).groupBy("table_name")
            .agg(before.alias("rows_before"), (before - after).alias("rows_deleted"), after.alias("rows_after")))


def cascade_delete_withdrawn_students(spark: SparkSession, root: str) -> DataFrame:
    """Delete students with status 0 and every enrolment and evaluation row that
    names them; store the three tables and report rows before and after.
    Running it again on the stored tables deletes nothing more."""
    withdrawn = Sources(spark, root).student.where(F.col("status") == 0).select("id")
    return _cascade(spark, root, ["student", "enrolment", "student_eval"], {"student": withdrawn},
                    "after_cascade")


def delete_academic_year(spark: SparkSession, root: str, ayid: int = 101) -> DataFrame:
    """Delete an academic year with everything that hangs on it: its enrolment and
    assessments, their questions, and the marks given for these. Store the four tables
    and report rows before and after."""
    year = spark.createDataFrame([(ayid,)], "id int")
    return _cascade(spark, root, ["enrolment", "assessment", "question", "student_eval"],
                    {"academic_year": year}, f"without_year_{ayid}")
