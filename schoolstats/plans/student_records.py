"""Checked load of student records: students, classes, enrolment and marks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.operators.integrity import broken_rules
from schoolstats.operators.loading import with_reasons
from schoolstats.schemas import DEFAULTS, DOMAINS, MAX_LENGTHS, PRIMARY_KEYS, TABLES
from schoolstats.sources.sinks import write_partitions
from schoolstats.sources.tables import conform


def load_records(delivery: Mapping[str, DataFrame], question: DataFrame, store: str) -> DataFrame:
    """Load a delivery of ``student``, ``classroom``, ``enrolment`` and ``student_eval``
    and return the accepted students with their numbers of enrolments and marks.

    Columns that the delivery lacks get their declared default. A row is rejected when it
    breaks a rule, when rows that differ share its key, or when it names no accepted
    student or class, or no question; so what hangs on a rejected row goes with it. Rows
    that repeat load once, but enrolment has no key and keeps each. Each table is stored
    in one pass under ``store``: accepted rows in the partition ``accepted=true``, the
    others with all their reasons in ``accepted=false``. The same delivery gives the same
    tables again.
    """
    def load(name: str, parents: Mapping[str, DataFrame]) -> DataFrame:
        rows = conform(delivery[name], TABLES[name], DEFAULTS.get(name))
        broken = broken_rules(DOMAINS.get(name, {}), MAX_LENGTHS.get(name, {}))
        checked = with_reasons(rows, broken, parents, PRIMARY_KEYS.get(name, ()))
        stored = write_partitions(checked.withColumn("accepted", F.size("reasons") == 0),
                                  f"{store}/{name}", "accepted")
        return stored.where("accepted")

    student, classroom = load("student", {}), load("classroom", {})
    questions = question.select("id").dropna().distinct()
    enrolment = load("enrolment", {"stuid": student, "clid": classroom})
    marks = load("student_eval", {"stuid": student, "qid": questions})

    def rows_per_student(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("stuid").alias("id")).agg(F.count("*").alias(name))

    counts = ("num_enrolments", "num_marks")
    return (student.join(rows_per_student(enrolment, counts[0]), "id", "left")
            .join(rows_per_student(marks, counts[1]), "id", "left")
            .fillna(0, counts).select(F.col("id").alias("student_id"), "sex", "mt", *counts))
