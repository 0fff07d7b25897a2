"""Bring stored facts up to date, rebuilding only the years and assessments that a
change in the school data touches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.operators import scores
from schoolstats.operators.enrolment import enrolment_facts
from schoolstats.sources.sinks import write_partitions, write_table
from schoolstats.sources.tables import read_stored

YEAR, ASSESSMENT = "year", "assessment"
KEPT, REBUILT, REMOVED = "kept", "rebuilt", "removed"


def _state(*columns: str, where: Column | None = None) -> Column:
    """What tells one set of rows from another, in whatever order they come."""
    row = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")
    counted = F.lit(True) if where is None else where
    return F.concat_ws("/", F.count(F.when(counted, 1)), F.coalesce(F.sum(F.when(counted, row)), F.lit(0)))


def source_states(tables: Mapping[str, DataFrame]) -> dict[tuple[str, int], str]:
    """State of the rows behind the facts of every year and every assessment whose year
    has enrolment. There is one entry for each, however large the tables are.

    Students, classes, schools and areas are part of every state: when one of them
    changes in a way that facts can show, all facts are rebuilt.
    """
    lookups = {"student": ["id", "sex", "mt"], "classroom": ["id", "sid"],
               "school": ["id", "name", "bid"], "boundary": ["id", "type"]}
    shared = "|".join(row[0] for row in reduce(DataFrame.union, [
        tables[name].agg(_state(*columns).alias("state")) for name, columns in lookups.items()]).collect())
    years = tables["enrolment"].groupBy("ayid").agg(
        _state("stuid", "clid", where=F.col("status") == 1).alias("enrolled"),
        _state("stuid", "clid").alias("listed"))
    asked = tables["question"].groupBy(F.col("assid").alias("id")).agg(
        _state("id", "qtype", "minmarks", "maxmarks").alias("questions"))
    marks = (tables["student_eval"].join(tables["question"].select(F.col("id").alias("qid"), "assid"), "qid")
             .groupBy(F.col("assid").alias("id")).agg(_state("qid", "stuid", "mark", "grade").alias("marks")))
    tests = (tables["assessment"].join(years, "ayid").join(asked, "id", "left").join(marks, "id", "left")
             .select(F.lit(ASSESSMENT).alias("kind"), F.col("id").cast("long"), F.concat_ws(
                 "|", "ayid", "programme_type", "listed", F.coalesce("questions", F.lit("")),
                 F.coalesce("marks", F.lit(""))).alias("state")))
    found = tests.union(years.select(F.lit(YEAR), F.col("ayid").cast("long"), "enrolled")).collect()
    return {(row.kind, row.id): f"{row.state}|{shared}" for row in found}


def update_facts(tables: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Update the enrolment, assessed-student and score-band facts under ``store`` to the
    given tables, and return what was done.

    Rows: (kind, id, change, num_students, num_banded) for every year and assessment,
    with the sums of its facts afterwards. What left the source loses its facts; files of
    years and assessments that did not change are left alone. The states of the source
    are stored last, so a run that failed is repeated by the next one. A first run builds
    everything.
    """
    student, enrolment = tables["student"], tables["enrolment"]
    spark = student.sparkSession
    states = f"{store}/source_states"
    schema = "kind string, id long, state string"
    before = {(r.kind, r.id): r.state for r in read_stored(spark, states, schema).collect()}
    after = source_states(tables)
    listed = {(ASSESSMENT, row.id) for row in tables["assessment"].select("id").collect()}
    changes = {key: REMOVED if key in before and key not in after
               else KEPT if before.get(key) == after.get(key) else REBUILT
               for key in before.keys() | after.keys() | listed}

    def ids(kind: str, *wanted: str) -> list[int]:
        return [number for (k, number), change in changes.items() if k == kind and change in wanted]

    years, tests = ids(YEAR, REBUILT), ids(ASSESSMENT, REBUILT)
    enrolled = write_partitions(
        enrolment_facts(enrolment.where(F.col("ayid").isin(years)), student, tables["classroom"], tables["school"]),
        f"{store}/enrolment_facts", "ayid", ids(YEAR, REBUILT, REMOVED))
    chosen = tables["assessment"].where(F.col("id").isin(tests))
    results = scores.cohort_results(
        tables["student_eval"], tables["question"].where(F.col("assid").isin(tests)), chosen, student,
        enrolment, scores.class_dimension(tables["classroom"], tables["school"], tables["boundary"])).persist()
    stale = ids(ASSESSMENT, REBUILT, REMOVED)
    assessed = write_partitions(scores.assessed_facts(results), f"{store}/assessed_student_facts",
                                "assessment_id", stale)
    banded = write_partitions(scores.band_facts(results), f"{store}/score_band_facts", "assessment_id", stale)
    results.unpersist()
    write_table(spark.createDataFrame([(*key, state) for key, state in after.items()], schema), states)

    def totals(facts: DataFrame, kind: str, id_column: str, name: str) -> DataFrame:
        return facts.groupBy(F.lit(kind).alias("kind"), F.col(id_column).cast("long").alias("id")).agg(
            F.sum("num").cast("long").alias(name))

    students = totals(enrolled, YEAR, "ayid", "num_students").union(
        totals(assessed, ASSESSMENT, "assessment_id", "num_students"))
    done = spark.createDataFrame([(*key, change) for key, change in changes.items()],
                                 "kind string, id long, change string")
    return (done.join(students, ["kind", "id"], "left")
            .join(totals(banded, ASSESSMENT, "assessment_id", "num_banded"), ["kind", "id"], "left")
            .select("kind", "id", "change", F.coalesce("num_students", F.lit(0)).alias("num_students"),
                    F.when(F.col("kind") == ASSESSMENT, F.coalesce("num_banded", F.lit(0))).alias("num_banded")))
