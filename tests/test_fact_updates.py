"""Stored facts after an update equal a full build, and only changed parts are rewritten."""

import os

import pytest
from pyspark.sql import functions as F

from schoolstats.operators import scores
from schoolstats.operators.enrolment import enrolment_facts
from schoolstats.plans.fact_updates import update_facts
from schoolstats.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

NAMES = ("student_eval", "question", "assessment", "student", "enrolment", "classroom", "school", "boundary")


def files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names
            if name.endswith(".parquet") and "source_states" not in folder}


def changes(done):
    return {(r.kind, r.id): r.change for r in done.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: read_table(spark, data_dir("sf0.01"), name) for name in NAMES}


def test_only_what_changed_is_rebuilt(spark, tables, tmp_path):
    store = str(tmp_path)
    assert set(changes(update_facts(tables, store)).values()) <= {"rebuilt", "kept"}
    first = files(store)
    assert set(changes(update_facts(tables, store)).values()) == {"kept"}
    assert files(store) == first

    tests = {r.id: r.ayid for r in tables["assessment"].collect()}
    changed = tables["question"].where("assid is not null").orderBy("id").first()
    new = tables | {
        "enrolment": tables["enrolment"].where("ayid <> 103"),
        "student_eval": tables["student_eval"].where(F.col("qid") != changed.id)}
    done = update_facts(new, store)
    expected = {("year", 101): "kept", ("year", 102): "kept", ("year", 103): "removed"} | {
        ("assessment", i): "removed" if year == 103 else "rebuilt" if i == changed.assid else "kept"
        for i, year in tests.items()}
    assert changes(done) == expected
    for path, written in files(store).items():
        touched = any(f"{column}={number}{os.sep}" in path for (kind, number), change in expected.items()
                      if change != "kept" for column in [{"year": "ayid", "assessment": "assessment_id"}[kind]])
        assert touched or first[path] == written

    results = scores.cohort_results(
        *(new[n] for n in ("student_eval", "question", "assessment", "student", "enrolment")),
        scores.class_dimension(new["classroom"], new["school"], new["boundary"]))
    full = {"enrolment_facts": enrolment_facts(*(new[n] for n in ("enrolment", "student", "classroom", "school"))),
            "assessed_student_facts": scores.assessed_facts(results), "score_band_facts": scores.band_facts(results)}
    for name, facts in full.items():
        stored = spark.read.schema(facts.schema).parquet(f"{store}/{name}").select(facts.columns)
        assert sorted(spark_rows(stored)[0], key=str) == sorted(spark_rows(facts)[0], key=str)
    sums = {(r.kind, r.id): r.num_students for r in done.collect()}
    assert sums["year", 103] == 0 and sums["year", 101] == full["enrolment_facts"].where("ayid = 101").agg(
        F.sum("num")).first()[0]
