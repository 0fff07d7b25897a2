"""Invariants on generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from schoolstats.operators import enrolment

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

LANGS = ["Kannada", "Urdu", "Tamil", "Hindi", "Other", "Telugu", "kannada ", "Marathi"]


@SLOW
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(LANGS), st.integers(0, 20)),
                min_size=1, max_size=40))
def test_top_languages_keep_totals(spark, rows):
    counts = spark.createDataFrame(rows, "school_id long, mt string, num long")
    out = enrolment.top_languages(counts).collect()
    totals = {}
    for s, _, n in rows:
        totals[s] = totals.get(s, 0) + n
    got = {}
    for r in out:
        got[r["school_id"]] = got.get(r["school_id"], 0) + r["num"]
        assert r["mt"] != "Other"
    assert {s: n for s, n in got.items() if n} == {s: n for s, n in totals.items() if n}
    per_school = {}
    for r in out:
        per_school.setdefault(r["school_id"], []).append(r)
    for rs in per_school.values():
        assert len([r for r in rs if r["mt"] != "Others"]) <= 4
        assert sorted(r["position"] for r in rs) == list(range(1, len(rs) + 1))


points = st.lists(st.tuples(st.floats(-89.99, 89.99), st.floats(-180, 180)), min_size=2, max_size=25)


def test_input_partitioning_changes_nothing(spark):
    import os

    from schoolstats.operators import hierarchy, scores
    from schoolstats.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = {n: read_table(spark, root, n) for n in
         ["enrolment", "student", "classroom", "school", "boundary", "student_eval", "question",
          "assessment"]}

    def run(parts):
        r = {n: df.repartition(parts) for n, df in t.items()}
        facts = enrolment.enrolment_facts(r["enrolment"], r["student"], r["classroom"], r["school"])
        dim = hierarchy.flatten_hierarchy(r["boundary"], r["school"])
        rollup = enrolment.enrolment_rollup(facts, dim)
        classes = scores.class_dimension(r["classroom"], r["school"], r["boundary"])
        results = scores.cohort_results(r["student_eval"], r["question"], r["assessment"],
                                        r["student"], r["enrolment"], classes)
        return [sorted(map(tuple, df.collect()), key=repr) for df in (facts, rollup, results)]

    assert run(1) == run(13)
