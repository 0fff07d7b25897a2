"""Hand-built cases for decisions that the regular tables may not exercise."""

import datetime as dt
import random
from decimal import Decimal
from pyspark.sql import functions as F

from schoolstats.operators import assessment as assess
from schoolstats.operators import enrolment as enrol
from schoolstats.operators import geo, hierarchy, photos, scores, visits
from schoolstats.plans import enrolment as enrolment_jobs
from schoolstats.plans import streams
from schoolstats.schemas import SURVEY_QUESTION, VISIT_SUBMISSION
from tests.conftest import data_dir

D = dt.date(2024, 7, 1)


def test_peer_levels_keep_their_own_totals(spark):
    keys = "pid long, level string, entity_id long, cohort string, round_name string, " \
           "round_start date, band string, num long, den long, pct double"
    rows = [(1, "school", 10, "3", "Base", D, "A", 1, 2, 50.0),
            (1, "cluster", 20, "3", "Base", D, "A", 2, 8, 25.0),
            (1, "block", 30, "3", "Base", D, "A", 4, 40, 10.0),
            (1, "district", 40, "3", "Base", D, "A", 5, 100, 5.0),
            (1, "district", 40, "4", "Base", D, "A", 9, 9, 100.0)]
    progress = spark.createDataFrame(rows, keys)
    dim = spark.createDataFrame([(10, 20, 30, 40)], "school_id long, cluster_id long, block_id long, "
                                                    "district_id long")
    got = {r["peer_level"]: r["pct"] for r in assess.peer_comparison(progress, dim).collect()}
    assert got == {"school": 50.0, "cluster": 25.0, "block": 10.0, "district": 5.0}


def test_top_languages_ties_and_other(spark):
    counts = spark.createDataFrame(
        [(1, "Hindi", 5), (1, "Urdu", 5), (1, "Tamil", 2),
         (2, "English", 9), (2, "Other", 8), (2, "Hindi", 7), (2, "Urdu", 6), (2, "Tamil", 2),
         (2, " nepali ", 1)], "school_id long, mt string, num long")
    got = [(r["school_id"], r["mt"], r["num"], r["position"])
           for r in enrol.top_languages(counts).orderBy("school_id", "position").collect()]
    assert got == [(1, "Hindi", 5, 1), (1, "Urdu", 5, 2), (1, "Tamil", 2, 3),
                   (2, "Others", 11, 1), (2, "English", 9, 2), (2, "Hindi", 7, 3), (2, "Urdu", 6, 4)]


def test_rounds_sharing_name_and_date_sum_both_sides(spark):
    # Two assessments form one round: 3 of 10 and 5 of 30 students in band A.
    results = spark.createDataFrame(
        [(1, "school", 1, "3", "Mid", D, "A", 3), (1, "school", 1, "3", "Mid", D, None, 7),
         (1, "school", 1, "3", "Mid", D, "A", 5), (1, "school", 1, "3", "Mid", D, "B", 25)],
        "pid long, level string, entity_id long, cohort string, round_name string, "
        "round_start date, band string, num long")
    got = {r["band"]: (r["num"], r["den"], r["pct"]) for r in assess.band_shares(
        results, ["pid", "level", "entity_id", "cohort", "round_name", "round_start"]).collect()}
    assert got == {"A": (8, 40, 20.0), "B": (25, 40, 62.5)}


def test_two_baselines_count_each_sitting(spark):
    results = spark.createDataFrame(
        [(1, "school", 1, "3", "A", 4), (1, "school", 1, "3", None, 6),
         (1, "school", 1, "3", "A", 6), (1, "school", 1, "3", "C", 4)],
        "pid long, level string, entity_id long, cohort string, band string, num long")
    got = {r["band"]: r["pct"] for r in
           assess.band_shares(results, ["pid", "level", "entity_id", "cohort"]).collect()}
    assert got == {"A": 50.0, "C": 20.0}


def test_facility_veto(spark):
    answers = spark.createDataFrame(
        [(1, "q", "YES"), (1, "q", "available but not functional"), (2, "q", "yes"), (2, "q", "no"),
         (3, "q", "yes"), (3, "q", None), (4, "q", " yes")],
        "school_id long, qtext string, answer string")
    got = {r["school_id"]: r["value"] for r in visits.facility_consensus(answers).collect()}
    assert got == {1: "Yes", 2: "No or Not known", 3: "No or Not known", 4: "No or Not known"}


def _visits(spark, rows):
    # Made-up visit reports for the test.
    full = [(sid, dt.datetime(2024, 6, 1), "school", school, "N", "a@b.org", None, date, "c", boxes,
             None, "N") for sid, school, date, boxes in rows]
    return spark.createDataFrame(full, VISIT_SUBMISSION)


def test_visit_dates_and_counts(spark):
    v = _visits(spark, [(1, "7", "01/02/2012", None), (2, "7", "01-02-2012", None),
                        (3, " 7 ", None, None)])
    school = spark.createDataFrame([(7,)], "id long")
    summary = visits.visit_summary(visits.visits_of_schools(visits.normalise_visits(v), school)).first()
    assert (summary["num_stories"], summary["num_dated_visits"], summary["dates"]) == (3, 2, ["01-02-2012"])


def test_repeated_and_unknown_answer_fields(spark):
    v = _visits(spark, [(1, "7", "1/1/2024", "schoolq1|yes,schoolq1|no"),
                        (2, "7", "1/1/2024", "schoolq1|yes,mystery|yes"),
                        (3, "7", "1/1/2024", "schoolq1")])
    questions = spark.createDataFrame([(11, 1, "Toilets", "schoolq1", "radio", None)], SURVEY_QUESTION)
    entries = visits.answer_entries(v, questions)
    answers = [tuple(r) for r in visits.parse_answers(entries).collect()]
    assert answers == [(1, 11, "no")]
    flags = {r["submission_id"]: r["bad_answers"] for r in visits.entry_flags(entries).collect()}
    assert flags == {1: False, 2: True, 3: True}


def test_enrolment_rows_count_but_students_once(spark):
    enrolment = spark.createDataFrame([(1, 10, 102, 1), (1, 10, 102, 1)],
                                      "stuid long, clid long, ayid int, status int")
    student = spark.createDataFrame([(1, 1, "female", "Urdu")], "id long, cid long, sex string, mt string")
    classroom = spark.createDataFrame([(10, 5, "3 ")], "id long, sid long, name string")
    school = spark.createDataFrame([(5, 9, "S")], "id long, bid long, name string")
    facts = enrol.enrolment_facts(enrolment, student, classroom, school, 102).first()
    assert facts["num"] == 2
    evals = spark.createDataFrame([(100, 1, Decimal("5.00"), None)], "qid long, stuid long, mark decimal(5,2), "
                                                         "grade string")
    question = spark.createDataFrame([(100, 50, 1, Decimal("10.00"), Decimal("0.00"))], "id long, assid long, qtype int, "
                                                                "maxmarks decimal(18,2), minmarks decimal(18,2)")
    assessment = spark.createDataFrame([(50, 102, 1)], "id long, ayid int, programme_type int")
    boundary = spark.createDataFrame([(9, 1)], "id long, type int")
    classes = scores.class_dimension(classroom, school, boundary)
    results = scores.cohort_results(evals, question, assessment, student, enrolment, classes)
    assert [(r["band"], r["num"]) for r in results.collect()] == [("C", 1)]


def test_broken_chains_and_childless_blocks(spark):
    boundary = spark.createDataFrame(
        [(1, 0, "D"), (2, 1, "B"), (3, 2, "C"), (4, 1, "Empty block"), (5, 99, "Orphan cluster")],
        "id long, parent long, name string")
    school = spark.createDataFrame([(100, 3, "S1"), (101, 5, "S2")], "id long, bid long, name string")
    dim = hierarchy.flatten_hierarchy(boundary.withColumn("type", F.lit(1)), school)
    assert [r["school_id"] for r in dim.collect()] == [100]
    children = {(r["parent_id"], r["child_id"]) for r in hierarchy.child_areas(boundary).collect()}
    assert children == {(1, 2), (2, 3)}


def test_same_bytes_two_names_one_blob(spark):
    photo = [("a.jpg", bytearray(b"same"), "Y"), ("b.png", bytearray(b"same"), "N")]
    rows = [(1, dt.datetime(2024, 6, 1), "school", "7", None, None, None, None, None, None, photo, "N")]
    uploads = photos.photo_contents(spark.createDataFrame(rows, VISIT_SUBMISSION))
    assert uploads.count() == 2
    assert photos.distinct_blobs(uploads).count() == 1


def test_radius_across_the_pole_and_date_line(spark):
    pts = spark.createDataFrame([(1, 89.999, 10.0), (2, 89.999, -170.0), (3, 0.0, 179.995),
                                 (4, 0.0, -179.995), (5, 0.0, 0.0)], "school_id long, lat double, lon double")
    got = {(r["school_id"], r["other_school_id"]) for r in geo.within_radius(pts).collect()}
    assert got == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_reruns_change_nothing(spark):
    root = data_dir("sf0.01")
    first = sorted(map(tuple, enrolment_jobs.build_enrolment_facts(spark, root).collect()), key=repr)
    again = sorted(map(tuple, enrolment_jobs.build_enrolment_facts(spark, root).collect()), key=repr)
    assert first == again
    once = sorted(map(tuple, streams.ingest_visit_batch(spark, root).collect()), key=repr)
    twice = sorted(map(tuple, streams.ingest_visit_batch(spark, root).collect()), key=repr)
    assert once == twice and len(once) == len({r[0] for r in once})


def test_second_cascade_deletes_nothing(spark):
    from schoolstats.operators import integrity
    from schoolstats.plans.inputs import Sources

    s = Sources(spark, data_dir("odd"))
    tables = {"student": s.student, "enrolment": s.enrolment, "student_eval": s.student_eval}
    refs = [("enrolment", "stuid", "student"), ("student_eval", "stuid", "student")]

    def delete(from_tables):
        withdrawn = from_tables["student"].where(F.col("status") == 0).select("id")
        return integrity.without_doomed(
            from_tables, integrity.doomed_keys(from_tables, {"student": withdrawn}, refs), refs)

    def sizes(of_tables):
        return {name: df.count() for name, df in of_tables.items()}

    kept = delete(tables)
    assert sizes(delete(kept)) == sizes(kept)
    assert sizes(kept)["student"] < sizes(tables)["student"]
    assert sizes(kept)["enrolment"] < sizes(tables)["enrolment"]


def test_ancestor_walk_stops_at_roots_gaps_and_cycles(spark):
    from schoolstats.operators import graph

    boundary = spark.createDataFrame(
        [(1, 2, "a"), (2, 1, "b"),            # a two-area cycle
         (3, 4, "c"), (4, 0, "d"),            # a chain to a root
         (5, 77, "e"), (6, None, "f")],       # a missing parent; a NULL parent
        "id long, parent long, name string")
    got = {(r["area_id"], r["ancestor_id"]): (r["depth"], r["complete"])
           for r in graph.ancestor_closure(boundary).collect()}
    assert got == {(1, 2): (1, False), (2, 1): (1, False), (3, 4): (1, True)}


def test_components_of_a_long_chain_and_singletons(spark):
    from schoolstats.operators import graph

    chain = [(i, i + 1) for i in range(100, 160)]            # one path of 61 nodes
    star = [(7, 3), (9, 3), (3, 5)]                          # a small group, smallest id 3
    nodes = spark.createDataFrame([(n,) for n in list(range(100, 161)) + [3, 5, 7, 9, 42]], "node long")
    edges = spark.createDataFrame(list(reversed(chain)) + star, "src long, dst long")
    got = {r["node"]: r["label"] for r in graph.connected_components(nodes, edges).collect()}
    assert all(got[n] == 100 for n in range(100, 161))
    assert {got[n] for n in (3, 5, 7, 9)} == {3}
    assert got[42] == 42
