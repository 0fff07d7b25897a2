"""Probable repeats, published results, area pages and constituency reports."""

import datetime as dt
import random

from pyspark.sql import functions as F

from schoolstats.operators.students import (anonymous_results, hidden_value, probable_duplicates,
                                            student_key)
from schoolstats.plans import area_info, assessment, constituencies, reference_sql, students
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:])


def test_duplicates_match_comparing_all_pairs(spark):
    # Made-up names of few letters, so that many differ by one character.
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("aB é") for _ in range(rng.randrange(8))),
             rng.choice([dt.date(2015, 1, 1), dt.date(2016, 5, 9), None])) for i in range(250)]
    rows += [(900, None, dt.date(2015, 1, 1)), (901, " \t ", dt.date(2015, 1, 1)), rows[7]]
    found = {r.student_id: (r.group_id, r.group_size)
             for r in probable_duplicates(spark.createDataFrame(rows, "id long, name string, dob date")).collect()}
    people = {i: (" ".join(n.lower().split()), d) for i, n, d in rows if n and n.split() and d}
    label = {i: i for i in people}
    changed = True
    while changed:
        changed = False
        for i, (a, d) in people.items():
            for j, (b, e) in people.items():
                if label[j] < label[i] and d == e and one_slip(a, b):
                    label[i], changed = label[j], True
    sizes = {g: list(label.values()).count(g) for g in label.values()}
    assert found == {i: (g, sizes[g]) for i, g in label.items() if sizes[g] > 1}


def test_published_results_name_nobody_and_add_up(spark):
    root = data_dir("odd")
    rows = students.publish_raw_data(spark, root, "made-up secret")
    assert not {"stuid", "name", "dob", "cid"} & set(rows.columns)
    keys = ["school_id", "assessment_id", "class_id", "sex", "mt"]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("num"))
    facts = assessment.build_assessed_student_facts(spark, root)
    assert counted.exceptAll(facts).isEmpty() and facts.exceptAll(counted).isEmpty()
    ids = spark.range(100)
    one, other = (ids.select(student_key(F.col("id"), hidden_value(spark, s)).alias("k")).distinct() for s in ("a", "b"))
    assert one.count() == 100 and one.join(other, "k").isEmpty()


def test_area_pages_add_up(spark):
    root = data_dir("odd")
    pages = {r.area_id: r for r in area_info.refresh_area_info(spark, root).collect()}
    boundary = spark.read.parquet(f"{root}/boundary.parquet").distinct().collect()
    assert set(pages) == {b.id for b in boundary}
    districts = [b.id for b in boundary if b.parent == 0 and pages[b.id].num_schools]
    assert districts
    for district in districts:
        blocks = {b.id for b in boundary if b.parent == district}
        for figure in ("num_schools", "num_boys", "num_girls", "num_students"):
            assert pages[district][figure] == sum(pages[b][figure] for b in blocks)


def test_constituency_reports(spark):
    root = data_dir("sf0.01")
    got = constituencies.constituency_reports(spark, root).drop("constituency", "member")
    assert_same(got, duck(root), f"""
        WITH summary AS ({reference_sql.statement("school_enrolment_summary").rstrip().rstrip(";")}),
        consensus AS ({reference_sql.statement("facility_consensus").rstrip().rstrip(";")}),
        members AS (
            SELECT 'mla' AS kind, mla_const_id AS constituency_id, sid FROM school_constituency
            UNION SELECT 'mp', mp_const_id, sid FROM school_constituency),
        shares AS (
            SELECT kind, constituency_id, qtext, avg((value = 'Yes')::INT) AS share
            FROM members JOIN consensus ON school_id = sid WHERE qtext IS NOT NULL GROUP BY ALL),
        maps AS (SELECT kind, constituency_id, map_from_entries(list((qtext, share))) AS facilities
                 FROM shares GROUP BY ALL)
        SELECT m.kind, m.constituency_id, count(*) AS num_schools, sum(boys)::BIGINT AS boys,
               sum(girls)::BIGINT AS girls, sum(students)::BIGINT AS students,
               sum(num_stories)::BIGINT AS num_stories,
               coalesce(any_value(facilities), MAP {{}}) AS facilities
        FROM members m JOIN summary s ON s.school_id = m.sid
        JOIN elected_rep r ON r.id = m.constituency_id
        LEFT JOIN maps USING (kind, constituency_id)
        GROUP BY m.kind, m.constituency_id""")


def test_the_secret_stays_out_of_plans(spark):
    sittings = spark.createDataFrame([(1, 2, 3, 4, "1", "male", None, 50.0, "C")],
                                     "stuid long, assessment_id long, class_id long, school_id long, "
                                     "cohort string, sex string, mt string, score double, band string")
    tests = spark.createDataFrame([(2, 5, "p", "r")], "id long, pid long, programme string, name string")
    results = anonymous_results(sittings, tests, "made-up secret")
    assert len(results.first().student_key) == 64
    assert "made-up secret" not in results._jdf.queryExecution().toString()
