"""The checked load of student records on a small delivery made up for the test."""

from collections import Counter

from schoolstats.plans.student_records import load_records

STUDENTS = [(1, 1, "male"), (1, 1, "male"), (2, 2, "female"), (2, 3, "female"), (3, 4, "x"), (4, 5, None)]
CLASSES = [(7, 1, "1", "A"), (8, 1, "2", "AB"), (9, 1, "3", None), (9, 2, "3", None)]
ENROLMENT = [(1, 7, 101, 1), (1, 7, 101, 1), (1, 8, 101, 1), (2, 7, 101, 1), (3, 9, 101, 1), (4, 7, 102, 0)]
MARKS = [(5, 1, "A"), (5, 1, "A"), (6, 1, "A"), (6, 1, None), (5, 2, "B"), (5, 4, "long"), (99, 4, "A"), (6, 4, None)]


def test_rejections_spread_to_child_rows(spark, tmp_path):
    delivery = {
        "student": spark.createDataFrame(STUDENTS, "id long, cid long, sex string"),
        "classroom": spark.createDataFrame(CLASSES, "id long, sid long, name string, section string"),
        "enrolment": spark.createDataFrame(ENROLMENT, "stuid long, clid long, ayid int, status int"),
        "student_eval": spark.createDataFrame(MARKS, "qid long, stuid long, grade string"),
    }
    question = spark.createDataFrame([(5,), (6,), (6,), (None,)], "id long")
    for _ in range(2):
        got = load_records(delivery, question, str(tmp_path)).collect()
        assert sorted(map(tuple, got)) == [(1, "male", "English", 2, 1), (4, None, "English", 1, 1)]

    def stored(name, columns):
        rows = spark.read.parquet(f"{tmp_path}/{name}").collect()
        return Counter((*[r[c] for c in columns], *r.reasons) for r in rows), Counter(str(r.accepted) for r in rows)

    assert stored("student", ["id", "cid"]) == (Counter(
        [(1, 1), (2, 2, "key_conflict"), (2, 3, "key_conflict"), (3, 4, "sex_domain"), (4, 5)]),
        {"true": 2, "false": 3})
    assert stored("classroom", ["id"])[0] == Counter(
        [(7,), (8, "section_length"), (9, "key_conflict"), (9, "key_conflict")])
    assert stored("enrolment", ["stuid", "clid"])[0] == Counter(
        [(1, 7), (1, 7), (1, 8, "clid_unknown"), (2, 7, "stuid_unknown"),
         (3, 9, "clid_unknown", "stuid_unknown"), (4, 7)])
    assert stored("student_eval", ["qid", "stuid"])[0] == Counter(
        [(5, 1), (6, 1, "key_conflict"), (6, 1, "key_conflict"), (5, 2, "stuid_unknown"),
         (5, 4, "grade_length"), (99, 4, "qid_unknown"), (6, 4)])


def test_marks_cross_the_network_once(spark):
    from pyspark.sql import functions as F

    from schoolstats.operators.loading import with_reasons

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marks = spark.createDataFrame(MARKS, "qid long, stuid long, grade string")
        checked = with_reasons(marks, F.array().cast("array<string>"),
                               {"stuid": spark.range(10)}, ["qid", "stuid"])
        plan = checked._jdf.queryExecution().executedPlan().toString()
        # One exchange of the marks and one of the accepted students.
        assert plan.count("Exchange") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tasks_hold_a_bounded_number_of_rows(spark):
    from schoolstats.operators.dealing import ROWS_PER_TASK, dealt

    rows = spark.range(100)
    assert dealt(rows, "id", 50 * ROWS_PER_TASK).rdd.getNumPartitions() == 50
    assert sorted(r.id for r in dealt(rows, "id", 50 * ROWS_PER_TASK).collect()) == list(range(100))
