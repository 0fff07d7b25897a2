"""Student scores and bands, and the per-class cohort facts built from them.

A student's score in an assessment pools every usable question: marks
questions give (mark, maxmarks) when minmarks <= mark <= maxmarks, graded
questions give A=4 .. E=0 out of 4. A question repeated for a student counts
once, with its best usable value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.operators.dealing import dealt

# Points of each letter grade, out of GRADE_POSSIBLE.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "E": 0}
GRADE_POSSIBLE = 4

# Lower score edges of the bands, highest first; below the last edge is E.
BAND_EDGES = (("A", 80), ("B", 60), ("C", 40), ("D", 20))
LOWEST_BAND = "E"
BANDS = tuple(b for b, _ in BAND_EDGES) + (LOWEST_BAND,)
TOP_BANDS = ("A", "B")


def band_of(earned: Column, possible: Column) -> Column:
    """Band from exact sums: compares 100 * earned with edge * possible, so a score
    of exactly 20 is D whatever the decimal representation."""
    expr = None
    for band, edge in BAND_EDGES:
        cond = earned * 100 >= possible * edge
        expr = F.when(cond, band) if expr is None else expr.when(cond, band)
    return F.when(possible > 0, expr.otherwise(LOWEST_BAND))


def score_of(earned: Column, possible: Column) -> Column:
    return F.when(possible > 0,
                  F.lit(100.0) * earned.cast("double") / possible.cast("double"))


def question_values(student_eval: DataFrame, question: DataFrame) -> DataFrame:
    """One row per (stuid, assessment_id, qid) the student has any row for, with
    the best usable ``earned`` and the question's ``possible`` (both NULL when
    no row of it is usable).

    Rows are dealt by student, which is enough for every later step that counts or
    joins by student, so evaluation rows cross the network once. A student has few
    rows; the largest question can hold a tenth of all, so it is never a shuffle key.
    """
    q = question.select(F.col("id").alias("qid"), F.col("assid").alias("assessment_id"),
                        "qtype", "minmarks", "maxmarks")
    grade = F.upper(F.btrim("grade", F.lit(" ")))
    points = F.lit(None).cast("decimal(18,2)")
    for letter, value in GRADE_POINTS.items():
        points = F.when(grade == letter, F.lit(value).cast("decimal(18,2)")).otherwise(points)
    marks_ok = ((F.col("qtype") == 1) & F.col("mark").isNotNull()
                & (F.col("mark") >= F.col("minmarks")) & (F.col("mark") <= F.col("maxmarks")))
    earned = (F.when(marks_ok, F.col("mark").cast("decimal(18,2)"))
              .when(F.col("qtype") == 0, points))
    possible = (F.when(marks_ok, F.col("maxmarks"))
                .when((F.col("qtype") == 0) & points.isNotNull(),
                      F.lit(GRADE_POSSIBLE).cast("decimal(18,2)")))
    rows = (student_eval.join(q, "qid")
            .select("stuid", "qid", "assessment_id", earned.alias("earned"),
                    possible.alias("possible")))
    return dealt(rows, "stuid", student_eval.count()).groupBy("stuid", "assessment_id", "qid").agg(
        F.max("earned").alias("earned"), F.max("possible").alias("possible"))


def usable_values(student_eval: DataFrame, question: DataFrame) -> DataFrame:
    """The (stuid, assessment_id, qid) rows that have a usable value."""
    return question_values(student_eval, question).where(F.col("possible").isNotNull())


def pooled_scores(values: DataFrame, keys: list[str]) -> DataFrame:
    """Score and band per ``keys`` from pooled question values; NULL when none
    of the pooled values is usable."""
    return values.groupBy(*keys).agg(
        F.sum("earned").alias("earned"), F.sum("possible").alias("possible"),
        F.count("possible").cast("int").alias("num_questions")).select(
        *keys, score_of(F.col("earned"), F.col("possible")).alias("score"),
        band_of(F.col("earned"), F.col("possible")).alias("band"), "num_questions",
        "earned", "possible")


def student_scores(student_eval: DataFrame, question: DataFrame) -> DataFrame:
    """Each student's score and band in each assessment with a usable question."""
    return pooled_scores(usable_values(student_eval, question), ["stuid", "assessment_id"]).select(
        "stuid", "assessment_id", "score", "band", "num_questions")


def sittings(student_eval: DataFrame, question: DataFrame) -> DataFrame:
    """(stuid, assessment_id, score, band) for every assessment a student has any
    row in; ``score`` and ``band`` are NULL when no row is usable."""
    return pooled_scores(question_values(student_eval, question),
                         ["stuid", "assessment_id"]).select("stuid", "assessment_id", "score", "band")


def class_dimension(classroom: DataFrame, school: DataFrame, boundary: DataFrame) -> DataFrame:
    """Class id to school id, the cohort (class name trimmed of blanks) and the
    type of the school's cluster row. School and boundary ids are unique, so
    these joins never multiply classes."""
    clusters = boundary.select(F.col("id").alias("bid"), F.col("type").alias("area_type"))
    schools = school.select(F.col("id").alias("school_id"), "bid")
    return (classroom.select(F.col("id").alias("class_id"), F.col("sid").alias("school_id"),
                             F.btrim("name", F.lit(" ")).alias("cohort"))
            .join(schools, "school_id").join(clusters, "bid").drop("bid"))


def sittings_in_classes(student_eval: DataFrame, question: DataFrame, assessment: DataFrame,
                        student: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Every (student, assessment, class) a sitting is counted under, before the
    class's school is known: each enrolment row of the student in the
    assessment's year, of any status. ``band`` is NULL when the student has no
    usable question.

    Sittings, enrolment and students meet on the student id alone, the year
    being a filter after the join. A repeated enrolment row counts once per
    assessment and class.
    """
    sat = sittings(student_eval, question)
    tests = assessment.select(F.col("id").alias("assessment_id"), F.col("ayid").alias("_test_year"),
                              "programme_type")
    classes = enrolment.select("stuid", "ayid", F.col("clid").alias("class_id"))
    people = student.select(F.col("id").alias("stuid"), "sex", "mt")
    return (sat.join(tests, "assessment_id").join(classes, "stuid")
            .where(F.col("ayid") == F.col("_test_year")).join(people, "stuid")
            .dropDuplicates(["stuid", "assessment_id", "class_id"])
            .select("stuid", "assessment_id", "programme_type", "class_id", "sex", "mt", "score", "band"))


def in_matching_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows joined to their class's school and cohort, kept when the school's
    area type equals the programme type."""
    return (rows.join(classes, "class_id")
            .where(F.col("area_type") == F.col("programme_type"))
            .drop("area_type", "programme_type"))


def assessed_students(student_eval: DataFrame, question: DataFrame, assessment: DataFrame,
                      student: DataFrame, enrolment: DataFrame, classes: DataFrame) -> DataFrame:
    """Student-level rows (stuid, assessment_id, class_id, school_id, cohort, sex,
    mt, score, band) of every counted sitting."""
    return in_matching_classes(
        sittings_in_classes(student_eval, question, assessment, student, enrolment), classes)


def cohort_results(student_eval: DataFrame, question: DataFrame, assessment: DataFrame,
                   student: DataFrame, enrolment: DataFrame, classes: DataFrame) -> DataFrame:
    """Students per (school, assessment, class, cohort, sex, mt, band); the NULL
    band holds students without a score. Counted at class grain first, with
    partial aggregation before the shuffle, then joined to the class lookup."""
    rows = sittings_in_classes(student_eval, question, assessment, student, enrolment)
    per_class = (rows.groupBy("assessment_id", "programme_type", "class_id", "sex", "mt", "band")
                 .agg(F.count(F.lit(1)).alias("num")))
    return in_matching_classes(per_class, classes).select(
        "school_id", "assessment_id", "class_id", "cohort", "sex", "mt", "band", "num")


def assessed_facts(results: DataFrame) -> DataFrame:
    """Denominators: distinct assessed students per (school, assessment, class,
    sex, mt). Each student has one band (or none) per assessment, so summing
    the band groups, the unscored one included, counts every student once."""
    return (results.groupBy("school_id", "assessment_id", "class_id", "sex", "mt")
            .agg(F.sum("num").cast("long").alias("num")))


def band_facts(results: DataFrame) -> DataFrame:
    """Numerators: distinct students per band at the denominators' grain."""
    return results.where(F.col("band").isNotNull()).select(
        "school_id", "assessment_id", "class_id", "sex", "mt", "band",
        F.col("num").cast("long").alias("num"))


def score_bin_of(earned: Column, possible: Column, width: int = 10) -> Column:
    """Lower edge of the ``width``-point score bin, from exact sums: the largest
    edge e with 100 * earned >= e * possible; a full score falls in the top bin."""
    edges = list(range(100 - width, -1, -width))
    expr = None
    for edge in edges:
        cond = earned * 100 >= possible * edge
        expr = F.when(cond, F.lit(edge)) if expr is None else expr.when(cond, F.lit(edge))
    return F.when(possible > 0, expr)


def score_histogram(values: DataFrame, width: int = 10) -> DataFrame:
    """Students per assessment and score bin."""
    per_student = values.groupBy("stuid", "assessment_id").agg(
        F.sum("earned").alias("earned"), F.sum("possible").alias("possible"))
    return (per_student.select("assessment_id",
                               score_bin_of(F.col("earned"), F.col("possible"), width).alias("bin_start"))
            .where(F.col("bin_start").isNotNull())
            .groupBy("assessment_id", "bin_start").agg(F.count(F.lit(1)).alias("num_students")))
