"""Model jobs: endline score prediction and dropout risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import assessment as assess_ops
from schoolstats.operators import enrolment as enrol_ops
from schoolstats.operators import models, scores
from schoolstats.plans.inputs import Sources

PROFILE = ["sex", "mt", "cohort"]


def _student_profiles(s: Sources) -> DataFrame:
    """(stuid, ayid, sex, mt, cohort): the smallest cohort name among the
    student's enrolment rows of the year, any status."""
    rooms = s.classroom.select(F.col("id").alias("clid"), F.btrim("name", F.lit(" ")).alias("cohort"))
    cohorts = (s.enrolment.select("stuid", "clid", "ayid").join(rooms, "clid")
               .groupBy("stuid", "ayid").agg(F.min("cohort").alias("cohort")))
    people = s.student.select(F.col("id").alias("stuid"), "sex", "mt")
    return cohorts.join(people, "stuid", "left")


def endline_rows(s: Sources) -> DataFrame:
    """First and last round scores of school programmes with two or more rounds,
    with the student's profile in the programme's year."""
    rounds = assess_ops.programme_rounds(s.assessment).where(F.col("programme_type") == 1)
    values = scores.usable_values(s.student_eval, s.question)
    by_round = assess_ops.round_scores(values, rounds)
    first = by_round.where(F.col("kind") == "first").select(
        "stuid", "pid", "ayid", F.col("score").alias("baseline_score"))
    last = by_round.where(F.col("kind") == "last").select(
        "stuid", "pid", F.col("score").alias("endline_score"))
    return (first.where(F.col("baseline_score").isNotNull()).join(last, ["stuid", "pid"], "left")
            .join(_student_profiles(s), ["stuid", "ayid"], "left"))


def endline_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict each student's endline score in the latest school programme from
    the baseline score and profile, with a model learned on earlier years."""
    s = Sources(spark, root)
    rows = endline_rows(s)
    tagged = rows.join(enrol_ops.year_flags(rows.select("ayid")).select("ayid", "is_latest"), "ayid")
    train = tagged.where(~F.col("is_latest") & F.col("endline_score").isNotNull())
    target = tagged.where(F.col("is_latest"))
    model = models.fit_endline_model(train, PROFILE)
    return models.predict_endline(model, target, PROFILE).select(
        "stuid", "pid", "baseline_score", "predicted")


def dropout_rows(s: Sources) -> DataFrame:
    """One row per student enrolled (status 1) in a year, with profile features
    and ``label`` 1 when the student has no status 1 enrolment the next year
    (NULL when the table holds no next year)."""
    enrolled = enrol_ops.enrolled_students(s.enrolment, s.classroom, s.school)
    per_year = enrolled.groupBy("stuid", "ayid").agg(
        F.count(F.lit(1)).cast("double").alias("num_schools"), F.min("school_id").alias("school_id"))
    withdrawn = (s.enrolment.where(F.col("status") == 0).select("stuid", "ayid").distinct()
                 .withColumn("withdrawn_rows", F.lit(1.0)))
    next_year = enrolled.select("stuid", (F.col("ayid") - 1).alias("ayid")).distinct() \
        .withColumn("_next", F.lit(1))
    years = s.enrolment.select((F.col("ayid") - 1).alias("ayid")).distinct().withColumn("_has_next",
                                                                                        F.lit(1))
    label = F.when(F.col("_has_next").isNotNull(),
                   F.when(F.col("_next").isNotNull(), 0.0).otherwise(1.0))
    return (per_year.join(withdrawn, ["stuid", "ayid"], "left")
            .join(next_year, ["stuid", "ayid"], "left")
            .join(years, "ayid", "left")
            .join(_student_profiles(s), ["stuid", "ayid"], "left")
            .fillna({"withdrawn_rows": 0.0})
            .withColumn("label", label))


def dropout_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each student enrolled in the latest year is not enrolled the
    next year, from a model learned on past years' transitions."""
    s = Sources(spark, root)
    rows = dropout_rows(s)
    tagged = rows.join(enrol_ops.year_flags(rows.select("ayid")).select("ayid", "is_latest"), "ayid")
    train = tagged.where(F.col("label").isNotNull())
    current = tagged.where(F.col("is_latest"))
    model = models.fit_dropout_model(train, PROFILE, ["num_schools", "withdrawn_rows"])
    return models.dropout_risk(model, current, PROFILE).select(
        "stuid", "ayid", "school_id", "risk")
