"""The public page of every school as one wide record."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import enrolment as enrol
from schoolstats.operators import geo, hierarchy
from schoolstats.operators import photos as photo_ops
from schoolstats.operators import visits as visit_ops
from schoolstats.plans.inputs import Sources
from schoolstats.sources.sinks import export_json, write_table


def school_report(spark: SparkSession, root: str, prefix: str = "photos/") -> DataFrame:
    """One record per school with a complete chain: its place in the tree,
    enrolment, top languages, visits, facility answers, verified photos and
    position, exported as one JSON document per school.

    Each part is first reduced to one row per school, then left-joined to the
    profile, so no part can multiply another. The enrolment facts and the
    distinct reports (without photo bytes) feed several parts, so they are
    kept in memory or on local disk while the record is written once to its
    table; the JSON export then reads that table.
    """
    s = Sources(spark, root)
    profile = hierarchy.school_profile(s.dim, s.school, s.address).select(
        "school_id", "name", "cluster", "block", "district")
    facts = s.facts().persist(StorageLevel.MEMORY_AND_DISK)
    gender = enrol.school_gender_totals(facts)
    visits = visit_ops.distinct_visits(s.visit_submission.drop("photos")).persist(
        StorageLevel.MEMORY_AND_DISK)
    stories = visit_ops.visits_per_school_key(visits)
    langs = (enrol.top_languages(enrol.mother_tongue_counts(facts))
             .groupBy("school_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", "mt", "num"))).alias("_l"))
             .select("school_id", F.transform("_l", lambda x: F.struct(
                 x["mt"].alias("mt"), x["num"].alias("num"))).alias("languages")))
    owners = visit_ops.visits_of_schools(visits.select("submission_id", "schoolid"), s.school)
    normalised = visit_ops.normalise_visits(visits).join(
        owners.select("submission_id", "school_id"), "submission_id")
    dated = normalised.groupBy("school_id").agg(F.count("date_text").alias("num_dated_visits"))
    entries = visit_ops.answer_entries(visits, s.survey_question)
    texts = s.survey_question.select(F.col("id").alias("question_id"), "qtext")
    answers = (visit_ops.parse_answers(entries).join(owners.select("submission_id", "school_id"),
                                                     "submission_id")
               .join(texts, "question_id", "left"))
    facilities = (visit_ops.facility_consensus(answers).where(F.col("qtext").isNotNull())
                  .groupBy("school_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("qtext", "value")))
                       .alias("facilities")))
    photos = photo_ops.verified_paths(photo_ops.distinct_uploads(s.visit_submission), s.school, prefix)
    points = (geo.school_points(s.geo_point, s.school, s.boundary).groupBy("school_id")
              .agg(F.min(F.struct("lon", "lat")).alias("_pt")))
    empty_langs = F.array().cast("array<struct<mt:string,num:bigint>>")
    report = (profile.join(gender, "school_id", "left")
              .withColumn("_key", F.col("school_id").cast("string"))
              .join(stories, "_key", "left").join(langs, "school_id", "left")
              .join(dated, "school_id", "left").join(facilities, "school_id", "left")
              .join(photos, "school_id", "left").join(points, "school_id", "left"))
    zero = F.lit(0).cast("long")
    result = report.select(
        "school_id", "name", "cluster", "block", "district",
        F.coalesce("boys", zero).alias("boys"), F.coalesce("girls", zero).alias("girls"),
        (F.coalesce("boys", zero) + F.coalesce("girls", zero)).alias("students"),
        F.coalesce("num_stories", zero).alias("num_stories"),
        F.coalesce("num_dated_visits", zero).alias("num_dated_visits"),
        F.coalesce("languages", empty_langs).alias("languages"),
        F.coalesce("facilities", F.create_map().cast("map<string,string>")).alias("facilities"),
        F.coalesce("paths", F.array().cast("array<string>")).alias("photos"),
        F.col("_pt.lon").alias("lon"), F.col("_pt.lat").alias("lat"))
    write_table(result, f"{s.store}/school_report")
    facts.unpersist()
    visits.unpersist()
    stored = spark.read.parquet(f"{s.store}/school_report")
    export_json(stored, f"{s.store}/school_report_json")
    return stored
