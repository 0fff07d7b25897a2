"""The map's information page of every area, from school data loaded and checked
in the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import assessment as ops
from schoolstats.operators import scores
from schoolstats.operators.enrolment import enrolment_facts, school_gender_totals
from schoolstats.operators.hierarchy import AREA_LEVELS, explode_levels, flatten_hierarchy
from schoolstats.plans.directory import load_school_directory
from schoolstats.plans.inputs import CURRENT_YEAR, Sources
from schoolstats.sources.sinks import store_and_export, write_partitions


def area_pages(boundary: DataFrame, dim: DataFrame, facts: DataFrame, programmes: DataFrame) -> DataFrame:
    """One row per area: schools, boys, girls, students and programmes of the schools
    under it, zero or empty when it has none.

    ``facts``: enrolment facts of one year. ``programmes``: (level, entity_id, pid,
    label, position).
    """
    members = explode_levels(dim, AREA_LEVELS).select(
        "school_id", F.col("entity_id").alias("area_id")).distinct()
    totals = (members.join(school_gender_totals(facts), "school_id").groupBy("area_id")
              .agg(F.count(F.lit(1)).alias("num_schools"), F.sum("boys").alias("num_boys"),
                   F.sum("girls").alias("num_girls")))
    listed = (programmes.where(F.col("level") != "school")
              .groupBy(F.col("entity_id").alias("area_id"), "pid", "label")
              .agg(F.min("position").alias("position")).groupBy("area_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "pid", "label"))).alias("_p"))
              .select("area_id", F.transform("_p", lambda p: F.struct(
                  p["pid"].alias("pid"), p["label"].alias("label"))).alias("programmes")))
    rows = (boundary.select(F.col("id").alias("area_id"), "name").distinct()
            .join(totals, "area_id", "left").join(listed, "area_id", "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_schools", "num_boys", "num_girls")]
    none = F.array().cast("array<struct<pid:bigint,label:string>>")
    return (rows.select("area_id", "name", *counts, F.coalesce("programmes", none).alias("programmes"))
            .select("area_id", "name", "num_schools", "num_boys", "num_girls",
                    (F.col("num_boys") + F.col("num_girls")).alias("num_students"), "programmes"))


def refresh_area_info(spark: SparkSession, root: str) -> DataFrame:
    """Load and check the schools, store the enrolment and score-band facts of the
    accepted ones, and publish every area's page from these facts, one JSON document
    each. Years and assessments that left the source leave the facts."""
    s = Sources(spark, root)
    school = load_school_directory(spark, root).select(
        F.col("school_id").alias("id"), "name", F.col("cluster_id").alias("bid")).distinct()
    store = f"{s.store}/area_info"
    enrolled = write_partitions(enrolment_facts(s.enrolment, s.student, s.classroom, school),
                                f"{store}/enrolment_facts", "ayid")
    results = scores.cohort_results(s.student_eval, s.question, s.assessment, s.student, s.enrolment,
                                    scores.class_dimension(s.classroom, school, s.boundary))
    bands = write_partitions(scores.band_facts(results), f"{store}/score_band_facts", "assessment_id")

    dim = flatten_hierarchy(s.boundary, school)
    facts = enrolled.where(F.col("ayid") == CURRENT_YEAR)
    programmes = ops.programmes_in_scope(bands, dim, ops.programme_rounds(s.assessment),
                                         ops.programme_info(s.assessment))
    return store_and_export(area_pages(s.boundary, dim, facts, programmes), f"{store}/pages")
