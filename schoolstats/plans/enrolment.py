"""Enrolment jobs: the stored fact table and the area and school summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import enrolment as ops
from schoolstats.plans.inputs import Sources
from schoolstats.sources.sinks import store_and_export, write_partitions

FACT_COLUMNS = ["ayid", "school_id", "school_name", "cluster_id", "sex", "mt", "num"]


def build_enrolment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Pre-aggregate enrolment per year, school, sex and mother tongue and store it
    partitioned by year. A rebuild replaces the years in the source; others leave the
    facts."""
    src = Sources(spark, root)
    return write_partitions(src.facts(None), f"{src.store}/enrolment_facts", "ayid").select(*FACT_COLUMNS)


def area_enrolment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Schools, boys, girls and students of every district, block and cluster,
    exported as one JSON document per area."""
    src = Sources(spark, root)
    return store_and_export(ops.enrolment_rollup(src.facts(), src.dim), f"{src.store}/area_summary")


def gender_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Boys, girls and total of every school, cluster, block and district."""
    src = Sources(spark, root)
    return ops.gender_counts(src.facts(), src.dim).select(
        "level", "entity_id", "boys", "girls", "total")


def enrolled_school_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct schools with enrolment under every cluster, block and district."""
    src = Sources(spark, root)
    return ops.enrolment_rollup(src.facts(), src.dim).select(
        "level", "area_id", "area_name", "num_schools")


def school_enrolment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Boys, girls, students and visit reports of every school, zero-filled."""
    from schoolstats.operators.visits import distinct_visits, visits_per_school_key

    src = Sources(spark, root)
    schools = src.school.select(F.col("id").alias("school_id")).distinct()
    gender = ops.school_gender_totals(src.facts())
    stories = visits_per_school_key(distinct_visits(src.visit_submission))
    keyed = schools.withColumn("_key", F.col("school_id").cast("string"))
    return (keyed.join(gender, "school_id", "left").join(stories, "_key", "left")
            .select("school_id",
                    F.coalesce("boys", F.lit(0)).cast("long").alias("boys"),
                    F.coalesce("girls", F.lit(0)).cast("long").alias("girls"),
                    (F.coalesce("boys", F.lit(0)) + F.coalesce("girls", F.lit(0)))
                    .cast("long").alias("students"),
                    F.coalesce("num_stories", F.lit(0)).cast("long").alias("num_stories")))


def mother_tongue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students per school and mother tongue."""
    return ops.mother_tongue_counts(Sources(spark, root).facts())


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each school's four largest mother tongues, the rest folded into Others."""
    return ops.top_languages(ops.mother_tongue_counts(Sources(spark, root).facts()))


def enrolment_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled students per school and year beside the previous year's count."""
    src = Sources(spark, root)
    enrolled = ops.enrolled_students(src.enrolment, src.classroom, src.school)
    return ops.year_over_year(enrolled, src.enrolment.select("ayid"))


def student_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of a school's students stay, move or drop out the next year."""
    src = Sources(spark, root)
    enrolled = ops.enrolled_students(src.enrolment, src.classroom, src.school)
    return ops.retention(enrolled, src.enrolment.select("ayid"))


def medium_mother_tongue_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Students whose mother tongue differs from the school's medium, per school."""
    src = Sources(spark, root)
    return ops.medium_mismatch(src.facts(), src.school)


def class_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled students in every class section and year."""
    src = Sources(spark, root)
    return ops.class_sizes(src.enrolment, src.classroom)


def enrolment_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Schools and students per district, category and management."""
    src = Sources(spark, root)
    return ops.by_category(src.facts(), src.dim, src.school)


def gender_parity_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Boys, girls and girls per 100 boys for every school, cluster, block and
    district in every year: the trend behind the current-year gender counts."""
    from schoolstats.operators.hierarchy import explode_levels

    src = Sources(spark, root)
    facts = src.facts(None)
    per_school = facts.groupBy("ayid", "school_id").agg(
        F.sum(F.when(F.col("sex") == ops.MALE, F.col("num")).otherwise(0)).alias("boys"),
        F.sum(F.when(F.col("sex") == ops.FEMALE, F.col("num")).otherwise(0)).alias("girls"))
    rows = explode_levels(per_school.join(src.dim, "school_id"))
    return (rows.groupBy("ayid", "level", "entity_id")
            .agg(F.sum("boys").cast("long").alias("boys"), F.sum("girls").cast("long").alias("girls"))
            .withColumn("girls_per_100_boys",
                        F.when(F.col("boys") > 0, F.lit(100.0) * F.col("girls") / F.col("boys"))))
