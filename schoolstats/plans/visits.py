"""Visit report jobs: the survey form, checks, normalisation, answers, and
per-school and per-area summaries of who has been visited."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.functions import utc_date
from schoolstats.operators import visits as ops
from schoolstats.operators.hierarchy import AREA_LEVELS, explode_levels
from schoolstats.operators.ordering import top_k
from schoolstats.plans.inputs import Sources
from schoolstats.sources.sinks import write_partitions


class Reports:
    """Distinct visit reports of one source folder and what is derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.src = Sources(spark, root)
        self.visits = ops.distinct_visits(ops.without_photo_bytes(self.src.visit_submission))

    def entries(self) -> DataFrame:
        return ops.answer_entries(self.visits, self.src.survey_question)

    def answers(self) -> DataFrame:
        return ops.parse_answers(self.entries())

    def normalised(self) -> DataFrame:
        return ops.normalise_visits(self.visits)

    def of_schools(self, df: DataFrame) -> DataFrame:
        return ops.visits_of_schools(df, self.src.school)

    def owners(self) -> DataFrame:
        """(submission_id, school_id) of reports whose raw school id, trimmed of
        blanks, names a school."""
        return self.of_schools(self.visits.select("submission_id", "schoolid")).select(
            "submission_id", "school_id")

    def outcomes(self) -> DataFrame:
        return ops.visit_outcomes(ops.judged_visits(self.visits, self.entries(), self.src.school))


def survey_questionnaire(spark: SparkSession, root: str) -> DataFrame:
    """The visit form's questions in order, one row per option."""
    return ops.questionnaire(Sources(spark, root).survey_question)


def validate_visits(spark: SparkSession, root: str) -> DataFrame:
    """Form checks of every report; accepted and rejected reports are stored
    apart (one folder each, by the ``accepted`` partition), with the names of
    their photos. Each run replaces both."""
    r = Reports(spark, root)
    checked = ops.validate_visits(r.visits, r.entries()).select(
        "submission_id", F.size("reasons").__eq__(0).alias("accepted"), "reasons")
    stored = write_partitions(r.visits.join(checked, "submission_id"),
                              f"{r.src.store}/validated_reports", "accepted")
    return stored.select("submission_id", "accepted", "reasons")


def normalise_visits(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header fields of every report."""
    return Reports(spark, root).normalised()


def parse_visit_answers(spark: SparkSession, root: str) -> DataFrame:
    """One answer row per report and question; rejected reports are recorded.
    The parsed entries feed both outputs, so they are cached while the two
    tables are written, and the stored answers are returned."""
    r = Reports(spark, root)
    entries = r.entries().persist(StorageLevel.MEMORY_AND_DISK)
    rejected = (ops.entry_flags(entries).where(F.col("bad_answers"))
                .select("submission_id", F.lit("bad_answers").alias("reason")))
    rejected.write.mode("overwrite").parquet(f"{r.src.store}/answer_rejections")
    answers = ops.parse_answers(entries).select("submission_id", "question_id", "answer")
    answers.write.mode("overwrite").parquet(f"{r.src.store}/answers")
    entries.unpersist()
    return spark.read.parquet(f"{r.src.store}/answers")


def visit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reports and photos overall, and how many are verified."""
    return ops.visit_totals(Reports(spark, root).visits)


def school_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per school: reports, dated reports, distinct dates and comments."""
    r = Reports(spark, root)
    return ops.visit_summary(r.normalised().join(r.owners(), "submission_id"))


def school_visit_answers(spark: SparkSession, root: str) -> DataFrame:
    """Question text and answer of every visit of every school."""
    r = Reports(spark, root)
    owners = r.owners()
    texts = r.src.survey_question.select(F.col("id").alias("question_id"), "qtext")
    return (r.answers().join(owners, "submission_id").join(texts, "question_id", "left")
            .select("school_id", "submission_id", "question_id", "qtext", "answer"))


def facility_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Per school and question: Yes only if every visit answered positively."""
    return ops.facility_consensus(school_visit_answers(spark, root))


def _open_schools(src: Sources) -> DataFrame:
    open_ids = src.school.where(F.col("status") != 0).select(F.col("id").alias("school_id")).distinct()
    return src.dim.join(open_ids, "school_id", "left_semi").dropDuplicates(["school_id"])


def _visited_ids(r: Reports) -> DataFrame:
    keys = ops.visits_per_school_key(r.visits).select("_key")
    return r.src.school.select(F.col("id").alias("school_id")).withColumn(
        "_key", F.col("school_id").cast("string")).join(keys, "_key", "left_semi").select(
        "school_id").distinct()


def visit_coverage_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of open schools of each cluster, block and district with a report."""
    r = Reports(spark, root)
    visited = _visited_ids(r).withColumn("_visited", F.lit(1))
    schools = _open_schools(r.src).join(visited, "school_id", "left")
    return (explode_levels(schools, AREA_LEVELS).groupBy("level", F.col("entity_id").alias("area_id"))
            .agg(F.count(F.lit(1)).alias("num_schools"),
                 F.count("_visited").alias("num_visited"))
            .select("level", "area_id", F.col("num_schools").cast("long"),
                    F.col("num_visited").cast("long"),
                    (F.col("num_visited") / F.col("num_schools")).alias("coverage")))


def unvisited_schools(spark: SparkSession, root: str) -> DataFrame:
    """Open schools no report has named, with their area ids."""
    r = Reports(spark, root)
    return (_open_schools(r.src).join(_visited_ids(r), "school_id", "left_anti")
            .select("school_id", F.col("school_name").alias("name"), "cluster_id", "block_id",
                    "district_id"))


def visit_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from visit to arrival per month of arrival."""
    r = Reports(spark, root)
    dated = r.normalised().where(F.col("visit_date").isNotNull())
    arrived = utc_date(F.col("received_at"))
    lagged = dated.select(F.trunc(arrived, "month").alias("arrival_month"),
                          F.datediff(arrived, F.col("visit_date")).alias("lag"))
    return lagged.groupBy("arrival_month").agg(
        F.count(F.lit(1)).cast("long").alias("num_reports"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > 30, 1)).cast("long").alias("num_late"))


def top_visited_schools(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most-reported schools of each district."""
    r = Reports(spark, root)
    counts = r.src.dim.select("school_id", "district_id").dropDuplicates(["school_id"]).withColumn(
        "_key", F.col("school_id").cast("string")).join(ops.visits_per_school_key(r.visits), "_key")
    ranked = top_k(counts, ["district_id"],
                   [F.col("num_stories").desc(), F.col("school_id").asc()], k, salt_col="school_id")
    return ranked.select("district_id", "position", "school_id",
                         F.col("num_stories").cast("long").alias("num_visits"))


def approx_distinct_visitors_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors (by email) who reported on each district's schools."""
    r = Reports(spark, root)
    email = F.lower(ops.strip_whitespace(F.col("email")))
    rows = (r.of_schools(r.visits.select("schoolid", email.alias("visitor")))
            .where(F.col("visitor").isNotNull() & (F.col("visitor") != ""))
            .join(r.src.dim.select("school_id", "district_id"), "school_id"))
    return rows.groupBy("district_id").agg(
        F.approx_count_distinct("visitor", 0.01).cast("long").alias("approx_visitors"))


def moderation_sample(spark: SparkSession, root: str, per_district: int = 20,
                      seed: int = 17) -> DataFrame:
    """A repeatable random draw of up to ``per_district`` unverified reports per
    district. Each candidate gets a hash of (seed, id) as its random key and the
    smallest keys are kept, which is a uniform draw without replacement."""
    r = Reports(spark, root)
    candidates = (r.of_schools(r.visits.where(F.coalesce(F.col("verified") != "Y", F.lit(True)))
                               .select("submission_id", "schoolid"))
                  .join(r.src.dim.select("school_id", "district_id"), "school_id")
                  .withColumn("_key", F.xxhash64(F.lit(seed), F.col("submission_id"))))
    drawn = top_k(candidates, ["district_id"], [F.col("_key").asc(), F.col("submission_id").asc()],
                  per_district, salt_col="submission_id")
    return drawn.select("district_id", "submission_id")


def visit_intake_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reports arriving per UTC month and form type, with how many are verified,
    carry photos, or name a known school: the intake moderators plan for."""
    r = Reports(spark, root)
    known = r.src.school.select(F.col("id").cast("string").alias("_key")).distinct() \
        .withColumn("_known", F.lit(1))
    rows = (r.visits.select("form_type", F.trunc(utc_date(F.col("received_at")), "month")
                            .alias("arrival_month"),
                            (F.col("verified") == "Y").alias("_v"),
                            (F.coalesce(F.size("photos"), F.lit(0)) > 0).alias("_p"),
                            ops.school_key().alias("_key"))
            .join(known, "_key", "left"))
    return rows.groupBy("arrival_month", "form_type").agg(
        F.count(F.lit(1)).cast("long").alias("num_reports"),
        F.count(F.when(F.col("_v"), 1)).cast("long").alias("num_verified"),
        F.count(F.when(F.col("_p"), 1)).cast("long").alias("num_with_photos"),
        F.count("_known").cast("long").alias("num_known_school"))
