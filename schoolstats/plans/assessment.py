"""Assessment jobs: the stored cohort facts and the score-band reports."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import assessment as ops
from schoolstats.operators import scores
from schoolstats.plans.inputs import Sources
from schoolstats.session import checkpoint_dir
from schoolstats.sources.sinks import export_json, write_partitions, write_table

FACT_KEYS = ["school_id", "assessment_id", "class_id", "sex", "mt"]
ROUND = ops.ROUND


class Results:
    """The cohort facts of one source folder and their per-level views."""

    def __init__(self, spark: SparkSession, root: str):
        self.src = Sources(spark, root)

    @cached_property
    def classes(self) -> DataFrame:
        s = self.src
        return scores.class_dimension(s.classroom, s.school, s.boundary)

    @cached_property
    def rounds(self) -> DataFrame:
        return ops.programme_rounds(self.src.assessment)

    @cached_property
    def results(self) -> DataFrame:
        s = self.src
        return scores.cohort_results(s.student_eval, s.question, s.assessment, s.student,
                                     s.enrolment, self.classes)

    @cached_property
    def assessed(self) -> DataFrame:
        return scores.assessed_facts(self.results)

    @cached_property
    def bands(self) -> DataFrame:
        return scores.band_facts(self.results)

    def leveled(self, facts: DataFrame) -> DataFrame:
        return ops.at_levels(facts, self.src.dim, self.rounds)

    def baseline(self, facts: DataFrame) -> DataFrame:
        return self.leveled(facts).where(F.col("is_baseline"))


def build_assessed_student_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the cohort denominators partitioned by assessment. A rebuild replaces the
    assessments in the source; others leave the facts."""
    r = Results(spark, root)
    return write_partitions(r.assessed, f"{r.src.store}/assessed_student_facts",
                            "assessment_id").select(*FACT_KEYS, "num")


def build_score_band_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the band numerators partitioned by assessment, as the denominators are."""
    r = Results(spark, root)
    return write_partitions(r.bands, f"{r.src.store}/score_band_facts",
                            "assessment_id").select(*FACT_KEYS, "band", "num")


def student_assessment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each student's score and band in each assessment sat."""
    s = Sources(spark, root)
    return scores.student_scores(s.student_eval, s.question)


def programme_info(spark: SparkSession, root: str) -> DataFrame:
    """Name, start year and partner of each programme."""
    return ops.programme_info(Sources(spark, root).assessment).select(
        "pid", "programme", "start_year", "partner")


def programmes_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Programmes with score results under every entity, in display order."""
    r = Results(spark, root)
    return ops.programmes_in_scope(r.results, r.src.dim, r.rounds,
                                   ops.programme_info(r.src.assessment))


def baseline_results(spark: SparkSession, root: str) -> DataFrame:
    """Band facts of each programme's baseline assessments only."""
    r = Results(spark, root)
    baselines = r.rounds.where(F.col("is_baseline")).select("assessment_id")
    return r.bands.join(baselines, "assessment_id", "left_semi").select(*FACT_KEYS, "band", "num")


def baseline_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Boys, girls and total assessed at baseline per programme, entity and cohort."""
    r = Results(spark, root)
    return ops.cohort_counts(r.baseline(r.results)).select(
        "pid", "level", "entity_id", "cohort", "boys", "girls", "total")


def baseline_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each baseline cohort in each band."""
    r = Results(spark, root)
    return ops.band_shares(r.baseline(r.results), ["pid", "level", "entity_id", "cohort"])


def baseline_band_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Share of the boys and of the girls of each baseline cohort in each band."""
    r = Results(spark, root)
    return ops.band_shares(ops.gender_split(r.baseline(r.results)),
                           ["pid", "level", "entity_id", "cohort", "gender"])


def baseline_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students assessed at baseline per cohort and mother tongue."""
    r = Results(spark, root)
    return (r.baseline(r.results).groupBy("pid", "level", "entity_id", "cohort", "mt")
            .agg(F.sum("num").cast("long").alias("num")))


def baseline_band_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Share of each mother-tongue group of a baseline cohort in each band."""
    r = Results(spark, root)
    return ops.band_shares(r.baseline(r.results), ["pid", "level", "entity_id", "cohort", "mt"])


def progress_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students assessed per cohort in every round, numbered in date order."""
    r = Results(spark, root)
    counts = (r.leveled(r.results).groupBy("pid", "level", "entity_id", "cohort", *ROUND)
              .agg(F.sum("num").cast("long").alias("num")))
    return ops.numbered_rounds(counts).select(
        "pid", "level", "entity_id", "cohort", *ROUND, "num", "position")


def progress_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort in each band in every round."""
    r = Results(spark, root)
    return ops.band_shares(r.leveled(r.results), ["pid", "level", "entity_id", "cohort", *ROUND])


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """A school's band shares per round beside those of its ancestors. The
    shares are read twice (the school's own keys and its peers' rows), so they
    are checkpointed once to the cluster's checkpoint folder."""
    r = Results(spark, root)
    checkpoint_dir(spark)
    progress = ops.band_shares(r.leveled(r.results), ["pid", "level", "entity_id", "cohort", *ROUND])
    return ops.peer_comparison(progress.checkpoint(), r.src.dim).drop("level")


def gender_gap_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Girls' minus boys' share in the top two bands per round and area."""
    r = Results(spark, root)
    return ops.gender_gap(r.leveled(r.results))


def _first_and_last(s: Sources) -> DataFrame:
    values = scores.usable_values(s.student_eval, s.question)
    return ops.first_and_last(ops.round_scores(values, ops.programme_rounds(s.assessment)))


def band_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How students moved between bands from a programme's first round to its last."""
    return ops.band_transitions(_first_and_last(Sources(spark, root)))


def school_learning_gain(spark: SparkSession, root: str) -> DataFrame:
    """Mean score gain per school and programme for students scored in both rounds."""
    s = Sources(spark, root)
    rooms = s.classroom.select(F.col("id").alias("clid"), F.col("sid").alias("school_id"))
    schools = s.school.select(F.col("id").alias("school_id")).distinct()
    members = (s.enrolment.select("stuid", "clid", "ayid").join(rooms, "clid").join(schools, "school_id")
               .select("stuid", "ayid", "school_id").distinct())
    return ops.learning_gain(_first_and_last(s), members).select(
        "school_id", "pid", "num_students", "mean_first", "mean_last", "gain")


def question_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """How hard each question was."""
    s = Sources(spark, root)
    return ops.question_difficulty(scores.usable_values(s.student_eval, s.question))


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of student scores per assessment; counts are exact.
    ``accuracy`` bounds the rank error at 1/accuracy of the count."""
    s = Sources(spark, root)
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (scores.student_scores(s.student_eval, s.question).groupBy("assessment_id")
            .agg(F.count(F.lit(1)).cast("long").alias("num_scores"), q.alias("_q"))
            .select("assessment_id", "num_scores", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def assessed_detail(r: Results) -> DataFrame:
    """Student-level rows of every counted sitting."""
    s = r.src
    return scores.assessed_students(s.student_eval, s.question, s.assessment, s.student,
                                    s.enrolment, r.classes)


def approx_assessed_students_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct students assessed per district and programme."""
    r = Results(spark, root)
    rows = (assessed_detail(r).join(r.rounds.select("assessment_id", "pid"), "assessment_id")
            .join(r.src.dim.select("school_id", "district_id"), "school_id"))
    return rows.groupBy("pid", "district_id").agg(
        F.approx_count_distinct("stuid", 0.01).cast("long").alias("approx_students"))


def programme_participation_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrolled students that each programme assessed, per area."""
    r = Results(spark, root)
    programmes = r.rounds.select("pid", "ayid", F.col("programme_type").alias("area_type")).distinct()
    enrolled = (r.src.enrolment.where(F.col("status") == 1)
                .select("stuid", "ayid", F.col("clid").alias("class_id"))
                .join(r.classes, "class_id")
                .join(programmes, ["ayid", "area_type"])
                .select("pid", "stuid", "school_id"))
    assessed = (assessed_detail(r).join(r.rounds.select("assessment_id", "pid"), "assessment_id")
                .select("pid", "stuid", "school_id"))
    return ops.participation(enrolled, assessed, r.src.dim)


def _nested(df: DataFrame, keys: list[str], name: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per ``keys`` with ``name``: the rows' ``fields`` as an array of
    structs sorted by ``order``. Groups are one report's section, a few dozen rows."""
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order, *fields)))
    return (df.groupBy(*keys).agg(sorted_rows.alias("_rows"))
            .select(*keys, F.transform("_rows", lambda r: F.struct(
                *[r[f].alias(f) for f in order + fields])).alias(name)))


def assessment_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested report per programme and entity: cohort sizes at baseline,
    baseline band shares overall, by gender and by mother tongue, band shares in
    every round, and for schools the same shares of their cluster, block and
    district. Exported as one JSON document per report.

    Every section reads the same per-class results, and two of them the shares of
    every round, so these are computed once and kept in memory or on local disk
    while the reports are written to their table; the JSON export reads that table.
    All sections are gathered and joined by the same keys, so each crosses the
    network once.
    """
    r = Results(spark, root)
    r.results = r.results.persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["pid", "level", "entity_id"]
    base, every = r.baseline(r.results), r.leveled(r.results)
    cohorts = ops.cohort_counts(base).where(F.col("cohort").isNotNull())
    totals = ops.cohort_counts(base).where(F.col("cohort").isNull()).select(
        *keys, F.struct("boys", "girls", "total").alias("assessed_at_baseline"))
    baseline = ops.band_shares(base, [*keys, "cohort"])
    by_gender = ops.band_shares(ops.gender_split(base), [*keys, "cohort", "gender"])
    by_language = ops.band_shares(base, [*keys, "cohort", "mt"])
    progress = ops.band_shares(every, [*keys, "cohort", *ROUND]).persist(StorageLevel.MEMORY_AND_DISK)
    peers = ops.peer_comparison(progress, r.src.dim).select(
        "pid", "level", F.col("school_id").alias("entity_id"), "cohort",
        *ROUND, "peer_level", "peer_id", "band", "pct")
    sections = [
        _nested(cohorts, keys, "cohorts", ["cohort"], ["boys", "girls", "total"]),
        _nested(baseline, keys, "baseline", ["cohort", "band"], ["num", "den", "pct"]),
        _nested(by_gender, keys, "baseline_by_gender", ["cohort", "gender", "band"], ["pct"]),
        _nested(by_language.withColumn("mt", F.coalesce("mt", F.lit("Not recorded"))), keys,
                "baseline_by_language", ["cohort", "mt", "band"], ["pct"]),
        _nested(progress, keys, "progress", ["cohort", "round_start", "round_name", "band"],
                ["num", "den", "pct"]),
        _nested(peers, keys, "peers",
                ["cohort", "round_start", "round_name", "peer_level", "band"], ["peer_id", "pct"]),
    ]
    info = ops.programme_info(r.src.assessment).select(
        "pid", F.concat_ws("-", "partner", "programme").alias("programme"), "start_year")
    # Programmes are few, so they are joined while a report is still its keys alone.
    reports = every.select(*keys).distinct().join(info, "pid", "left").join(totals, keys, "left")
    for section in sections:
        reports = reports.join(section, keys, "left")
    names = [*keys, "assessed_at_baseline", *[section.columns[-1] for section in sections], "programme", "start_year"]
    write_table(reports.select(*names), f"{r.src.store}/assessment_report")
    progress.unpersist()
    r.results.unpersist()
    stored = spark.read.parquet(f"{r.src.store}/assessment_report")
    export_json(stored, f"{r.src.store}/assessment_report_json")
    return stored


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Students per assessment in each 10-point score bin, for score charts."""
    s = Sources(spark, root)
    return scores.score_histogram(scores.usable_values(s.student_eval, s.question)).select(
        "assessment_id", F.col("bin_start").cast("int"), F.col("num_students").cast("long"))
