"""Assessment analytics: cohort sizes and score-band shares per programme,
entity, cohort and round, at baseline, by gender, by mother tongue, over time
and against a school's ancestors.

Every share is computed from one table of per-class results, in which each
student counts once per assessment, in the group of its band or in the
unscored group (NULL band). One aggregation per report key then gives the
denominator (all groups) and each band's numerator (conditional sums) at once:
no join of numerators to denominators, so a denominator is never multiplied
by the number of bands, and shares are never averaged up the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolstats.functions import gender_label, percent
from schoolstats.operators.hierarchy import LEVELS, explode_levels
from schoolstats.operators.scores import BANDS, TOP_BANDS

ROUND = ["round_name", "round_start"]


def programme_rounds(assessment: DataFrame) -> DataFrame:
    """Assessments of programmes, with the round they belong to and whether
    they are a baseline (earliest start date of the programme; there may be
    several) or in the first or last round."""
    a = assessment.where(F.col("pid").isNotNull()).select(
        F.col("id").alias("assessment_id"), "pid", F.col("name").alias("round_name"),
        F.col("start").alias("round_start"), "programme", "partner", "programme_start",
        "ayid", "programme_type")
    bounds = a.groupBy("pid").agg(F.min("round_start").alias("_first"),
                                  F.max("round_start").alias("_last"),
                                  F.count_distinct("round_start").alias("num_starts"))
    return (a.join(bounds, "pid")
            .withColumn("is_baseline", F.coalesce(F.col("round_start") == F.col("_first"),
                                                  F.lit(False)))
            .withColumn("is_first", F.col("is_baseline"))
            .withColumn("is_last", F.coalesce(F.col("round_start") == F.col("_last"), F.lit(False)))
            .drop("_first", "_last"))


def programme_info(assessment: DataFrame) -> DataFrame:
    """Name, start year and partner of each programme that has a partner."""
    return (assessment.where(F.col("pid").isNotNull() & F.col("partner").isNotNull())
            .groupBy("pid").agg(F.max("programme").alias("programme"),
                                F.year(F.min("programme_start")).alias("start_year"),
                                F.max("partner").alias("partner")))


def at_levels(results: DataFrame, dim: DataFrame, rounds: DataFrame,
              levels: Sequence[str] = LEVELS) -> DataFrame:
    """Per-class results with their programme round and one row per entity (the
    school and its ancestors through a complete chain)."""
    chain = dim.select("school_id", "cluster_id", "block_id", "district_id")
    return explode_levels(results.join(rounds, "assessment_id").join(chain, "school_id"), levels)


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def band_shares(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """num per (keys, band) and den per keys, and pct rounded half up; rows with
    num > 0. den counts every student of the key, scored or not, so it never
    comes from the bands alone."""
    keys = list(keys)
    per_band = [F.sum(F.when(F.col("band") == b, F.col("num"))).alias(f"_n_{b}") for b in BANDS]
    totals = results.groupBy(*keys).agg(F.sum("num").alias("den"), *per_band)
    rows = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"_n_{b}").alias("num")) for b in BANDS])
    return (totals.select(*keys, "den", F.explode(rows).alias("_b"))
            .where(F.col("_b.num") > 0)
            .select(*keys, F.col("_b.band").alias("band"), F.col("_b.num").cast("long").alias("num"),
                    F.col("den").cast("long").alias("den"),
                    percent(F.col("_b.num"), F.col("den")).alias("pct")))


def gender_split(df: DataFrame) -> DataFrame:
    """Rows of boys and girls only, with ``gender`` Boys or Girls."""
    return df.withColumn("gender", gender_label(F.col("sex"))).where(F.col("gender").isNotNull())


def cohort_counts(assessed: DataFrame) -> DataFrame:
    """Boys, girls and total per (pid, level, entity, cohort), plus one row per
    (pid, level, entity) with cohort NULL over all cohorts."""
    keys = ["pid", "level", "entity_id"]
    boys = F.sum(F.when(F.col("sex") == "male", F.col("num")).otherwise(0))
    girls = F.sum(F.when(F.col("sex") == "female", F.col("num")).otherwise(0))
    return (assessed.groupingSets([[*keys, "cohort"], keys], *keys, "cohort")
            .agg(boys.cast("long").alias("boys"), girls.cast("long").alias("girls"))
            .withColumn("total", F.col("boys") + F.col("girls")))


def numbered_rounds(counts: DataFrame) -> DataFrame:
    """Number the rounds of each (pid, level, entity, cohort) by start date, then
    name. Groups are the rounds of one programme: a handful of rows."""
    w = Window.partitionBy("pid", "level", "entity_id", "cohort").orderBy(
        F.col("round_start").asc_nulls_last(), F.col("round_name").asc())
    return counts.withColumn("position", F.row_number().over(w))


def peer_comparison(progress: DataFrame, dim: DataFrame) -> DataFrame:
    """For each school and each (pid, cohort, round) it has, the shares of the
    school and of its cluster, block and district for that same key. ``level`` is
    that of the school."""
    keys = ["pid", "cohort", *ROUND]
    own = (progress.where(F.col("level") == "school")
           .select("level", F.col("entity_id").alias("school_id"), *keys).distinct())
    peers = explode_levels(dim.select("school_id", "cluster_id", "block_id", "district_id")).select(
        "school_id", F.col("level").alias("peer_level"), F.col("entity_id").alias("peer_id"))
    wanted = own.join(peers, "school_id")
    rows = progress.withColumnRenamed("level", "peer_level").withColumnRenamed("entity_id", "peer_id")
    return join_on(wanted, rows, ["pid", "cohort", *ROUND, "peer_level", "peer_id"], "inner").select(
        "level", "school_id", "pid", "cohort", *ROUND, "peer_level", "peer_id", "band", "num", "den", "pct")


def gender_gap(results: DataFrame) -> DataFrame:
    """Share of girls and of boys in the top bands per (pid, level, entity,
    round), over all cohorts, and the gap between them."""
    keys = ["pid", "level", "entity_id", *ROUND]
    top = F.col("band").isin(*TOP_BANDS)
    female, male = F.col("sex") == "female", F.col("sex") == "male"
    sums = results.groupBy(*keys).agg(
        F.sum(F.when(top & female, F.col("num")).otherwise(0)).alias("top_f"),
        F.sum(F.when(top & male, F.col("num")).otherwise(0)).alias("top_m"),
        F.sum(F.when(female, F.col("num")).otherwise(0)).alias("den_f"),
        F.sum(F.when(male, F.col("num")).otherwise(0)).alias("den_m"))
    girls = F.when(F.col("den_f") > 0, F.lit(100.0) * F.col("top_f") / F.col("den_f"))
    boys = F.when(F.col("den_m") > 0, F.lit(100.0) * F.col("top_m") / F.col("den_m"))
    return (sums.where((F.col("den_f") > 0) | (F.col("den_m") > 0))
            .select(*keys, girls.alias("girls_top_pct"), boys.alias("boys_top_pct"))
            .withColumn("gap", F.col("girls_top_pct") - F.col("boys_top_pct")))


def programmes_in_scope(results: DataFrame, dim: DataFrame, rounds: DataFrame,
                        info: DataFrame) -> DataFrame:
    """Programmes with scored results under every entity, labelled
    ``partner-name (year)`` and numbered by start year, then id."""
    per_school = (results.where(F.col("band").isNotNull()).select("school_id", "assessment_id")
                  .distinct()
                  .join(rounds.select("assessment_id", "pid"), "assessment_id")
                  .select("school_id", "pid").distinct())
    chain = dim.select("school_id", "cluster_id", "block_id", "district_id")
    scoped = (explode_levels(per_school.join(chain, "school_id"))
              .select("level", "entity_id", "pid").distinct().join(info, "pid"))
    label = F.concat(F.col("partner"), F.lit("-"), F.col("programme"), F.lit(" ("),
                     F.col("start_year").cast("string"), F.lit(")"))
    w = Window.partitionBy("level", "entity_id").orderBy(F.col("start_year").asc_nulls_last(),
                                                        F.col("pid"))
    return scoped.select("level", "entity_id", "pid", label.alias("label"),
                         F.row_number().over(w).alias("position"))


def round_scores(values: DataFrame, rounds: DataFrame) -> DataFrame:
    """Each student's pooled score and band in the first and in the last round of
    every programme with two or more start dates: (stuid, pid, ayid, kind,
    score, band), kind being ``first`` or ``last``."""
    from schoolstats.operators.scores import pooled_scores

    spans = rounds.where(F.col("num_starts") >= 2).select(
        "assessment_id", "pid", "ayid",
        F.explode(F.array_compact(F.array(F.when(F.col("is_first"), F.lit("first")),
                                          F.when(F.col("is_last"), F.lit("last"))))).alias("kind"))
    pooled = values.join(spans, "assessment_id")
    return pooled_scores(pooled, ["stuid", "pid", "ayid", "kind"]).select(
        "stuid", "pid", "ayid", "kind", "score", "band")


def first_and_last(scores: DataFrame) -> DataFrame:
    """Students scored in both rounds of a programme, one row each."""
    first = scores.where(F.col("kind") == "first").select(
        "stuid", "pid", "ayid", F.col("score").alias("first_score"), F.col("band").alias("from_band"))
    last = scores.where(F.col("kind") == "last").select(
        "stuid", "pid", F.col("score").alias("last_score"), F.col("band").alias("to_band"))
    return first.join(last, ["stuid", "pid"])


def band_transitions(both: DataFrame) -> DataFrame:
    return both.groupBy("pid", "from_band", "to_band").agg(F.count(F.lit(1)).cast("long").alias("num"))


def learning_gain(both: DataFrame, memberships: DataFrame) -> DataFrame:
    """Mean first and last round score per school and programme. ``memberships``:
    distinct (stuid, ayid, school_id) from enrolment rows of any status."""
    rows = both.join(memberships, ["stuid", "ayid"])
    return (rows.groupBy("school_id", "pid")
            .agg(F.count(F.lit(1)).cast("long").alias("num_students"),
                 F.avg("first_score").alias("mean_first"), F.avg("last_score").alias("mean_last"))
            .withColumn("gain", F.col("mean_last") - F.col("mean_first")))


def question_difficulty(values: DataFrame) -> DataFrame:
    """Per question: students with a usable value, mean fraction of the maximum,
    and shares at full and at zero marks (compared exactly)."""
    fraction = F.col("earned").cast("double") / F.col("possible").cast("double")
    return values.groupBy(F.col("qid"), "assessment_id").agg(
        F.count(F.lit(1)).cast("long").alias("num_students"),
        F.avg(fraction).alias("mean_fraction"),
        F.avg(F.when(F.col("earned") == F.col("possible"), 1.0).otherwise(0.0)).alias("share_full"),
        F.avg(F.when(F.col("earned") == 0, 1.0).otherwise(0.0)).alias("share_zero"))


def participation(enrolled: DataFrame, assessed: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct enrolled and assessed students per (pid, level, entity), and their
    ratio. Both inputs hold (pid, stuid, school_id)."""
    chain = dim.select("school_id", "cluster_id", "block_id", "district_id")

    def per_entity(df: DataFrame, name: str) -> DataFrame:
        return (explode_levels(df.join(chain, "school_id"))
                .groupBy("pid", "level", "entity_id").agg(F.count_distinct("stuid").alias(name)))

    rows = per_entity(enrolled, "enrolled").join(per_entity(assessed, "assessed"),
                                                 ["pid", "level", "entity_id"], "full")
    e = F.coalesce("enrolled", F.lit(0)).cast("long")
    a = F.coalesce("assessed", F.lit(0)).cast("long")
    return rows.select("pid", "level", "entity_id", e.alias("enrolled"), a.alias("assessed"),
                       F.when(e > 0, a / e).alias("participation"))
