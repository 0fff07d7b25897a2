"""Enrolment facts and their roll-ups over the area tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolstats.operators.hierarchy import explode_levels

MALE, FEMALE = "male", "female"


def enrolment_facts(enrolment: DataFrame, student: DataFrame, classroom: DataFrame,
                    school: DataFrame, ayid: int | None = None) -> DataFrame:
    """Enrolment rows with status 1 per (ayid, school, sex, mt): a plain row count.

    A repeated enrolment row counts twice and a student in two sections counts
    in each. The only large join (enrolment to student, on the student id) is
    done first and immediately reduced to (ayid, class, sex, mt) counts, so the
    class and school lookups join a much smaller table.
    """
    rows = enrolment.where(F.col("status") == 1)
    if ayid is not None:
        rows = rows.where(F.col("ayid") == ayid)
    people = student.select(F.col("id").alias("stuid"), "sex", "mt")
    per_class = (rows.select("stuid", "clid", "ayid").join(people, "stuid")
                 .groupBy("ayid", "clid", "sex", "mt").agg(F.count(F.lit(1)).alias("num")))
    rooms = classroom.select(F.col("id").alias("clid"), F.col("sid").alias("school_id"))
    schools = school.select(F.col("id").alias("school_id"), F.col("name").alias("school_name"),
                            F.col("bid").alias("cluster_id"))
    return (per_class.join(rooms, "clid").join(schools, "school_id")
            .groupBy("ayid", "school_id", "school_name", "cluster_id", "sex", "mt")
            .agg(F.sum("num").alias("num")))


def school_gender_totals(facts: DataFrame) -> DataFrame:
    """Boys and girls per school; sex values other than male and female count in
    neither, but still make the school present."""
    return facts.groupBy("school_id").agg(
        F.sum(F.when(F.col("sex") == MALE, F.col("num")).otherwise(0)).cast("long").alias("boys"),
        F.sum(F.when(F.col("sex") == FEMALE, F.col("num")).otherwise(0)).cast("long").alias("girls"))


def enrolment_rollup(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Schools, boys, girls and students for every district, block and cluster.

    Facts are reduced to one row per school before the roll-up, so counting
    schools is a plain count rather than a distinct count. One ``rollup`` over
    (district, block, cluster) answers all three levels; ``grouping_id`` tells
    a subtotal from a real NULL and the grand total is dropped.
    """
    per_school = school_gender_totals(facts).join(dim, "school_id")
    rolled = (per_school.rollup("district_id", "block_id", "cluster_id")
              .agg(F.count(F.lit(1)).alias("num_schools"),
                   F.sum("boys").alias("num_boys"), F.sum("girls").alias("num_girls"),
                   F.max("district_name").alias("_dn"), F.max("block_name").alias("_bn"),
                   F.max("cluster_name").alias("_cn"), F.max("type").alias("type"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "cluster").when(F.col("_g") == 1, "block")
             .when(F.col("_g") == 3, "district"))
    return (rolled.where(F.col("_g") != 7).select(
        level.alias("level"),
        F.when(F.col("_g") == 0, F.col("cluster_id")).when(F.col("_g") == 1, F.col("block_id"))
        .otherwise(F.col("district_id")).alias("area_id"),
        F.when(F.col("_g") == 0, F.col("_cn")).when(F.col("_g") == 1, F.col("_bn"))
        .otherwise(F.col("_dn")).alias("area_name"),
        "type", "district_id", "block_id", "cluster_id",
        F.col("num_schools").cast("long").alias("num_schools"),
        F.col("num_boys").cast("long").alias("num_boys"),
        F.col("num_girls").cast("long").alias("num_girls"),
        (F.col("num_boys") + F.col("num_girls")).cast("long").alias("num_students")))


def gender_counts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Boys, girls and total for every school, cluster, block and district."""
    per_school = school_gender_totals(facts).join(dim, "school_id")
    return (explode_levels(per_school).groupBy("level", "entity_id")
            .agg(F.sum("boys").cast("long").alias("boys"), F.sum("girls").cast("long").alias("girls"))
            .withColumn("total", F.col("boys") + F.col("girls")))


def mother_tongue_counts(facts: DataFrame) -> DataFrame:
    """Students per school and mother tongue; NULL is a language of its own."""
    return facts.groupBy("school_id", "mt").agg(F.sum("num").cast("long").alias("num"))


def top_languages(counts: DataFrame, k: int = 4, other: str = "Other",
                  others: str = "Others") -> DataFrame:
    """A school's ``k`` largest languages, the rest folded into ``Others``.

    Names are trimmed and title-cased, then summed. ``Other`` takes a rank like
    any language but is always folded into ``Others``; an empty ``Others`` is
    left out. Groups are single schools, with at most a few dozen rows each.
    """
    langs = (counts.where(F.col("mt").isNotNull())
             .withColumn("mt", F.initcap(F.btrim(F.col("mt"), F.lit(" "))))
             .groupBy("school_id", "mt").agg(F.sum("num").alias("num")))
    rank = F.row_number().over(Window.partitionBy("school_id")
                               .orderBy(F.col("num").desc(), F.col("mt").asc()))
    kept = (F.col("_rank") <= k) & (F.col("mt") != other)
    labelled = langs.withColumn("_rank", rank).select(
        "school_id", F.when(kept, F.col("mt")).otherwise(F.lit(others)).alias("mt"), "num")
    rows = (labelled.groupBy("school_id", "mt").agg(F.sum("num").alias("num"))
            .where((F.col("mt") != others) | (F.col("num") > 0)))
    position = F.row_number().over(Window.partitionBy("school_id")
                                   .orderBy(F.col("num").desc(), F.col("mt").asc()))
    return rows.select("school_id", "mt", F.col("num").cast("long").alias("num"),
                       position.alias("position"))


def enrolled_students(enrolment: DataFrame, classroom: DataFrame, school: DataFrame) -> DataFrame:
    """Distinct (stuid, school_id, ayid) of enrolment rows with status 1 in a
    classroom of a school; repeats and sections collapse."""
    rooms = classroom.select(F.col("id").alias("clid"), F.col("sid").alias("school_id"))
    schools = school.select(F.col("id").alias("school_id")).distinct()
    return (enrolment.where(F.col("status") == 1).select("stuid", "clid", "ayid")
            .join(rooms, "clid").join(schools, "school_id")
            .select("stuid", "school_id", "ayid").distinct())


def year_flags(years: DataFrame) -> DataFrame:
    """Distinct years (``ayid``) with ``is_first`` and ``is_latest``. The window
    runs over the distinct years only, a handful of rows whatever the data."""
    distinct = years.select("ayid").distinct()
    everything = Window.partitionBy()
    return distinct.select("ayid", (F.col("ayid") == F.min("ayid").over(everything)).alias("is_first"),
                           (F.col("ayid") == F.max("ayid").over(everything)).alias("is_latest"))


def year_over_year(enrolled: DataFrame, years: DataFrame) -> DataFrame:
    """Students per (school, ayid) beside the previous year's count and the change.

    ``years`` lists the years of the table; the previous count is NULL only for
    the earliest one, whose previous year is before the table starts.
    """
    counts = enrolled.groupBy("school_id", "ayid").agg(F.count(F.lit(1)).alias("students"))
    prev = counts.select("school_id", (F.col("ayid") + 1).alias("ayid"),
                         F.col("students").alias("_prev"))
    rows = (counts.join(prev, ["school_id", "ayid"], "left")
            .join(year_flags(years).select("ayid", "is_first"), "ayid"))
    prev_students = F.when(~F.col("is_first"), F.coalesce("_prev", F.lit(0)))
    return rows.select("school_id", "ayid", F.col("students").cast("long"),
                       prev_students.cast("long").alias("prev_students"),
                       (F.col("students") - prev_students).cast("long").alias("change"))


def retention(enrolled: DataFrame, years: DataFrame) -> DataFrame:
    """Of each school's students in year y, how many are enrolled there in y + 1,
    only elsewhere, or nowhere; for the years y whose next year the table holds.
    ``years`` lists the ayid values present in the table."""
    base = enrolled.join(years.select((F.col("ayid") - 1).alias("ayid")).distinct(), "ayid",
                         "left_semi")
    same = enrolled.select("stuid", "school_id", (F.col("ayid") - 1).alias("ayid"),
                           F.lit(1).alias("_stay"))
    anywhere = (enrolled.select("stuid", (F.col("ayid") - 1).alias("ayid")).distinct()
                .withColumn("_any", F.lit(1)))
    flagged = (base.join(same, ["stuid", "school_id", "ayid"], "left")
               .join(anywhere, ["stuid", "ayid"], "left"))
    out = flagged.groupBy("school_id", "ayid").agg(
        F.count(F.lit(1)).alias("cohort"), F.count("_stay").alias("stayed"),
        F.count(F.when(F.col("_stay").isNull() & F.col("_any").isNotNull(), 1)).alias("moved"))
    return out.select("school_id", "ayid", F.col("cohort").cast("long"),
                      F.col("stayed").cast("long"), F.col("moved").cast("long"),
                      (F.col("cohort") - F.col("stayed") - F.col("moved")).cast("long").alias("dropped"),
                      (F.col("stayed") / F.col("cohort")).alias("retention"))


def medium_mismatch(facts: DataFrame, school: DataFrame) -> DataFrame:
    """Per school with a medium: enrolled students with a known mother tongue and
    how many of them have one other than the medium (blanks trimmed, case
    ignored)."""
    media = school.where(F.col("moi").isNotNull()).select(F.col("id").alias("school_id"), "moi").distinct()
    differs = F.lower(F.btrim("mt", F.lit(" "))) != F.lower(F.btrim("moi", F.lit(" ")))
    rows = facts.join(media, "school_id").groupBy("school_id", "moi").agg(
        F.coalesce(F.sum(F.when(F.col("mt").isNotNull(), F.col("num"))), F.lit(0)).alias("students"),
        F.coalesce(F.sum(F.when(F.col("mt").isNotNull() & differs, F.col("num"))), F.lit(0))
        .alias("mismatched"))
    return rows.select("school_id", "moi", F.col("students").cast("long"),
                       F.col("mismatched").cast("long"),
                       F.when(F.col("students") > 0, F.col("mismatched") / F.col("students"))
                       .alias("share"))


def class_sizes(enrolment: DataFrame, classroom: DataFrame) -> DataFrame:
    """Distinct enrolled students per class section and year."""
    rooms = classroom.select(F.col("id").alias("clid"), F.col("sid").alias("school_id"),
                             F.btrim("name", F.lit(" ")).alias("cohort"), "section")
    return (enrolment.where(F.col("status") == 1).groupBy("clid", "ayid")
            .agg(F.count_distinct("stuid").alias("students"))
            .join(rooms, "clid")
            .select(F.col("clid").alias("class_id"), "ayid", "school_id", "cohort", "section",
                    F.col("students").cast("long")))


def by_category(facts: DataFrame, dim: DataFrame, school: DataFrame) -> DataFrame:
    """Schools and students per district, school category and management."""
    kinds = school.select(F.col("id").alias("school_id"), "cat", "mgmt").distinct()
    per_school = facts.groupBy("school_id").agg(F.sum("num").alias("students"))
    return (per_school.join(dim.select("school_id", "district_id"), "school_id").join(kinds, "school_id")
            .groupBy("district_id", "cat", "mgmt")
            .agg(F.count(F.lit(1)).cast("long").alias("num_schools"),
                 F.sum("students").cast("long").alias("students")))
