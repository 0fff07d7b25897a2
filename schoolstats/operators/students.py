"""Student records: probable repeats, and results without names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators.graph import connected_components
from schoolstats.session import checkpoint_dir


def compared_name(name: Column) -> Column:
    """A name as it is compared: lower case, each run of white space one blank."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def probable_duplicates(student: DataFrame) -> DataFrame:
    """Groups of students with one birth date whose names are linked by single
    typing slips: one character inserted, deleted or replaced.

    Rows: student_id, group_id (smallest id of the group), group_size, name, dob.
    Two names differ by a replaced character when leaving out the same place of
    both gives the same rest, and by an inserted one when leaving out a place of
    the longer gives the shorter. So equality joins find every match, and names are
    never compared pair by pair.
    """
    checkpoint_dir(student.sparkSession)
    people = (student.select(F.col("id").alias("student_id"), "name", "dob",
                             compared_name(F.col("name")).alias("compared"))
              .where(F.col("dob").isNotNull() & (F.col("compared") != "")).distinct())
    # Students of equal name and birth date are one node, known by its smallest id.
    nodes = people.groupBy("dob", "compared").agg(F.min("student_id").alias("node")).checkpoint()
    name = F.col("compared")
    rests = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    shorter = nodes.select("dob", "node", F.posexplode(rests).alias("place", "rest"))
    hubs = (shorter.groupBy("dob", "rest", "place")
            .agg(F.min("node").alias("dst"), F.collect_set("node").alias("members"))
            .where(F.size("members") > 1))
    replaced = hubs.select(F.explode("members").alias("src"), "dst").where(F.col("src") != F.col("dst"))
    whole = nodes.select("dob", F.col("compared").alias("rest"), F.col("node").alias("dst"))
    inserted = shorter.join(whole, ["dob", "rest"]).select(F.col("node").alias("src"), "dst")
    links = replaced.unionByName(inserted).distinct().checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links)
    grouped = (people.join(nodes, ["dob", "compared"]).join(groups, "node", "left")
               .withColumn("group_id", F.coalesce("label", "node")))
    sizes = (grouped.groupBy("group_id").agg(F.count_distinct("student_id").alias("group_size"))
             .where(F.col("group_size") > 1))
    return grouped.join(sizes, "group_id").select("student_id", "group_id", "group_size", "name", "dob")


def hidden_value(spark: SparkSession, value: str) -> Column:
    """A text for use in expressions that never shows in plans, and so not in Spark's logs."""
    return spark.createDataFrame(spark.sparkContext.parallelize([(value,)], 1), "value string").scalar()


def student_key(student_id: Column, secret: Column) -> Column:
    """A stand-in for a student's id that only holders of ``secret`` can compute."""
    salt = F.concat(secret, F.lit(":"))
    return F.sha2(F.concat(salt, F.sha2(F.concat(salt, student_id.cast("string")), 256)), 256)


def anonymous_results(sittings: DataFrame, assessment: DataFrame, secret: str) -> DataFrame:
    """Results of single students without their ids, names and birth dates.
    ``sittings``: student-level rows of every counted sitting."""
    tests = assessment.select(F.col("id").alias("assessment_id"), "pid", "programme",
                              F.col("name").alias("round_name"))
    return sittings.join(tests, "assessment_id").select(
        student_key(F.col("stuid"), hidden_value(sittings.sparkSession, secret)).alias("student_key"), "assessment_id", "class_id",
        "school_id", "pid", "programme", "round_name", "cohort", "sex", "mt",
        F.col("score").cast("double").alias("score"), "band")
