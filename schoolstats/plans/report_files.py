"""Jobs over the report files published for download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators import reports as ops
from schoolstats.operators.constituencies import KINDS
from schoolstats.plans.inputs import Sources


def report_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Folder, name and size of every published file."""
    return ops.published_files(Sources(spark, root).report_file).select("folder", "name", "size")


def classify_report_files(spark: SparkSession, root: str) -> DataFrame:
    """National and state reports, with the path of each language."""
    return ops.classify_reports(ops.published_files(Sources(spark, root).report_file))


def match_constituency_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report file that fits each constituency's name best, if one is near enough."""
    s = Sources(spark, root)
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                      for kind, column in KINDS.items()])
    roles = s.school_constituency.select(F.explode(kinds).alias("role")).select("role.*").distinct()
    names = (s.elected_rep.join(roles, "id").select(F.btrim("const_ward_name", F.lit(" \t\r\n"))
                                                   .alias("constituency"), "kind").dropna().distinct())
    return ops.match_reports(names, ops.classify_reports(ops.published_files(s.report_file)))
