"""Constituency jobs: each school's elected members and a report per constituency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolstats.operators import constituencies as ops
from schoolstats.plans.enrolment import school_enrolment_summary
from schoolstats.plans.inputs import Sources
from schoolstats.plans.visits import facility_consensus
from schoolstats.sources.sinks import store_and_export


def school_representatives(spark: SparkSession, root: str) -> DataFrame:
    """State and national constituency of every school, with the elected members."""
    s = Sources(spark, root)
    return ops.school_representatives(s.school_constituency, s.elected_rep)


def constituency_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report of every constituency that has a school, stored and exported as
    one JSON document each."""
    s = Sources(spark, root)
    return store_and_export(
        ops.constituency_reports(s.school_constituency, s.elected_rep,
                                 school_enrolment_summary(spark, root), facility_consensus(spark, root)),
        f"{s.store}/constituency_reports")
