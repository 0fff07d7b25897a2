"""Shared inputs of the jobs: typed source tables and the derived dimension."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from schoolstats.operators.enrolment import enrolment_facts
from schoolstats.operators.hierarchy import flatten_hierarchy
from schoolstats.session import dataset_store
from schoolstats.sources.tables import read_table

# The academic year the area summaries report on.
CURRENT_YEAR = 102


class Sources:
    """Lazily read source tables of one folder, plus the derived inputs most jobs
    share. Nothing here runs a Spark action."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def store(self) -> str:
        return dataset_store(self.spark, self.root)

    @cached_property
    def dim(self) -> DataFrame:
        return flatten_hierarchy(self.table("boundary"), self.table("school"))

    def facts(self, ayid: int | None = CURRENT_YEAR) -> DataFrame:
        return enrolment_facts(self.table("enrolment"), self.table("student"),
                               self.table("classroom"), self.table("school"), ayid)
