"""Laws the jobs promise, checked on the regular and the irregular tables."""

import pytest
from pyspark.sql import functions as F

from schoolstats.plans import assessment, enrolment
from tests.compare import spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_report_baseline_section_equals_baseline_job(spark, scale):
    root = data_dir(scale)
    report = assessment.assessment_report(spark, root)
    flat = report.select("pid", "level", "entity_id", F.explode("baseline").alias("b")).select(
        "pid", "level", "entity_id", "b.cohort", "b.band", "b.num", "b.den", "b.pct")
    direct = assessment.baseline_band_distribution(spark, root)
    assert sorted(spark_rows(flat)[0]) == sorted(spark_rows(direct)[0])


@pytest.mark.parametrize("scale", SCALES)
def test_children_sum_to_parents(spark, scale):
    rows = enrolment.area_enrolment_rollup(spark, data_dir(scale)).collect()
    by_key = {(r["level"], r["area_id"]): r for r in rows}
    for parent_level, child_level, parent_col in (("district", "block", "district_id"),
                                                  ("block", "cluster", "block_id")):
        sums = {}
        for r in rows:
            if r["level"] == child_level:
                s = sums.setdefault(r[parent_col], [0, 0, 0])
                s[0] += r["num_boys"]
                s[1] += r["num_girls"]
                s[2] += r["num_schools"]
        for pid, (boys, girls, schools) in sums.items():
            parent = by_key[(parent_level, pid)]
            assert (parent["num_boys"], parent["num_girls"], parent["num_schools"]) == \
                (boys, girls, schools)


@pytest.mark.parametrize("scale", SCALES)
def test_top_languages_keep_each_school_total(spark, scale):
    root = data_dir(scale)
    counts = enrolment.mother_tongue_counts(spark, root).where(F.col("mt").isNotNull())
    want = dict(counts.groupBy("school_id").agg(F.sum("num")).collect())
    got = dict(enrolment.top_languages(spark, root).groupBy("school_id").agg(F.sum("num")).collect())
    assert got == {k: v for k, v in want.items() if v}
