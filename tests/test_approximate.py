"""Approximate jobs stay within their stated error of the exact answer, and the
moderation sample obeys its laws."""

import math

import pytest

from schoolstats.plans import assessment, reference_sql, visits
from tests.compare import duck
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _by_key(rows, nkeys):
    return {tuple(r[:nkeys]): r[nkeys:] for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_score_quartiles_within_one_percent_of_rank(spark, scale):
    root = data_dir(scale)
    got = {r["assessment_id"]: r for r in assessment.approx_score_quantiles(spark, root).collect()}
    exact = duck(root).sql(reference_sql.exact_statement("approx_score_quantiles")).fetchall()
    assert set(got) == {a for a, _, _ in exact}
    for assessment_id, n, scores in exact:
        row = got[assessment_id]
        assert row["num_scores"] == n
        assert row["p25"] <= row["p50"] <= row["p75"]
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target = q * n
            ranks = [i + 1 for i, s in enumerate(scores) if abs(s - value) < 1e-9]
            assert ranks, (assessment_id, q, value)
            assert min(abs(r - target) for r in ranks) <= slack + 1, (assessment_id, q)


@pytest.mark.parametrize("scale", SCALES)
def test_moderation_sample_laws(spark, scale):
    root = data_dir(scale)
    sample = visits.moderation_sample(spark, root).collect()
    ids = [r["submission_id"] for r in sample]
    assert len(ids) == len(set(ids))
    con = duck(root)
    candidates = con.sql("""
        WITH d AS (
          SELECT s.id AS school_id, dd.id AS district_id
          FROM school s JOIN boundary c ON c.id = s.bid JOIN boundary b ON b.id = c.parent
          JOIN boundary dd ON dd.id = b.parent)
        SELECT DISTINCT v.submission_id, d.district_id
        FROM visit_submission v JOIN d ON trim(v.schoolid, ' ') = CAST(d.school_id AS VARCHAR)
        WHERE v.verified IS DISTINCT FROM 'Y'""").fetchall()
    district_of = dict(candidates)
    per_district = {}
    for sid, dist in candidates:
        per_district[dist] = per_district.get(dist, 0) + 1
    drawn = {}
    for r in sample:
        assert district_of[r["submission_id"]] == r["district_id"]
        drawn[r["district_id"]] = drawn.get(r["district_id"], 0) + 1
    assert drawn == {d: min(20, n) for d, n in per_district.items()}
    again = sorted(r["submission_id"] for r in visits.moderation_sample(spark, root).collect())
    assert again == sorted(ids)
