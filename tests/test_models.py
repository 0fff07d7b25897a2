"""Model quality on data the model did not see."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from schoolstats.operators import models
from schoolstats.plans import models as jobs
from schoolstats.plans.inputs import Sources
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_endline_beats_unchanged_baseline(spark, scale):
    root = data_dir(scale)
    predicted = jobs.endline_score_model(spark, root)
    assert predicted.count() == predicted.select("stuid").distinct().count()
    bounds = predicted.agg(F.min("predicted"), F.max("predicted")).first()
    assert 0 <= bounds[0] and bounds[1] <= 100
    truth = jobs.endline_rows(Sources(spark, root)).select("stuid", "pid", "endline_score")
    held_out = predicted.join(truth, ["stuid", "pid"]).where(F.col("endline_score").isNotNull())
    errors = held_out.agg(
        F.avg(F.abs(F.col("predicted") - F.col("endline_score"))).alias("model"),
        F.avg(F.abs(F.col("baseline_score") - F.col("endline_score"))).alias("unchanged")).first()
    assert errors["model"] < errors["unchanged"]


def test_dropout_ranks_later_year_better_than_chance(spark):
    rows = jobs.dropout_rows(Sources(spark, data_dir("sf0.01"))).where(F.col("label").isNotNull())
    first, last = rows.agg(F.min("ayid"), F.max("ayid")).first()
    model = models.fit_dropout_model(rows.where(F.col("ayid") == first), jobs.PROFILE,
                                     ["num_schools", "withdrawn_rows"])
    scored = model.transform(models._fill(rows.where(F.col("ayid") == last), jobs.PROFILE))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    print("held-out AUC", auc)
    assert auc > 0.5


def test_dropout_scores_every_current_student(spark):
    root = data_dir("sf0.01")
    risk = jobs.dropout_risk_model(spark, root)
    latest = Sources(spark, root).enrolment.agg(F.max("ayid")).first()[0]
    assert risk.where(F.col("ayid") != latest).count() == 0
    assert risk.count() == risk.select("stuid").distinct().count()
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
