"""Predictive models trained and applied with Spark ML, so fitting and scoring
run on the executors over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _features(categorical: Sequence[str], numeric: Sequence[str]) -> list:
    """Index and one-hot encode the categorical columns (unseen or NULL values get
    their own slot) and assemble them with the numeric ones into ``features``."""
    stages, encoded = [], []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        encoded.append(f"{c}_oh")
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol="features"))
    return stages


def _fill(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    return df.fillna({c: "(none)" for c in categorical})


def _fit(pipeline: Pipeline, train: DataFrame, categorical: Sequence[str]):
    """Fit on rows computed once: every stage and iteration reads them again."""
    rows = _fill(train, categorical).persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(rows)
    rows.unpersist()
    return model


def fit_endline_model(train: DataFrame, categorical: Sequence[str]):
    """Linear model of the last-round score from the first-round score and the
    student's profile."""
    pipeline = Pipeline(stages=[*_features(categorical, ["baseline_score"]),
                                LinearRegression(featuresCol="features", labelCol="endline_score",
                                                 regParam=0.01, elasticNetParam=0.0)])
    return _fit(pipeline, train, categorical)


def predict_endline(model, rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Predictions clipped to the score range 0-100."""
    scored = model.transform(_fill(rows, categorical))
    return scored.withColumn("predicted",
                             F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction"))))


def fit_dropout_model(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]):
    """Logistic model of leaving enrolment by the next year."""
    pipeline = Pipeline(stages=[*_features(categorical, numeric),
                                LogisticRegression(featuresCol="features", labelCol="label",
                                                   regParam=0.01, maxIter=50)])
    return _fit(pipeline, train, categorical)


def dropout_risk(model, rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Probability of leaving, from the model's probability vector."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_fill(rows, categorical))
    return scored.withColumn("risk", vector_to_array(F.col("probability"))[1])
