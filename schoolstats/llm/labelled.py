"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled rows a classifier is fitted on. It bounds the memory of the
# fit and the size of the sample that is sent to every task.
MAX_TRAINING_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str,
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with their 0/1 label: ``max_rows`` labelled ids, those of the
    smallest hash, so the same rows are drawn on every run. Rows: (text, label).
    """
    chosen = (labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample has at most max_rows pairs of numbers, so it fits everywhere.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label"))
