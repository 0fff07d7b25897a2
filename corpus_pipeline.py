"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolstats.llm.decontamination import drop_contaminated
from schoolstats.llm.packing import pack_documents
from schoolstats.llm.quality import fit_quality, keep_good
from schoolstats.llm.queries import BYTE_RANKS, tokenizer_file
from schoolstats.llm.simhash import keep_one_of_each
from schoolstats.llm.substring_dedup import cut_repeats
from schoolstats.session import dataset_store


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, that of smallest id."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, without passages that an earlier one holds."""
    return cut_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file(BYTE_RANKS))


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored and read again, so
    a lost executor never repeats an earlier stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    store = f"{dataset_store(spark, root)}/corpus"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{store}/{number}"
        stage(spark, docs, root).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(path)
        docs = spark.read.parquet(path)
    return docs
