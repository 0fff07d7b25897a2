"""Each corpus operator applied to a whole table.

Every function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.llm.archives import page_of, read_archives, write_archives
from schoolstats.llm.clustering import cluster_vectors
from schoolstats.llm.decontamination import find_items
from schoolstats.llm.html_text import extract_main_text
from schoolstats.llm.importance import apply_rules, log_ratios
from schoolstats.llm.packing import pack_documents
from schoolstats.llm.quality import KEEP_FROM, fit_quality, quality_score
from schoolstats.llm.sharding import shuffle_into_shards, write_shards
from schoolstats.llm.simhash import near_duplicates
from schoolstats.llm.token_counts import count_tokens, read_pieces
from schoolstats.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity_score
from schoolstats.session import dataset_store

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document. Labels are learnt from three of four folds;
    ``held_out`` marks the documents of the fourth."""
    docs, held_out = _table(spark, root, "documents"), _fold(4) == 2
    model = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. Labels are learnt from four of five folds;
    ``held_out`` marks the documents of the fifth."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in the 24 shuffled shards written, with a checksum of its
    text. A document's id and the number of shards alone decide its shard."""
    written = write_shards(shuffle_into_shards(_table(spark, root, "documents"), SHARDS),
                           f"{dataset_store(spark, root)}/shards")
    return written.select(
        "doc_id", "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def count_document_tokens(spark: SparkSession, root: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(_table(spark, root, "documents"),
                        read_pieces(tokenizer_file(PIECE_MODEL, tokenizer_dir)))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document. Documents
    labelled good are the trusted texts."""
    docs = _table(spark, root, "documents")
    trusted = _table(spark, root, "labels").where(F.col("quality") == 1)
    return apply_rules(docs, log_ratios(docs, trusted))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def pack_all_documents(spark: SparkSession, root: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of every document and their places in training sequences."""
    return pack_documents(_table(spark, root, "documents"),
                          tokenizer_file(BYTE_RANKS, tokenizer_dir))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every web page to an archive and list what the archives hold."""
    folder = f"{dataset_store(spark, root)}/archives"
    write_archives(_table(spark, root, "pages"), folder)
    records = read_archives(spark, f"{folder}/records")
    return records.select(page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), page_of(F.col("refers_to")).alias("refers_to"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding of 64 numbers, of 16 clusters after three rounds."""
    return cluster_vectors(_table(spark, root, "embeddings"))
