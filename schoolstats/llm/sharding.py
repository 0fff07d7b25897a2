"""Shuffle a corpus into shards: a two-pass external shuffle.

The first pass scatters documents into buckets by seeded hashes; a shard is a row
of buckets, each small enough for memory. The second pass draws a random order
inside every bucket (``shuffle`` is a Fisher-Yates shuffle) and writes the
buckets of a shard one after the other.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolstats.sources.tables import read_stored

# Texts of this many bytes are shuffled in memory at once.
BUCKET_BYTES = 16 << 20
BUCKETS_A_TASK = 4
ROW_OVERHEAD = 8


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """Shard of a key: the one whose hash with the key is the highest.

    Only the key and the number of shards decide. With one more shard, a key
    either stays or goes to the new shard.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def text_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and eight more."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 42,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` shards in random order.

    Rows: (doc_id, text, size, shard, slot, grown_shard). ``slot`` counts from 0
    without gaps in each shard; ``grown_shard`` is the shard with one more
    shard. The seed decides shards and order, so a task that has to be repeated gives
    the same slots again. Null texts are kept as null;
    rows that repeat a doc_id share its shard and have slots of their own; other
    columns are left out; no documents give no rows.
    """
    sized = docs.select("doc_id", "text", text_size(F.col("text")).alias("size"))
    total = docs.select(F.sum(text_size(F.col("text")))).first()[0] or 0
    buckets = max(ceil(total / shards / bucket_bytes), 1)
    scattered = (sized
                 .withColumn("shard", shard_of(F.col("doc_id"), shards, seed))
                 .withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1, seed))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"),
                                              F.lit(buckets))))
    starts = (scattered.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
              .select("shard", "bucket", (F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("bucket")) - F.col("rows")).alias("start")))
    row = F.struct("doc_id", "text", "size", "grown_shard")
    # ``shuffle`` draws from one generator per task, so tasks must always get the same
    # buckets in the same order.
    tasks = max(ceil(total / bucket_bytes / BUCKETS_A_TASK), shards)
    mixed = (scattered.repartition(tasks, "shard", "bucket").sortWithinPartitions("shard", "bucket")
             .groupBy("shard", "bucket")
             .agg(F.sort_array(F.collect_list(row)).alias("rows"))
             .select("shard", "bucket",
                     F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row")))
    return (mixed.join(starts, ["shard", "bucket"])
            .select("row.doc_id", "row.text", "row.size", F.col("shard").cast("int"),
                    (F.col("start") + F.col("place")).alias("slot"),
                    F.col("row.grown_shard").cast("int").alias("grown_shard")))


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write each shard to a folder of its own and return what was written. Buckets are
    written where they were shuffled; a file's rows come in slot order."""
    (shuffled.sortWithinPartitions("shard", "slot").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("shard").parquet(path))
    return read_stored(shuffled.sparkSession, path, shuffled.schema)
