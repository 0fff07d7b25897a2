"""Structured Streaming jobs over arriving visit reports.

Ingestion uses ``foreachBatch``: every output of a micro-batch is written into
the partition ``batch_id=<id>`` with dynamic partition overwrite, so replaying
a batch after a failure rewrites the same partitions instead of adding rows.
Visit rows are written last, so a half-written batch shows no visit. The
stream drops redelivered reports in its de-duplication state; the batch entry
point instead skips reports stored by another batch, a lookup that ignores the
batch's own partition, so recomputing a lost cached block gives the same rows.

Running counts use the streaming aggregation state instead: reports are
deduplicated by id with no watermark, because a report may be redelivered or
arrive months late and must still count exactly once. Each micro-batch writes
only the counts it changed; readers take each key's latest value from the newest snapshot
and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from schoolstats.functions import utc_date
from schoolstats.operators import photos as photo_ops
from schoolstats.operators import visits as ops
from schoolstats.schemas import VISIT_SUBMISSION
from schoolstats.sources.blobs import store_blobs
from schoolstats.sources.tables import read_stored

LATE_DAYS = 30
DAILY_KEYS = ("visit_date", "form_type")

# A read of running counts goes through this many batches at most, besides a snapshot.
BATCHES_PER_SNAPSHOT = 20


def visit_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files: int | None = None) -> DataFrame:
    """Visit reports arriving as Parquet files whose names match ``pattern``.
    ``folder`` is their folder, or a pattern for folders and files."""
    reader = spark.readStream.schema(VISIT_SUBMISSION).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _read_other_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("batch_id") != batch_id)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def store_visit_batch(batch: DataFrame, batch_id: int, school: DataFrame, questions: DataFrame,
                      out: str, skip_stored: bool = True) -> None:
    """Validate, normalise and store one batch of reports under ``out``.

    ``batch`` has its photos by name (``named_photos``), so no photo bytes pass through
    here. Writes ``outcomes`` (one row per new report), ``outcome_counts``,
    ``answers``, ``photos``, ``rejected`` (reports with reasons) and finally ``visits``.
    With ``skip_stored``, reports already stored by another batch are left out; a
    stream that drops repeated reports in its own state turns this off.
    """
    spark = batch.sparkSession
    visits = ops.distinct_visits(batch)
    earlier = _read_other_batches(spark, f"{out}/outcomes", batch_id) if skip_stored else None
    if earlier is not None:
        visits = visits.join(earlier.select("submission_id"), "submission_id", "left_anti")
    visits = visits.persist(StorageLevel.MEMORY_AND_DISK)
    judged = ops.judged_visits(visits, ops.answer_entries(visits, questions), school).persist(
        StorageLevel.MEMORY_AND_DISK)
    outcomes = ops.visit_outcomes(judged)
    # A report without an id has an outcome only.
    known = judged.where(F.col("submission_id").isNotNull())
    good = known.where("accepted")

    _write_batch(good.select("submission_id", F.inline("answers")), f"{out}/answers", batch_id)
    _write_batch(photo_ops.photo_uploads(good), f"{out}/photos", batch_id)
    _write_batch(known.where("NOT accepted").select(*visits.columns, "reasons"), f"{out}/rejected", batch_id)
    _write_batch(outcomes, f"{out}/outcomes", batch_id)
    _write_batch(outcome_counts(outcomes), f"{out}/outcome_counts", batch_id)
    _write_batch(ops.stored_visits(good), f"{out}/visits", batch_id)
    judged.unpersist()
    visits.unpersist()


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Reports per outcome: ``accepted``, or each rejection reason it carries."""
    labels = F.when(F.col("accepted"), F.array(F.lit("accepted"))).otherwise(F.col("reasons"))
    return (outcomes.select(F.explode(labels).alias("outcome")).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("num_reports")))


def run_ingest(spark: SparkSession, folder: str, pattern: str, school: DataFrame,
               questions: DataFrame, out: str, max_files: int | None = None) -> None:
    """Process every report file in ``folder`` not yet processed, then stop. The
    checkpoints under ``out`` make a restart resume where the last run ended.

    Photos have a stream of their own, which runs first, so that a stored visit finds its
    photos. The reports then carry photo names only. Repeated reports are dropped in the
    stream's state, keyed by report id, so a batch never has to look up what earlier
    batches stored."""
    photos = (visit_stream(spark, folder, pattern, max_files).select("photos").writeStream
              .foreachBatch(lambda df, batch_id: store_blobs(
                  photo_ops.photo_contents(df), f"{out}/blobs", batch_id))
              .option("checkpointLocation", f"{out}/_photo_checkpoint")
              .trigger(availableNow=True).start())
    photos.awaitTermination()
    reports = photo_ops.named_photos(visit_stream(spark, folder, pattern, max_files)
                                     ).dropDuplicates(["submission_id"])
    query = (reports.writeStream
             .foreachBatch(lambda df, batch_id: store_visit_batch(df, batch_id, school, questions, out,
                                                                  skip_stored=False))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_outcome_counts(spark: SparkSession, folder: str, pattern: str, school: DataFrame,
                       questions: DataFrame, out: str, max_files: int | None = None) -> None:
    """Count accepted reports and rejection reasons of every new report, without
    storing the reports."""
    def count(batch: DataFrame, batch_id: int) -> None:
        outcomes = ops.visit_outcomes(ops.judged_visits(batch, ops.answer_entries(batch, questions), school))
        _write_batch(outcome_counts(outcomes), f"{out}/outcome_counts", batch_id)

    reports = ops.without_photo_bytes(visit_stream(spark, folder, pattern, max_files))
    query = (reports.dropDuplicates(["submission_id"]).writeStream.foreachBatch(count)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run_updates(agg: DataFrame, out: str, keys: Sequence[str], every: int = BATCHES_PER_SNAPSHOT) -> None:
    """Keep a streaming aggregation current under ``out``: each micro-batch
    writes only the keys it changed, into its own ``batch_id`` partition, so a
    batch costs what it changed and a replayed batch rewrites its partition. After
    ``every`` batches or more, all values are gathered in a snapshot."""
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _write_batch(df, f"{out}/updates", batch_id))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    take_snapshot(agg.sparkSession, out, keys, agg.schema, every)


def _snapshot_batch(spark: SparkSession, out: str) -> int:
    """The last batch that the newest snapshot covers, or -1."""
    newest = read_stored(spark, f"{out}/snapshot", "upto long").agg(F.coalesce(F.max("upto"), F.lit(-1)))
    return newest.first()[0]


def current_values(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType | str) -> DataFrame:
    """The latest value of every key written by ``_run_updates``, from the newest snapshot
    and the batches after it. ``schema``: columns of the counts."""
    columns = spark.createDataFrame([], schema).schema
    upto = _snapshot_batch(spark, out)
    with_batch = StructType(columns.fields).add("batch_id", "long")
    rows = read_stored(spark, f"{out}/updates", with_batch).where(F.col("batch_id") > upto)
    if upto >= 0:
        rows = rows.unionByName(read_stored(spark, f"{out}/snapshots", with_batch).where(F.col("batch_id") == upto))
    values = [name for name in columns.names if name not in keys]
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def take_snapshot(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType, every: int) -> None:
    """Store all current values once ``every`` batches came after the last snapshot.
    Readers go by the last line written here, so a failure in between changes nothing."""
    upto = _snapshot_batch(spark, out)
    newest = (read_stored(spark, f"{out}/updates", "batch_id long").where(F.col("batch_id") > upto)
              .agg(F.max("batch_id")).first()[0])
    if newest is not None and newest - upto >= every:
        _write_batch(current_values(spark, out, keys, schema), f"{out}/snapshots", newest)
        spark.createDataFrame([(newest,)], "upto long").write.mode("append").parquet(f"{out}/snapshot")


def run_live_counts(spark: SparkSession, folder: str, pattern: str, out: str,
                    max_files: int | None = None) -> None:
    """Reports per trimmed school id, each report counted once however often or
    late it is delivered."""
    reports = (visit_stream(spark, folder, pattern, max_files)
               .select("submission_id", ops.school_key_or_null().alias("schoolid"))
               .dropDuplicates(["submission_id"]))
    _run_updates(reports.groupBy("schoolid").agg(F.count(F.lit(1)).alias("num_visits")), out, ["schoolid"])


def live_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Per-school rows plus the overall row, which is their sum."""
    schools = current_values(spark, out, ["schoolid"], "schoolid string, num_visits long")
    total = schools.agg(F.coalesce(F.sum("num_visits"), F.lit(0)).alias("num_visits"))
    return (schools.select(F.lit("school").alias("scope"), "schoolid", "num_visits")
            .unionByName(total.select(F.lit("all").alias("scope"),
                                      F.lit(None).cast("string").alias("schoolid"), "num_visits"))
            .select("scope", "schoolid", F.col("num_visits").cast("long")))


def run_daily_counts(spark: SparkSession, folder: str, pattern: str, out: str,
                     max_files: int | None = None) -> None:
    """Reports per visit date and form type, and how many arrived more than 30
    days after the visit. A report counts on its own visit day however late."""
    reports = ops.normalise_visits(visit_stream(spark, folder, pattern, max_files)
                                   .dropDuplicates(["submission_id"]))
    late = F.datediff(utc_date(F.col("received_at")), F.col("visit_date")) > LATE_DAYS
    agg = (reports.where(F.col("visit_date").isNotNull()).groupBy(*DAILY_KEYS)
           .agg(F.count(F.lit(1)).alias("num_reports"),
                F.count(F.when(late, 1)).alias("num_late")))
    _run_updates(agg, out, DAILY_KEYS)
