"""Jobs that read the visit table as a stream. Each runs until the reports
present are processed and returns the stored result; run again after more
files arrive, it resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolstats.operators.photos import named_photos, photo_contents
from schoolstats.plans.inputs import Sources
from schoolstats.sources.blobs import store_blobs
from schoolstats.sources.tables import read_stored
from schoolstats.streaming import visits as streams

# A pattern that only the visit table's path fits. Streams take a plain path for
# a folder; a pattern may also name a single file.
VISIT_TABLE = "visit_submission.parque[t]"
VISIT_FILES = "*.parquet"
OUTCOMES = ("submission_id long, accepted boolean, reasons array<string>, num_answers long, "
            "num_photos long")

VISIT_COLUMNS = ["visit_id", "school_id", "name", "email", "telephone", "date_text", "visit_date",
                 "comments", "received_at", "verified"]
OUTCOME_COLUMNS = ["submission_id", "accepted", "reasons", "num_answers", "num_photos"]


def ingest_visit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Validate, normalise and store visit reports as they arrive; the outcome of
    every report."""
    s = Sources(spark, root)
    out = f"{s.store}/visit_stream"
    streams.run_ingest(spark, f"{root}/{VISIT_TABLE}", VISIT_FILES, s.school,
                       s.survey_question, out)
    return read_stored(spark, f"{out}/outcomes", OUTCOMES).select(*OUTCOME_COLUMNS)


def visit_outcome_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of accepted reports and of each rejection reason, kept by
    their own stream and checkpoint so they run beside the ingestion job."""
    s = Sources(spark, root)
    out = f"{s.store}/visit_outcome_stream"
    streams.run_outcome_counts(spark, f"{root}/{VISIT_TABLE}", VISIT_FILES, s.school,
                               s.survey_question, out)
    return (read_stored(spark, f"{out}/outcome_counts", "outcome string, num_reports long")
            .groupBy("outcome").agg(F.sum("num_reports").cast("long").alias("num_reports")))


def ingest_visit_batch(spark: SparkSession, root: str, batch_id: int = 0) -> DataFrame:
    """Append the whole visit table as batch ``batch_id``; rerunning it changes
    nothing. Returns the stored visits."""
    s = Sources(spark, root)
    out = f"{s.store}/visit_batches"
    store_blobs(photo_contents(s.visit_submission), f"{out}/blobs", batch_id)
    streams.store_visit_batch(named_photos(s.visit_submission), batch_id, s.school, s.survey_question, out)
    return spark.read.parquet(f"{out}/visits").select(*VISIT_COLUMNS)


def live_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visit report counts per school and overall, kept current as reports arrive."""
    s = Sources(spark, root)
    out = f"{s.store}/live_visit_counts"
    streams.run_live_counts(spark, f"{root}/{VISIT_TABLE}", VISIT_FILES, out)
    return streams.live_counts_table(spark, out)


def daily_visit_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Reports per visit date and form type, late arrivals included."""
    s = Sources(spark, root)
    out = f"{s.store}/daily_visit_counts"
    streams.run_daily_counts(spark, f"{root}/{VISIT_TABLE}", VISIT_FILES, out)
    counts = streams.current_values(spark, out, streams.DAILY_KEYS,
                                    "visit_date date, form_type string, num_reports long, num_late long")
    return counts.select("visit_date", "form_type", F.col("num_reports").cast("long"),
                         F.col("num_late").cast("long"))

