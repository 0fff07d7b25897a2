"""Streamed results equal the batch results, whatever the arrival order, and a
stop and restart between arrivals neither loses nor repeats a report."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from schoolstats.plans.streams import daily_visit_counts_stream
from schoolstats.plans.visits import Reports
from schoolstats.sources.tables import read_table
from schoolstats.streaming import visits as streams
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def arrivals(spark):
    """The visit table cut into four files by a hash of the report id, so copies
    of one report can land in different files, out of arrival order."""
    root = data_dir("sf0.01")
    raw = read_table(spark, root, "visit_submission")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(folder, "staged")
    raw.withColumn("part", F.pmod(F.xxhash64("submission_id", "received_at"), F.lit(4))) \
        .repartition(1).write.partitionBy("part").parquet(staged)
    return root, folder, staged


def _copy_part(spark, staged, part, landing):
    df = spark.read.parquet(os.path.join(staged, f"part={part}"))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"p{part}"))
    return [os.path.join(landing, f"p{part}", f) for f in os.listdir(os.path.join(landing, f"p{part}"))
            if f.endswith(".parquet")]


def _land(spark, staged, parts, landing):
    os.makedirs(landing, exist_ok=True)
    for part in parts:
        for path in _copy_part(spark, staged, part, landing + "_tmp"):
            os.link(path, os.path.join(landing, f"part{part}-{os.path.basename(path)}"))


def test_ingest_stream_restart_equals_batch(spark, arrivals):
    root, folder, staged = arrivals
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "ingest")
    school = read_table(spark, root, "school")
    questions = read_table(spark, root, "survey_question")
    _land(spark, staged, [2, 0], landing)
    streams.run_ingest(spark, landing, "*.parquet", school, questions, out, max_files=1)
    _land(spark, staged, [3, 1], landing)
    streams.run_ingest(spark, landing, "*.parquet", school, questions, out, max_files=1)
    got = spark.read.parquet(f"{out}/outcomes").drop("batch_id")
    want = Reports(spark, root).outcomes()
    assert sorted(spark_rows(got)[0]) == sorted(spark_rows(want)[0])
    visits = spark.read.parquet(f"{out}/visits")
    assert visits.count() == visits.select("visit_id").distinct().count()
    assert visits.count() == got.where("accepted").count()
    counts = {r["outcome"]: r["n"] for r in spark.read.parquet(f"{out}/outcome_counts")
              .groupBy("outcome").agg(F.sum("num_reports").alias("n")).collect()}
    expected = {r["outcome"]: r["n"] for r in streams.outcome_counts(want)
                .withColumnRenamed("num_reports", "n").collect()}
    assert counts == expected
    blobs = spark.read.parquet(f"{out}/blobs")
    assert blobs.count() == blobs.select("hash_file").distinct().count()


def test_live_counts_restart_equals_batch(spark, arrivals):
    root, folder, staged = arrivals
    landing, out = os.path.join(folder, "landing_live"), os.path.join(folder, "live")
    _land(spark, staged, [1, 3], landing)
    streams.run_live_counts(spark, landing, "*.parquet", out, max_files=1)
    _land(spark, staged, [0, 2], landing)
    streams.run_live_counts(spark, landing, "*.parquet", out, max_files=1)
    got = {(r["scope"], r["schoolid"]): r["num_visits"]
           for r in streams.live_counts_table(spark, out).collect()}
    raw = read_table(spark, root, "visit_submission").dropDuplicates(["submission_id"])
    assert got[("all", None)] == raw.count()
    assert sum(v for (scope, _), v in got.items() if scope == "school") == got[("all", None)]


def test_daily_counts_restart_equals_batch(spark, arrivals):
    root, folder, staged = arrivals
    landing, out = os.path.join(folder, "landing_daily"), os.path.join(folder, "daily")
    _land(spark, staged, [3], landing)
    streams.run_daily_counts(spark, landing, "*.parquet", out, max_files=1)
    _land(spark, staged, [0, 1, 2], landing)
    streams.run_daily_counts(spark, landing, "*.parquet", out, max_files=2)
    want = daily_visit_counts_stream(spark, root)
    got = streams.current_values(spark, out, streams.DAILY_KEYS, want.schema)
    assert sorted(spark_rows(got.select(*want.columns))[0], key=repr) == \
        sorted(spark_rows(want)[0], key=repr)


def test_counts_are_read_from_a_snapshot_and_newer_batches(spark, tmp_path):
    out, types = str(tmp_path), "key string, num long"
    schema = spark.createDataFrame([], types).schema
    expected = {}
    for batch in range(9):
        rows = [(f"k{batch % 4}", batch), ("k", 10 * batch)]
        expected |= dict(rows)
        streams._write_batch(spark.createDataFrame(rows, types), f"{out}/updates", batch)
        streams.take_snapshot(spark, out, ["key"], schema, every=4)
        now = streams.current_values(spark, out, ["key"], types)
        assert dict(map(tuple, now.collect())) == expected
    # Batches that a snapshot covers are not read any more.
    streams._write_batch(spark.createDataFrame([("k", -1), ("other", -1)], types), f"{out}/updates", 7)
    assert dict(map(tuple, streams.current_values(spark, out, ["key"], types).collect())) == expected


def test_photo_bytes_cross_one_exchange(spark, tmp_path):
    from schoolstats.operators.photos import named_photos, photo_contents
    from schoolstats.sources.blobs import chosen_blobs, missing_blobs, store_blobs, stored_blobs

    visits = read_table(spark, data_dir("sf0.01"), "visit_submission")
    some, every = photo_contents(visits.where("submission_id % 5 = 0")), photo_contents(visits)
    path = str(tmp_path)
    store_blobs(some, path, 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = chosen_blobs(every, missing_blobs(every, path, 2))._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange" in line]
        # Contents, names wanted and names stored.
        assert len(exchanges) == 3
        looked_up = missing_blobs(some.limit(1), path, 2)._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*\(shelf", looked_up)
        assert "ReadSchema: struct<hash_file:string>" in looked_up
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    store_blobs(every, path, 2)
    store_blobs(every, path, 2)
    store_blobs(every, path, 3)
    stored = stored_blobs(spark, path)
    assert sorted(r.hash_file for r in stored.select("hash_file").collect()) == sorted(
        r.hash_file for r in every.select("hash_file").distinct().collect())
    assert "content" not in named_photos(visits).schema["photos"].dataType.elementType.names


def test_each_photo_folder_gets_one_file(spark, tmp_path):
    from schoolstats.sources.blobs import store_blobs, stored_blobs

    # Made-up contents: 40 pictures, each uploaded ten times.
    copies = spark.range(0, 400, numPartitions=8).select((F.col("id") % 40).cast("string").cast("binary").alias("content"))
    photos = copies.select(F.md5("content").alias("hash_file"), "content", F.length("content").cast("long").alias("size"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store_blobs(photos, str(tmp_path), 1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = stored_blobs(spark, str(tmp_path)).collect()
    assert sorted(bytes(r.content) for r in stored) == sorted(str(n).encode() for n in range(40))
    folders = list(tmp_path.glob("shelf=*/batch_id=1"))
    assert len(folders) == len({r.hash_file[:2] for r in stored})
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)


def test_photos_are_hashed_once_for_all_lookups(spark, tmp_path):
    from schoolstats.sources.blobs import store_blobs, stored_blobs

    hashed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(number):
        hashed.add(1)
        return f"{number % 20:02x}{number % 20}.jpg"

    # Made-up contents. Each photo is named for the lookups and once more when it is stored.
    photos = spark.range(200).select(name.asNondeterministic()("id").alias("hash_file"),
                                     F.lit(b"x").alias("content"), F.lit(1).cast("long").alias("size"))
    store_blobs(photos, str(tmp_path), 1)
    assert stored_blobs(spark, str(tmp_path)).count() == 20
    assert hashed.value == 400


def test_entries_of_a_report_are_gathered_once(spark):
    outcomes = Reports(spark, data_dir("sf0.01")).outcomes()
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 1
