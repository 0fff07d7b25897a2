"""Jobs over tables that are folders, empty, changed since the last run, or large."""


import pytest
from pyspark.sql import functions as F

from schoolstats.operators import exif
from schoolstats.operators.visits import without_photo_bytes
from schoolstats.plans import assessment, enrolment, streams, visits
from schoolstats.sources.dump import parse_insert_lines
from schoolstats.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

STREAMS = ["ingest_visit_stream", "visit_outcome_counts_stream", "live_visit_counts",
           "daily_visit_counts_stream"]


def copy_tables(spark, root, names, keep=None):
    """Copy tables as folders of files; ``keep`` filters the rows of some."""
    for name in names:
        df = read_table(spark, data_dir("sf0.01"), name)
        df = df.where((keep or {}).get(name, "true"))
        df.repartition(3).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_a_folder_of_files(spark, tmp_path, job):
    tables = ["visit_submission", "school", "survey_question"]
    copy_tables(spark, tmp_path / "full", tables)
    run = getattr(streams, job)
    got = spark_rows(run(spark, str(tmp_path / "full")))[0]
    assert sorted(got, key=str) == sorted(spark_rows(run(spark, data_dir("sf0.01")))[0], key=str)
    copy_tables(spark, tmp_path / "none", tables, {"visit_submission": "false"})
    rows = run(spark, str(tmp_path / "none")).collect()
    assert [r for r in rows if "scope" not in r or r["num_visits"]] == []


def test_rebuilt_tables_forget_what_left_the_source(spark, tmp_path):
    root = str(tmp_path / "t")
    copy_tables(spark, root, ["visit_submission", "survey_question", "enrolment", "student",
                              "classroom", "school"])
    assert {r[0] for r in visits.validate_visits(spark, root).select("accepted").distinct().collect()} == {
        True, False}
    assert enrolment.build_enrolment_facts(spark, root).where("ayid = 101").count()
    good = [r[0] for r in visits.validate_visits(spark, root).where("accepted").limit(50).collect()]
    copy_tables(spark, root, ["visit_submission", "enrolment"], {
        "visit_submission": F.col("submission_id").isin(good), "enrolment": "ayid <> 101"})
    assert visits.validate_visits(spark, root).count() == len(good)
    assert not enrolment.build_enrolment_facts(spark, root).where("ayid = 101").count()


def test_long_quoted_values_read_back(spark):
    value = "it's " * 200_000
    line = "INSERT INTO t (a, b) VALUES ('" + value.replace("'", "''") + "', 5);"
    schema = spark.createDataFrame([], "a string, b int").schema
    row = parse_insert_lines(spark.createDataFrame([(line,)], "value string"), schema).first()
    assert row.a == value and row.b == 5


def test_photo_bytes_are_not_read_for_counts(spark):
    raw = read_table(spark, data_dir("sf0.01"), "visit_submission")
    plan = without_photo_bytes(raw).select("photos")._jdf.queryExecution().executedPlan().toString()
    assert "photos:array<struct<filename:string,verified:string>>" in plan


def directories(entries, count):
    """TIFF data made up for the test: chained directories of SHORT tags."""
    size = 2 + 12 * entries + 4
    data = b"II*\x00" + (8).to_bytes(4, "little")
    for k in range(count):
        body = b"".join(int.to_bytes(300 + i, 2, "little") + b"\x03\x00\x01\x00\x00\x00\x07\x00\x00\x00"
                        for i in range(entries))
        follows = 8 + size * (k + 1) if k < count - 1 else 0
        data += entries.to_bytes(2, "little") + body + follows.to_bytes(4, "little")
    return data


def test_long_directories_are_read_and_tags_before_a_fault_kept():
    assert len(exif.read_tags(directories(1500, 1))[1]) == 1500
    broken = bytearray(directories(5, 1))
    broken[10 + 12 * 4 + 2:10 + 12 * 4 + 12] = b"\x04\x00\xff\x00\x00\x00\xff\xff\xff\x00"
    with pytest.raises(exif.LayoutError) as caught:
        exif.read_tags(bytes(broken))
    assert len(caught.value.rows) == 4 and caught.value.start == 0



def test_exported_documents_are_compressed_and_whole(spark):
    stored = assessment.assessment_report(spark, data_dir("sf0.01"))
    folder = stored.inputFiles()[0].rpartition("/")[0]
    exported = spark.read.json(f"{folder}_json")
    keys = ["pid", "level", "entity_id"]
    assert sorted(map(tuple, exported.select(*keys).collect())) == sorted(map(tuple, stored.select(*keys).collect()))
    assert exported.columns and set(exported.columns) == set(stored.columns)
    assert all(f.endswith(".json.gz") for f in exported.inputFiles())
