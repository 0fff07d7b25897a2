"""Report files: listing, classification, and fuzzy matching against a brute-force
check with the standard library."""

import difflib

import pytest
from pyspark.sql import functions as F

from schoolstats.operators import reports
from schoolstats.plans import report_files
from schoolstats.sources.files import scan_files
from tests.conftest import data_dir

# Made-up report file names and constituencies for the test.
FILES = ["MP_north_hills.pdf", "MP_north_hill.pdf", "MLA_river_side.pdf", "MLA_riverside_east.pdf",
         "MLA_old_town.pdf", "MP_north_hills.zip", "mla_lake_view.pdf", "x.pdf"]
NAMES = [("North Hills", "mp"), ("River Side", "mla"), ("Old Town", "mla"), ("Lake View", "mla"),
         ("Zebra Crossing Road", "mla"), ("Q", "mp")]


def best_match(name, kind, files):
    found = difflib.get_close_matches(kind + "_" + name.replace(" ", "_").lower(), files, n=1, cutoff=0.6)
    return found[0] if found else None


def test_a_folder_is_listed(spark, tmp_path):
    for name in FILES:
        (tmp_path / name).write_text(name)
    assert sorted((r["name"], r["size"]) for r in scan_files(spark, str(tmp_path)).collect()) == sorted(
        (name, len(name)) for name in FILES)


def test_listing_and_classes(spark):
    uploads = [(i, f"/reports/English/{name}", 10) for i, name in enumerate(FILES)] + [
        (20, "/reports/Kannada/x.pdf", None), (21, "/reports/English/x.pdf", 30), (22, "/reports/old/x.pdf", 1),
        (23, "/reports/English/old/MP_y.pdf", 1), (24, "/rawdata/x.csv", 0), (25, "/reports/English/A.ZIP", 1)]
    files = reports.published_files(spark.createDataFrame(uploads, "id long, path string, size long"))
    sizes = {r["path"]: r["size"] for r in files.collect()}
    assert len(sizes) == len(uploads) - 1 and sizes["/reports/English/x.pdf"] == 30
    rows = {r["name"]: r for r in reports.classify_reports(files).collect()}
    assert rows.keys() == set(FILES) - {"MP_north_hills.zip"}
    assert {name for name, r in rows.items() if r["kind"] == "national"} == {"MP_north_hills.pdf", "MP_north_hill.pdf"}
    assert rows["x.pdf"]["kannada_path"] == "/reports/Kannada/x.pdf"
    assert rows["mla_lake_view.pdf"]["kannada_path"] is None


def test_matches_equal_brute_force(spark):
    names = spark.createDataFrame(NAMES, "constituency string, kind string")
    files = spark.createDataFrame([(name,) for name in FILES], "name string")
    got = {(r["constituency"], r["kind"]): r["best_file"] for r in reports.match_reports(names, files).collect()}
    assert got == {(name, kind): best_match(name, kind, FILES) for name, kind in NAMES}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_few_pairs_of_the_published_files_reach_python(spark, scale):
    root = data_dir(scale)
    files = report_files.classify_report_files(spark, root)
    names = [r["name"] for r in files.collect()]
    matched = report_files.match_constituency_reports(spark, root)
    rows = matched.collect()
    assert rows
    for row in rows:
        assert row["best_file"] == best_match(row["constituency"], row["kind"], names)
    left = reports.possible_matches(matched.select("constituency", "kind"), files, 0.6).count()
    assert left < len(rows) * len(names) / 3
    assert matched.where(F.col("best_file").isNotNull()).count()
