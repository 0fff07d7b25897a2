"""Typed loads with defaults, and the two-role representatives join."""

import os
import tempfile

from schoolstats.operators.constituencies import school_representatives
from schoolstats.sources.tables import load_table


def test_defaults_fill_only_absent_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "school")
    spark.createDataFrame([(1, 2, 3, "A", None, 1), (2, 2, 3, "B", "Boys", 0)],
                          "id long, aid long, bid long, name string, sex string, status int") \
        .write.parquet(path)
    rows = {r["id"]: r for r in load_table(spark, path, "school").collect()}
    assert rows[1]["sex"] is None and rows[2]["sex"] == "Boys"
    assert rows[1]["moi"] == "English" and rows[1]["mgmt"] == "Department of Education"
    assert rows[1]["dise_code"] is None and isinstance(rows[1]["status"], int)


def test_representatives_joined_under_two_roles(spark):
    # Made-up constituencies and members for the test.
    links = spark.createDataFrame([(1, 10, 20), (2, 11, None)],
                                  "sid long, mla_const_id long, mp_const_id long")
    reps = spark.createDataFrame([(10, "North", "A. Rao", "P1"), (11, "South", "B. Das", None),
                                  (20, "Region", "C. Iyer", "P2")],
                                 "id long, const_ward_name string, current_elected_rep string, "
                                 "current_elected_party string")
    got = {r["school_id"]: r for r in school_representatives(links, reps).collect()}
    assert got[1]["mlaname"] == "A. rao (p1)" and got[1]["mpname"] == "C. iyer (p2)"
    assert got[2]["mlaname"] == "B. das" and got[2]["mp"] == "Not available"


def test_dump_geometry_values(spark):
    from schoolstats.schemas import GEO_POINT
    from schoolstats.sources.dump import parse_insert_lines

    # Made-up coordinate dump lines for the test.
    lines = spark.createDataFrame([
        ("INSERT INTO geo_point (ref_id, kind, coord) VALUES ('12', 'cluster', "
         "ST_GeomFromText('POINT(76.5 12.25)', 4326));",),
        ("INSERT INTO geo_point (coord, kind, ref_id) VALUES (GeomFromText('POINT(1 2)'), 'school', '7');",),
        ("INSERT INTO geo_point (ref_id, kind, coord) VALUES ('8', 'school', NULL);",)], "value string")
    rows = {r["ref_id"]: r["coord"] for r in parse_insert_lines(lines, GEO_POINT).collect()}
    assert rows == {"12": "SRID=4326;POINT(76.5 12.25)", "7": "POINT(1 2)", "8": None}
