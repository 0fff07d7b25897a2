"""Column functions on hand-built values, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schoolstats.functions import (display_text, is_blank, is_digits, is_email,
                                   is_photo_name, parse_point, parse_visit_date, title_case)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_display_and_title_case(spark):
    assert one(spark, lambda c: display_text(c, "-"), "P/S HILL (east)") == "P/s hill (east)"
    assert one(spark, lambda c: display_text(c, "-"), None) == "-"
    assert one(spark, title_case, "P/S HILL (east)") == "P/S Hill (East)"
    assert one(spark, title_case, "P/S BUK") == "P/S Buk"
    assert one(spark, title_case, "2nd CROSS") == "2nd Cross"
    assert one(spark, title_case, None) is None


@pytest.mark.parametrize("text,want", [
    ("31/02/2012", None), ("5/3/49", dt.date(2049, 3, 5)), ("5/3/50", dt.date(1950, 3, 5)),
    ("01-02-2012", dt.date(2012, 2, 1)), (" 7/11/2024 ", dt.date(2024, 11, 7)),
    ("2024-02-03", None), ("last monday", None), ("", None), (None, None)])
def test_visit_dates(spark, text, want):
    assert one(spark, parse_visit_date, text) == want


@pytest.mark.parametrize("text,want", [("a.JPG", True), ("a.GIF", False), ("a.b.jpg", False),
                                       ("noext", False), ("x.tiff", True), (None, False)])
def test_photo_names(spark, text, want):
    assert one(spark, is_photo_name, text) is want


@pytest.mark.parametrize("text,want", [("a.b@c.org", True), ("A+B@MAIL.EXAMPLE.NET", True),
                                       ("a@b.c", False), ("a@b.abcde", False), ("a b@c.org", False),
                                       ("a@c.org\n", False), (None, False)])
def test_emails(spark, text, want):
    assert one(spark, is_email, text) is want


def test_digits_and_blanks(spark):
    assert one(spark, is_digits, "") is True
    assert one(spark, is_digits, "12a") is False
    assert one(spark, is_blank, " \t\r\n") is True
    assert one(spark, is_blank, None) is True
    assert one(spark, is_blank, " x ") is False


@pytest.mark.parametrize("wkt,want", [
    ("POINT(76.5 12.25)", (76.5, 12.25)), ("SRID=4326;POINT(-1 2)", (-1.0, 2.0)),
    ("POINT (1.5 2.5)", (1.5, 2.5)), ("POINT EMPTY", None), ("", None), (None, None),
    ("POINT(1 2) trailing", None)])
def test_points(spark, wkt, want):
    got = one(spark, parse_point, wkt)
    assert (None if got is None else (got["lon"], got["lat"])) == want


def test_a_date_must_end_the_text(spark):
    texts = spark.createDataFrame([("1/2/2020",), (" 1/2/2020 ",), ("1/2/2020\n",), ("1/2/2020\n ",)], "t string")
    got = [r[0] for r in texts.select(parse_visit_date(F.col("t"))).collect()]
    assert [d is not None for d in got] == [True, True, False, False]
