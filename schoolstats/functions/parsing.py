"""Parsers and field checks for raw text as typed into forms and loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WKT point, optionally prefixed by an SRID: SRID=4326;POINT(lon lat)
_POINT = (r"^(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+"
          r"([-+]?\d+(?:\.\d+)?)\s*\)\z")

# Day-first date: day and month of one or two digits, year of two or four.
_DAY_FIRST = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})\z"

# Email shape accepted by the visit form.
_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}\z"

# Photo file extensions the visit form accepts, compared exactly.
PHOTO_EXTENSIONS = (".png", ".jpeg", ".jpg", ".PNG", ".JPEG", ".JPG", ".gif", ".tiff", ".bmp")

_CONTROL_ENDS = "\r\n\t"


def parse_point(wkt: Column) -> Column:
    """Struct(lon, lat) of a WKT point; NULL for NULL, empty or unreadable text."""
    lon = F.regexp_extract(wkt, _POINT, 1)
    lat = F.regexp_extract(wkt, _POINT, 2)
    ok = wkt.rlike(_POINT)
    return F.when(ok, F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat")))


def parse_visit_date(text: Column) -> Column:
    """Day-first date with ``/`` or ``-``; a two-digit year below 50 is 20xx,
    otherwise 19xx. NULL for any other form or a day not on the calendar."""
    t = F.btrim(text, F.lit(" "))
    day = F.regexp_extract(t, _DAY_FIRST, 1)
    month = F.regexp_extract(t, _DAY_FIRST, 2)
    year = F.regexp_extract(t, _DAY_FIRST, 3)
    full_year = (F.when(F.length(year) == 4, year.cast("int"))
                 .when(year.cast("int") < 50, year.cast("int") + 2000)
                 .otherwise(year.cast("int") + 1900))
    iso = F.format_string("%04d-%s-%s", full_year, month, day)
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(iso, "yyyy-M-d"))


def strip_controls(c: Column) -> Column:
    """Remove CR, LF and tab from both ends (spaces stay); empty becomes NULL."""
    return F.nullif(F.btrim(c, F.lit(_CONTROL_ENDS)), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for NULL or text of only whitespace."""
    return c.isNull() | (F.length(F.regexp_replace(c, r"\s", "")) == 0)


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(_EMAIL), F.lit(False))


def is_digits(c: Column) -> Column:
    """ASCII digits only; the empty string passes, NULL does not."""
    return F.coalesce(c.rlike(r"^[0-9]*\z"), F.lit(False))


def is_photo_name(filename: Column) -> Column:
    """The extension, from the first dot to the end, is one of the accepted ones."""
    dot = F.instr(filename, ".")
    extension = F.when(dot > 0, F.substr(filename, dot))
    return F.coalesce(extension.isin(*PHOTO_EXTENSIONS), F.lit(False))


def digits_id(c: Column) -> Column:
    """Text id trimmed of blanks, as a long when it is decimal digits, else NULL."""
    t = F.btrim(c, F.lit(" "))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def gender_label(sex: Column) -> Column:
    """``female`` to ``Girls`` and ``male`` to ``Boys``; anything else NULL."""
    return F.when(sex == "female", "Girls").when(sex == "male", "Boys")
