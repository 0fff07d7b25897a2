"""Order-free comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["boundary", "school", "address", "classroom", "student", "enrolment", "assessment",
          "question", "student_eval", "survey_question", "visit_submission", "geo_point",
          "elected_rep", "school_constituency"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, bytes):
        return v.hex()
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], list(df.columns)


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], cols


def assert_same(df, con, sql):
    got, gcols = spark_rows(df)
    want, wcols = duck_rows(con, sql)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
