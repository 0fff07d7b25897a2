"""Read SQL dumps written as one ``INSERT INTO t (cols) VALUES (...);`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One INSERT statement: its column list and its value list.
_INSERT = r"(?is)^\s*INSERT\s+INTO\s+[^\s(]+\s*\(([^)]*)\)\s*VALUES\s*\((.*)\)\s*;?\s*$"

# A value: a geometry call around a quoted WKT string (with an optional SRID),
# a quoted string with '' standing for one quote, or a bare word.
_GEOMETRY = r"\w+\(\s*'[^']*+(?:''[^']*+)*+'\s*(?:,\s*-?\d+\s*)?\)"
_VALUE = rf"(?s){_GEOMETRY}|'[^']*+(?:''[^']*+)*+'|[^,\s]+"
_GEOMETRY_PARTS = r"(?s)^\w+\(\s*'([^']*+(?:''[^']*+)*+)'\s*(?:,\s*(-?\d+)\s*)?\)$"


def _literal(token):
    quoted = F.startswith(token, F.lit("'"))
    inner = F.regexp_replace(F.substr(token, F.lit(2), F.length(token) - 2), "''", "'")
    wkt = F.regexp_replace(F.regexp_extract(token, _GEOMETRY_PARTS, 1), "''", "'")
    srid = F.regexp_extract(token, _GEOMETRY_PARTS, 2)
    geometry = F.when(srid != "", F.concat(F.lit("SRID="), srid, F.lit(";"), wkt)).otherwise(wkt)
    return (F.when(token.rlike(_GEOMETRY_PARTS), geometry).when(quoted, inner)
            .when(F.upper(token) == "NULL", F.lit(None)).otherwise(token))


def parse_insert_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Rows of ``schema`` from INSERT statements in ``column``, matching values to
    columns by the names each line lists, in any order. Blank lines and lines
    starting with ``--`` are skipped; a line whose value count differs from its
    column count gives a row of NULLs rather than a guess. A geometry call such
    as ``ST_GeomFromText('POINT(76 12)', 4326)`` becomes its WKT text, prefixed
    with ``SRID=4326;`` when the call names one."""
    text = F.col(column)
    statements = lines.where(~F.btrim(text).startswith("--") & (F.btrim(text) != "")
                             & text.rlike(_INSERT))
    names = F.transform(F.split(F.regexp_extract(text, _INSERT, 1), ","),
                        lambda n: F.lower(F.btrim(n)))
    values = F.transform(F.regexp_extract_all(F.regexp_extract(text, _INSERT, 2), F.lit(_VALUE), 0),
                         _literal)
    by_name = F.when(F.size(names) == F.size(values), F.map_from_arrays(names, values))
    parsed = statements.select(by_name.alias("_row"))
    return parsed.select(*[F.col("_row")[f.name.lower()].cast(f.dataType).alias(f.name)
                           for f in schema.fields])


def read_insert_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row of ``schema`` per INSERT line of the text files at ``path``."""
    return parse_insert_lines(spark.read.text(path), schema)
