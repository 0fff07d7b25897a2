"""Published report files: national and state reports per language, and the
best file for each constituency by fuzzy name match."""

from __future__ import annotations

import difflib
import string
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's functions to the Python workers by value, so executors
# run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Report languages, each a folder holding the same file names.
LANGUAGES = ("English", "Kannada")

# Letters counted one by one when names are compared; all others count together.
_LETTERS = string.ascii_letters + string.digits + "_ .-"


def published_files(uploads: DataFrame) -> DataFrame:
    """Files as they stand published: (folder, name, path, size). Of uploads (id, path,
    size) to one path the last counts."""
    last = uploads.groupBy("path").agg(F.max_by("size", "id").alias("size"))
    return last.select(F.regexp_extract("path", r"^(.*)/[^/]*\z", 1).alias("folder"),
                       F.regexp_extract("path", r"([^/]*)\z", 1).alias("name"), "path", "size")


def classify_reports(files: DataFrame, root: str = "/reports",
                     languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Report files in the language folders, archives left out, as ``national`` (the name
    starts with MP) or ``state`` reports: one row per name, with its path in each
    language or null."""
    folders = {language: f"{root.rstrip('/')}/{language}" for language in languages}
    reports = files.where(F.col("folder").isin(*folders.values()) & ~F.lower("name").endswith(".zip"))
    kind = F.when(F.col("name").rlike("(?i)^mp[_ ]"), "national").otherwise("state")
    return reports.groupBy("name", kind.alias("kind")).agg(*[
        F.max(F.when(F.col("folder") == folder, F.col("path"))).alias(f"{language.lower()}_path")
        for language, folder in folders.items()])


@pandas_udf(DoubleType())
def similarity(candidate: pd.Series, query: pd.Series) -> pd.Series:
    """``difflib`` ratio with the candidate as the first sequence."""
    return pd.Series([difflib.SequenceMatcher(None, c, q).ratio()
                      for c, q in zip(candidate, query)], dtype="float64")


def letter_counts(name: Column) -> Column:
    """How often each letter of the alphabet stands in a name, then all others together."""
    counts = F.transform(F.array(*map(F.lit, _LETTERS)),
                         lambda letter: F.char_length(name) - F.char_length(F.replace(name, letter, F.lit(""))))
    rest = F.char_length(name) - F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    return F.concat(counts, F.array(rest))


def similarity_bound(ours: Column, theirs: Column) -> Column:
    """The most that ``similarity`` of two names can be, from their ``letter_counts``:
    matching stretches can't hold more of a letter than either name does."""
    common = F.aggregate(F.zip_with(ours, theirs, lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    letters = F.aggregate(F.concat(ours, theirs), F.lit(0), lambda total, n: total + n)
    return F.lit(2.0) * common / letters


def report_query(name: Column, kind: Column) -> Column:
    """The text looked for: ``mp_`` or ``mla_``, then the lower-cased name with
    spaces as underscores."""
    return F.concat(kind, F.lit("_"), F.lower(F.replace(name, F.lit(" "), F.lit("_"))))


def possible_matches(names: DataFrame, files: DataFrame, cutoff: float) -> DataFrame:
    """Pairs of a constituency's query and a file name that can reach ``cutoff``.

    The ratio 2M / (a + b) can do so only when the shorter name is at least
    cutoff / (2 - cutoff) of the longer one, so each query meets the files of such
    lengths, and when the names have enough letters in common.
    """
    queries = names.select("constituency", "kind", report_query(F.col("constituency"), F.col("kind"))
                           .alias("query")).distinct().withColumn("asked", letter_counts(F.col("query")))
    length = F.char_length("query")
    low = F.ceil(length * F.lit(cutoff / (2 - cutoff)))
    high = F.floor(length * F.lit((2 - cutoff) / cutoff))
    probes = queries.withColumn("_len", F.explode(F.sequence(F.greatest(low, F.lit(1)).cast("int"),
                                                             high.cast("int"))))
    candidates = files.select(F.col("name").alias("file")).distinct().select(
        "file", F.char_length("file").alias("_len"), letter_counts(F.col("file")).alias("held"))
    return (probes.join(candidates, "_len").where(similarity_bound(F.col("asked"), F.col("held")) >= cutoff)
            .drop("_len", "asked", "held"))


def match_reports(names: DataFrame, files: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Best file for each (constituency, kind): the highest similarity of at
    least ``cutoff``, ties to the greater file name; NULL when none qualifies.
    Only pairs that ``possible_matches`` leaves are compared in Python."""
    scored = (possible_matches(names, files, cutoff)
              .withColumn("score", similarity(F.col("file"), F.col("query")))
              .where(F.col("score") >= cutoff))
    best = scored.groupBy("constituency", "kind").agg(F.max(F.struct("score", "file")).alias("_b"))
    return (names.select("constituency", "kind", report_query(F.col("constituency"), F.col("kind")).alias("query"))
            .distinct().join(best, ["constituency", "kind"], "left")
            .select("constituency", "kind", "query", F.col("_b.file").alias("best_file"),
                    F.col("_b.score").alias("score")))
