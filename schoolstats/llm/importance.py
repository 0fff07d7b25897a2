"""Quality rules: keep documents that read more like trusted text than like the
corpus.

Each document gets a hashed n-gram log-likelihood ratio between two
multinomials, one of trusted texts and one of all texts, divided by its number
of n-grams. A fixed threshold decides on every document. Simple counts of words,
symbols and repeats reject the plainest junk first.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
LEAST_SCORE = -0.06
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
_BLANK = r"[\x20\x09-\x0D]+"
_WRITTEN = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_RUN = 5


def _from(items: Column, start: int) -> Column:
    """The items from the ``start``-th on, counted from 1."""
    return F.slice(items, start, F.greatest(F.size(items), F.lit(1)))


def _hashed_words(docs: DataFrame) -> DataFrame:
    """Add to ``text``: its words, their hashes (singles) and the hashes of
    neighbouring words (pairs, one fewer)."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("words", F.filter(F.split(text, _BLANK), lambda w: w != ""))
            .withColumn("singles", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("pairs", F.zip_with(
                F.slice("singles", 1, F.greatest(F.size("singles") - 1, F.lit(0))),
                _from(F.col("singles"), 2), lambda a, b: F.xxhash64(a, b))))


def _buckets(hashes: str) -> Column:
    return F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)))


def _repeated_runs(hashed: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside runs of five that occur twice or more.

    Sorted by hash, equal runs are neighbours. Each repeated run then counts
    the words up to the next one, five at most.
    """
    complete = F.greatest(F.size("singles") - _RUN + 1, F.lit(0))
    four = F.zip_with(F.col("pairs"), _from(F.col("pairs"), 3), lambda a, b: F.xxhash64(a, b))
    five = F.zip_with(F.col("four"), _from(F.col("singles"), 5), lambda a, b: F.xxhash64(a, b))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    twice = F.zip_with(F.col("placed"), _from(F.col("placed"), 2),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                       .otherwise(F.array().cast("array<int>")))
    steps = F.zip_with(F.col("starts"), _from(F.col("starts"), 2),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(_RUN)), F.lit(_RUN)))
    return (hashed.withColumn("four", four)
            .withColumn("runs", F.slice(five, 1, complete))
            .withColumn("placed", F.when(repeats, F.sort_array(placed)))
            .withColumn("starts", F.when(F.col("placed").isNotNull(),
                                         F.sort_array(F.array_distinct(F.flatten(twice)))))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0))
                .cast("long"))
            .drop("four", "runs", "placed", "starts"))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Per bucket, the log of its smoothed share in trusted texts over that in
    all texts. Every document is counted; one number per bucket comes back.
    Without trusted texts every ratio is 0."""
    trusted = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    hashed = _hashed_words(docs.select("doc_id", "text")
                           .join(trusted.hint("shuffle_hash"), "doc_id", "left"))
    # The outer form counts a text without words as one null gram, left out below.
    counts = (hashed.select("trusted", F.explode_outer(F.concat(
                  _buckets("singles"), _buckets("pairs"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("every"), F.count("trusted").alias("good"))
              .where(F.col("bucket").isNotNull()))
    rows = counts.collect()
    every, good = sum(r["every"] for r in rows), sum(r["good"] for r in rows)
    table = [0.0] * BUCKETS
    if good:
        table = [log(every + BUCKETS) - log(good + BUCKETS)] * BUCKETS
        for r in rows:
            table[r["bucket"]] += log(r["good"] + 1) - log(r["every"] + 1)
    return table


def apply_rules(docs: DataFrame, ratios: list[float], least_score: float = LEAST_SCORE) -> DataFrame:
    """Decide on every document. Rows: doc_id, counts of the text, base_failed,
    kept and score. The counts are n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in runs of five that the text has twice or more, the
    first time included).

    Texts without words (null and empty ones too) score 0 and fail the base
    rules. Every input row gives one row; other columns are left out.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda done, h: done + F.get(
            table, F.pmod(h, F.lit(BUCKETS)).cast("int")))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WRITTEN))
    grams = F.size("singles") + F.size("pairs")
    scored = (_repeated_runs(_hashed_words(docs.select("doc_id", "text")))
              .withColumn("lines", lines)
              .withColumns({
                  "n_words": F.size("words").cast("long"),
                  "word_chars": F.length(F.array_join("words", "")).cast("long"),
                  "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
                  "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                  "score": F.when(grams > 0, (total("singles") + total("pairs")) / grams)
                  .otherwise(0.0)}))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("score") >= least_score)).alias("kept"), "score")
