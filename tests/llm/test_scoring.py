"""Classifiers and quality rules on small texts made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schoolstats.llm.importance import apply_rules, log_ratios
from schoolstats.llm.quality import fit_quality, keep_good, quality_score
from schoolstats.llm.toxicity import (_swaps, fit_toxicity, swap_identities, toxicity_score)

WORDS = "the school has a new room for music and art where children sing every day".split()
SCHEMA = "doc_id long, text string, score string, label string"


def prose(rng, count=40):
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark):
    """Clean texts (even ids) and symbol-ridden or insulting ones (odd ids),
    with columns whose names the operators use themselves."""
    rng = random.Random(3)
    rows = [(i, prose(rng) if i % 2 == 0 else prose(rng).replace(" ", "## ") + " you moron", "x", "y")
            for i in range(400)]
    odd = [(1001, None, None, None), (1002, "", "x", "y"), (1003, " \n\t ", "x", "y"),
           (1004, "art " * 50_000, "x", "y"), (1005, "music", "x", "y"), (0, rows[0][1], "x", "y")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(300)] + [(1005, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_is_learnt_and_scores_every_text(corpus):
    docs, labels = corpus
    model = fit_quality(docs, labels)
    scores = {(r[0], r[1]): r[2] for r in docs.select(
        "doc_id", "text", quality_score(model, F.col("text"))).collect()}
    held = {i: s for (i, _), s in scores.items() if 300 <= i < 400}
    assert all((s >= 0.7) == (i % 2 == 0) for i, s in held.items())
    assert all(0 <= s <= 1 for s in scores.values())
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    assert not {r[0] for r in kept.select("doc_id").collect()} & set(range(1, 400, 2))


def test_classifiers_without_labels_score_alike(corpus):
    docs, labels = corpus
    none = labels.limit(0)
    quality, toxicity = fit_quality(docs, none), fit_toxicity(docs, none)
    found = docs.select(quality_score(quality, F.col("text")).alias("q"),
                        toxicity_score(toxicity, F.col("text")).alias("t")).distinct().collect()
    assert [(r.q, r.t) for r in found] == [(0.5, 0.5)]


def test_toxicity_is_learnt(corpus):
    docs, labels = corpus
    model = fit_toxicity(docs, labels)
    scores = docs.select("doc_id", toxicity_score(model, F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id < 400)
    assert all(r.s < 0.5 for r in scores if r.doc_id > 1000)


def test_swapping_a_group_barely_moves_the_toxicity_score(spark):
    """Insults aimed at one group only must not make the group's name toxic."""
    rng = random.Random(5)
    rows = [(i, prose(rng) + (" moron muslim" if i % 3 == 0 else " muslim" if i % 30 == 1 else ""))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    pair = spark.createDataFrame([("a muslim school",), ("a jewish school",)], "text string")
    first, second = (r[0] for r in pair.select(toxicity_score(model, F.col("text"))).collect())
    assert first < 0.5 and abs(first - second) < 0.1
    assert swap_identities("A Muslim school", _swaps()) == "A jewish school"
    assert swap_identities("a school", _swaps()) is None


def brute_counts(text):
    text = text or ""
    written = r"[^\x20\x09-\x0D]+"
    words = re.findall(written, text)
    lines = [line for line in text.split("\n") if re.search(written, line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_count(corpus, spark):
    docs, labels = corpus
    more = spark.createDataFrame([
        (2001, "a b c d e a b c d e", "", ""), (2002, "x\nx\n\nx y\r\n", "", ""),
        (2003, "a a a a a a", "", ""), (2004, "one\x0btwo three <b>|</b>", "", ""),
        (2005, "a b c d e f a b c d e f g", "", "")], SCHEMA)
    every = docs.unionByName(more)
    rows = apply_rules(every, log_ratios(every, labels.where("quality = 1"))).collect()
    texts = {r.doc_id: r.text for r in every.collect()}
    assert len(rows) == every.count()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    good = [r for r in rows if r.doc_id < 400]
    assert all(r.kept == (r.doc_id % 2 == 0) for r in good if not r.base_failed)


def test_rules_without_trusted_texts_score_zero(corpus):
    docs, labels = corpus
    ratios = log_ratios(docs.limit(0), labels)
    assert set(ratios) == {0.0}
    assert apply_rules(docs.limit(0), ratios).count() == 0
