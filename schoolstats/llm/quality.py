"""Text quality: Naive Bayes support vectors.

Word and word-pair indicators are scaled by the log ratio of their frequency in
good and in bad texts; a linear hinge-loss model is then fitted on the scaled
indicators by dual coordinate descent, and its margin turned into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstats.llm.labelled import MAX_TRAINING_ROWS, labelled_sample
from schoolstats.llm.words import Memo, distinct, scramble

FEATURE_BITS = 18
KEEP_FROM = 0.7
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_STUTTER = np.uint64(0xC2B2AE3D27D4EB4F)


def _token_memo() -> Memo:
    """Hashes of the letter runs and of the symbol runs of one written word."""
    return Memo(lambda word: b"".join(
        xxhash.xxh64_digest(token.lower())[::-1]
        for token in _TOKEN.findall(word.decode("utf-8", "replace"))))


def ngram_features(text: str | None, memo: Memo) -> np.ndarray:
    """Distinct feature numbers of the text's tokens and neighbouring pairs.

    All pairs of a token with itself are one feature: stuttering."""
    words = (text or "").encode("utf-8", "replace").split()
    tokens = np.frombuffer(b"".join(map(memo.__getitem__, words)), dtype=np.uint64)
    pairs = scramble(tokens[:-1] * _PAIR + tokens[1:])
    pairs[tokens[:-1] == tokens[1:]] = _STUTTER
    hashes = np.concatenate([tokens, pairs])
    return distinct((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per feature: log of its smoothed share in label 1 over that in label 0."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for row, label in zip(rows, labels, strict=True):
        counts[label, row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray,
              cost: float = 1.0, passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Minimise |w|^2/2 + cost * sum of hinge losses by dual coordinate descent.

    Each step solves the dual of one row exactly and folds the change into w.
    """
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    signs = np.where(labels == 1, 1.0, -1.0)
    dual = np.zeros(len(rows))
    norms = np.array([v @ v + 1.0 for v in values])
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(dual[i] - (margin - 1.0) / norms[i], 0.0), cost)
            step = (new - dual[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method
    with softened targets, so separable rows keep finite slopes)."""
    positive = max(int(labels.sum()), 0)
    negative = len(labels) - positive
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    slope, offset = 1.0, np.log((positive + 1) / (negative + 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        w = np.maximum(p * (1 - p), 1e-9)
        g = np.array([((p - target) * margins).sum() + 1e-3 * (slope - 1), (p - target).sum()])
        h = np.array([[(w * margins * margins).sum() + 1e-3, (w * margins).sum()],
                      [(w * margins).sum(), w.sum() + 1e-6]])
        move = np.linalg.solve(h, g)
        move *= min(1.0, 5.0 / max(np.abs(move).max(), 1e-9))
        slope, offset = slope - move[0], offset - move[1]
        if np.abs(move).max() < 1e-6:
            break
    return float(slope), float(offset)


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios. ``damping`` is added to a
    text's length, so that a few words of weak evidence stay weak. ``empty`` is
    the score of a text without words: the share of good texts."""

    weights: np.ndarray
    ratios: np.ndarray
    damping: float
    bias: float
    slope: float
    offset: float
    empty: float

    def margin(self, row: np.ndarray) -> float:
        norm = float(np.sqrt((self.ratios[row] ** 2).sum() + self.damping))
        return float(self.weights[row].sum()) / norm + self.bias if norm else self.bias

    def probability(self, row: np.ndarray) -> float:
        if not len(row):
            return self.empty
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -30, 30))))


def _unit(row: np.ndarray, ratios: np.ndarray, damping: float) -> np.ndarray:
    values = ratios[row]
    norm = np.sqrt(values @ values + damping)
    return values / norm if norm else values


def train(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the last fifth. With one
    label only, or no rows, every text scores that label's share."""
    share = float((labels.sum() + 1) / (len(labels) + 2)) if len(labels) else 0.5
    zeros = np.zeros(1 << FEATURE_BITS)
    if len(set(labels.tolist())) < 2:
        return QualityModel(zeros, zeros, 0.0, 0.0, 0.0, float(np.log(share / (1 - share))), share)
    fitted = np.arange(len(rows)) % 5 != 4
    if len(set(labels[fitted].tolist())) < 2 or not (~fitted).any():
        fitted[:] = True
    ratios = log_count_ratios([r for r, f in zip(rows, fitted, strict=True) if f], labels[fitted])
    train_rows = [r for r, f in zip(rows, fitted, strict=True) if f]
    damping = float(np.median([(ratios[r] ** 2).sum() for r in train_rows])) / 4
    weights, bias = fit_hinge(train_rows, [_unit(r, ratios, damping) for r in train_rows],
                              labels[fitted])
    model = QualityModel(weights * ratios, ratios, damping, bias, 1.0, 0.0, share)
    held = ~fitted if (~fitted).any() else fitted
    margins = np.array([model.margin(r) for r, h in zip(rows, held, strict=True) if h])
    model.slope, model.offset = fit_sigmoid(margins, labels[held])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame,
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0/1) over ``docs`` (doc_id, text).

    At most ``max_rows`` labelled texts are used; tasks turn them into feature
    numbers, and only those reach the fit.
    """

    def features(batches):
        memo = _token_memo()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "row": [ngram_features(t, memo) for t in batch["text"]]})

    sample = (labelled_sample(docs, labels, "quality", max_rows)
              .mapInPandas(features, "label int, row array<int>").toArrow())
    found = [np.asarray(r.values, dtype=np.int32) for r in sample["row"]]
    # A fixed order makes the fit repeatable whatever order the tasks end in.
    order = sorted(range(len(found)), key=lambda i: xxhash.xxh64_intdigest(found[i].tobytes()))
    y = np.array(sample["label"].to_pylist(), dtype=np.int64)
    return train([found[i] for i in order], y[order] if len(y) else y)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is good, from its whole text. Null and empty
    texts score the share of good texts in training."""
    shared = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not shared:
            shared.append(_token_memo())
        return pd.Series([model.probability(ngram_features(t, shared[0])) for t in texts],
                         dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose quality score is at least ``keep_from``, unchanged."""
    return docs.where(quality_score(model, F.col("text")) >= keep_from)
