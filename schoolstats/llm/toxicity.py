"""Toxicity: a counterfactual-regularised classifier.

A logistic model over words and word beginnings. Where a labelled text names a
group of people, a copy with another group in its place is made, and the fit
penalises any change of score between the two, so that neutral mentions of a
group do not raise the score.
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
from schoolstats.llm.words import Memo, distinct

FEATURE_BITS = 22
TOXIC_FROM = 0.5
# Terms that can stand for each other without changing whether a text is toxic.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "refugee", "native"), ("immigrants", "refugees", "natives"),
    ("femme", "homme"), ("femmes", "hommes"), ("mujer", "hombre"), ("mujeres", "hombres"),
    ("frau", "mann"), ("frauen", "männer"), ("juif", "musulman", "chrétien"),
    ("judío", "musulmán", "cristiano"), ("jude", "muslim", "christ"),
)
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (3, 4, 5, 6)


def _word_features(word: bytes) -> bytes:
    """Each letter run of a written word, whole and by its beginnings."""
    parts = []
    for run in _WORD.findall(word.decode("utf-8", "replace").lower()):
        parts.append("=" + run)
        parts += [run[:k] for k in _PREFIXES if len(run) >= k]
    return b"".join(xxhash.xxh64_digest(p)[::-1] for p in parts)


def text_features(text: str | None, memo: Memo) -> np.ndarray:
    words = set((text or "").encode("utf-8", "replace").split())
    hashes = np.frombuffer(b"".join(map(memo.__getitem__, words)), dtype=np.uint64)
    return distinct((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def _swaps(groups=IDENTITY_TERMS) -> dict[str, str]:
    """Each term's stand-in: the next of its group."""
    return {term: group[(k + 1) % len(group)] for group in reversed(groups)
            for k, term in enumerate(group)}


def swap_identities(text: str | None, swaps: dict[str, str]) -> str | None:
    """The text with every identity term replaced, or None if it has none."""
    changed = _WORD.sub(lambda m: swaps.get(m[0].lower(), m[0]), text or "")
    return changed if changed != (text or "") else None


@dataclass
class ToxicityModel:
    """``features`` (sorted) and ``weights`` of the words that tell the labels apart."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, row: np.ndarray) -> float:
        at = np.searchsorted(self.features, row)
        at = np.minimum(at, len(self.features) - 1)
        known = self.features[at] == row
        logit = self.bias + float(self.weights[at[known]].sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _telling(rows: list[np.ndarray], labels: np.ndarray, least_z: float = 4.0) -> np.ndarray:
    """Features whose document frequency differs between the labels by more
    than chance: a difference of smoothed log odds above ``least_z`` errors."""
    size = 1 << FEATURE_BITS
    counts = [np.zeros(size, dtype=np.float32) for _ in range(2)]
    for row, label in zip(rows, labels, strict=True):
        counts[label][row] += 1
    totals = [max((labels == k).sum(), 1) for k in range(2)]
    odds = [np.log((c + 0.5) / (n - c + 0.5)) for c, n in zip(counts, totals, strict=True)]
    error = np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
    return np.flatnonzero(np.abs(odds[1] - odds[0]) > least_z * error)


def train(rows: list[np.ndarray], swapped: list[np.ndarray | None], labels: np.ndarray,
          pull: float = 5.0, ridge: float = 1e-4, steps: int = 200) -> ToxicityModel:
    """Minimise the mean log loss, a ridge penalty, and ``pull`` times the mean
    squared change of score between each text and its swapped copy."""
    share = float((labels.sum() + 1) / (len(labels) + 2)) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    chosen = _telling(rows, labels) if len(set(labels.tolist())) == 2 else np.array([], dtype=int)
    if not len(chosen):
        return ToxicityModel(np.array([-1]), np.zeros(1), bias)

    place = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))

    def flat(some):
        picked = [(at := place[r])[at >= 0] for r in some]
        return (np.repeat(np.arange(len(some)), [len(p) for p in picked]),
                np.concatenate([*picked, np.array([], dtype=int)]).astype(int))

    owner, column = flat(rows)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    own_a, col_a = flat([rows[i] for i in pairs])
    own_b, col_b = flat([swapped[i] for i in pairs])
    n, m, width = len(rows), max(len(pairs), 1), len(chosen)
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = bias
    for t in range(1, steps + 1):
        logit = np.bincount(owner, weights[column], n) + weights[-1]
        wrong = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        gap = np.bincount(own_a, weights[col_a], m) - np.bincount(own_b, weights[col_b], m)
        grad = np.append(np.bincount(column, wrong[owner], width) / n + ridge * weights[:-1],
                         wrong.mean())
        grad[:-1] += 2 * pull / m * (np.bincount(col_a, gap[own_a], width)
                                     - np.bincount(col_b, gap[own_b], width))
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        weights -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) over ``docs`` (doc_id, text);
    at most ``max_rows`` labelled texts are used."""

    def features(batches):
        memo, swaps = Memo(_word_features), _swaps()
        for batch in batches:
            other = [swap_identities(t, swaps) for t in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"],
                "row": [text_features(t, memo) for t in batch["text"]],
                "swapped": [None if t is None else text_features(t, memo) for t in other]})

    sample = (labelled_sample(docs, labels, "toxic", max_rows)
              .mapInPandas(features, "label int, row array<int>, swapped array<int>").toArrow())
    found = [np.asarray(r.values, dtype=np.int32) for r in sample["row"]]
    other = [None if r.values is None else np.asarray(r.values, dtype=np.int32)
             for r in sample["swapped"]]
    return train(found, other, np.array(sample["label"].to_pylist(), dtype=np.int64))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from its whole text. Null and empty
    texts score by the model's bias alone."""
    shared = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not shared:
            shared.append(Memo(_word_features))
        return pd.Series([model.probability(text_features(t, shared[0])) for t in texts],
                         dtype="float64")

    return score(text)
