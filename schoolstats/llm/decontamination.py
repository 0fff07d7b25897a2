"""Find benchmark items inside documents: size-partitioned MinHash containment.

Items are partitioned by size. For each size class, documents are read through
overlapping windows little longer than the class's items, so that an item inside a
window makes up a known share of it and shares MinHash values with it. Windows that
share a value with an item are checked by exact containment of its shingles. Items of a
few words make up too little of any window and are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.llm.sketch import maybe_held, sketch_of
from schoolstats.llm.words import SHINGLE_WORDS, distinct, run_hashes, scramble, word_hashes
from schoolstats.session import checkpoint_dir

# A window holds an item of its class with a Jaccard similarity of at least
# 0.25; of 48 hashes fewer than two then agree about once in 60,000.
HASHES = 48
ENOUGH_HASHES = 2
LEAST_CONTAINMENT = 0.8
# Items of up to this many words are looked up as they stand.
_FEW_WORDS = 8
# Shingle hashes are well mixed, so an odd factor gives one more order of them.
_FACTORS = scramble(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK = 1 << 15


def _size_class(count: int) -> int:
    """Class c holds items of more than 2**(c-1) and at most 2**c shingles."""
    return max(int(count - 1).bit_length(), 3)


def _of_class(lows: np.ndarray, size_class: int) -> np.ndarray:
    """Smallest hashes, made different for every size class."""
    return lows + np.uint64(size_class) * _FACTORS[:1]


def _of_length(runs: np.ndarray, words: int) -> np.ndarray:
    """Hashes of whole runs, made different for every length and from other values."""
    return scramble(runs + np.uint64(words))


def _items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item_id, words in zip(batch["item_id"], word_hashes(batch["text"]), strict=True):
            if 0 < len(words) <= _FEW_WORDS:
                whole = _of_length(run_hashes(words, len(words)), len(words)).view(np.int64)
                rows.append((item_id, -len(words), whole, whole))
            shingles = distinct(run_hashes(words, SHINGLE_WORDS))
            if len(words) > SHINGLE_WORDS:
                c = _size_class(len(shingles))
                lows = np.array([(shingles * factor).min() for factor in _FACTORS])
                rows.append((item_id, c, shingles.view(np.int64), _of_class(lows, c).view(np.int64)))
        yield pd.DataFrame(rows, columns=["item_id", "size_class", "shingles", "lows"])


def _windows(classes: list[int], lengths: list[int], sketch: np.ndarray):
    """Windows that share values with the sketch of all items' values, and runs of the
    given lengths that it may hold."""

    def short_runs(doc_id: int, words: np.ndarray) -> Iterator[tuple]:
        for length in lengths:
            if length <= len(words):
                runs = _of_length(run_hashes(words, length), length)
                places = maybe_held(runs, sketch)
                found, first = np.unique(runs[places], return_index=True)
                for value, at in zip(found.view(np.int64), places[first].tolist(), strict=True):
                    yield doc_id, at, [value], [value]

    def search(texts: list[tuple[int, np.ndarray]], c: int) -> Iterator[tuple]:
        """Windows of several texts at once, three blocks of half the class's
        size each; the last ones of a text end with it."""
        step = 1 << (c - 1)
        everything = np.concatenate([shingles for _, shingles in texts])
        begins = np.cumsum([0, *(len(shingles) for _, shingles in texts)])
        starts = np.concatenate([np.arange(a, b, step) for a, b in zip(begins, begins[1:], strict=False)])
        owner = np.searchsorted(begins, starts, side="right") - 1
        hits: dict[int, list[int]] = {}
        for factor in _FACTORS:
            block = np.minimum.reduceat(everything * factor, starts)
            low = block.copy()
            for ahead in (1, 2):
                same = owner[ahead:] == owner[:-ahead]
                low[:-ahead][same] = np.minimum(low[:-ahead], block[ahead:])[same]
            low = _of_class(low, c)
            for w in maybe_held(low, sketch).tolist():
                hits.setdefault(w, []).append(low[w])
        for w, values in hits.items():
            if len(values) < ENOUGH_HASHES:
                continue
            doc_id, shingles = texts[owner[w]]
            at = int(starts[w] - begins[owner[w]])
            yield (doc_id, at, distinct(shingles[at:at + 3 * step]).view(np.int64),
                   np.array(values).view(np.int64))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for doc_id, words in zip(batch["doc_id"], word_hashes(batch["text"]), strict=True):
                shingles = run_hashes(words, SHINGLE_WORDS)
                if lengths:
                    rows += short_runs(doc_id, words)
                if len(shingles):
                    waiting.append((doc_id, shingles))
                    size += len(shingles)
                if size >= _CHUNK:
                    rows += [row for c in classes for row in search(waiting, c)]
                    waiting, size = [], 0
            if waiting:
                rows += [row for c in classes for row in search(waiting, c)]
            yield pd.DataFrame(rows, columns=["doc_id", "start_word", "passage", "values"])

    return find


def find_items(docs: DataFrame, items: DataFrame,
               least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Items (item_id, text) of which a document (doc_id, text) holds at least
    the share ``least`` of five-word shingles in one passage.

    Rows: doc_id, item_id, containment, start_word (where the passage's window
    begins), one per document and item. An item of up to eight words is also found
    wherever its words stand together; empty and null texts match nothing.
    """
    checkpoint_dir(docs.sparkSession)
    key = items.schema["item_id"].dataType.simpleString()
    signed = items.select("item_id", "text").mapInPandas(
        _items, f"item_id {key}, size_class int, shingles array<long>, lows array<long>").checkpoint()
    kinds = sorted(r[0] for r in signed.select("size_class").distinct().collect())
    sketch = sketch_of(signed.select(F.explode("lows").alias("low")))
    key = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.select("doc_id", "text").mapInPandas(
        _windows([c for c in kinds if c > 0], [-c for c in kinds if c < 0], sketch),
        f"doc_id {key}, start_word long, passage array<long>, values array<long>")
    shared = (windows.withColumn("low", F.explode("values")).drop("values")
              .join(signed.select("item_id", "shingles", F.explode("lows").alias("low")), "low"))
    held = F.size(F.array_intersect("shingles", "passage")) / F.size("shingles")
    best = F.struct(held.alias("containment"), (-F.col("start_word")).alias("start"))
    return (shared.groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
            .where(F.col("best.containment") >= least)
            .select("doc_id", "item_id", "best.containment", (-F.col("best.start")).alias("start_word")))


def drop_contaminated(docs: DataFrame, items: DataFrame,
                      least: float = LEAST_CONTAINMENT) -> DataFrame:
    """The documents that hold no item, unchanged."""
    found = find_items(docs, items, least).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
