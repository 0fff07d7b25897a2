"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints within four bits differ by at most two bits in one of their
32-bit halves. Per half, the anchors are the words of a perfect Hamming code of 31
bits (covering radius one), once for either value of the last bit. A half
replicated to every anchor within the covering radius plus half the distance left
meets any such partner at the anchor of a point between them, so comparing the
fingerprints of each anchor finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.operators.graph import connected_components
from schoolstats.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_CODE_BITS = 31
_UPPER, _LOWER = (bytes(range(65, 91)), bytes(range(97, 123)))
_FOLD = bytes.maketrans(_UPPER, _LOWER)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 (seed 42). A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(len(words) - shingle_words + 1, 1)
    starts = np.concatenate([[0], ends[:count - 1] + 1]).tolist()
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > count).tobytes(), "big")


def _syndrome(halves: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 31) of the set code bits: 0 for a code word,
    else the bit whose flip gives the nearest code word."""
    out = np.zeros(len(halves), dtype=np.uint32)
    for position in range(1, _CODE_BITS + 1):
        out ^= ((halves >> np.uint32(position - 1)) & np.uint32(1)) * np.uint32(position)
    return out


def _flip(position: np.ndarray) -> np.ndarray:
    """Mask of the code bit at a position; nothing for position 0."""
    return np.where(position > 0, np.uint32(1) << (np.maximum(position, 1) - 1).astype(np.uint32),
                    np.uint32(0)).astype(np.uint32)


def anchors(halves: np.ndarray) -> np.ndarray:
    """Anchors of all points within one bit of each 32-bit half: one row per
    half, repeats possible.

    Moving one code bit changes the syndrome by its position, and the nearest
    code word then differs in the bit the new syndrome names.
    """
    syndrome = _syndrome(halves)
    home = halves ^ _flip(syndrome)
    found = [home, home ^ np.uint32(1 << _CODE_BITS)]
    for position in range(1, _CODE_BITS + 1):
        moved = halves ^ np.uint32(1 << (position - 1))
        found.append(moved ^ _flip(syndrome ^ np.uint32(position)))
    return np.stack(found, axis=1)


def _replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for side in range(2):
            halves = ((prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            found = np.sort(anchors(halves), axis=1)
            fresh = np.ones(found.shape, dtype=bool)
            fresh[:, 1:] = found[:, 1:] != found[:, :-1]
            owner = np.repeat(prints.view(np.int64), fresh.sum(axis=1))
            yield pd.DataFrame({"anchor": found[fresh].astype(np.int64) * 2 + side, "print": owner})


def _grow(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join an anchor's fingerprints into the same groups as all
    their close pairs would. Each fingerprint is compared only with those no
    group has reached yet, so a dense group costs one pass."""
    waiting = prints
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            centre = frontier.pop()
            near = np.bitwise_count(waiting ^ centre) <= distance
            if near.any():
                reached = waiting[near]
                yield np.full(len(reached), centre), reached
                frontier.extend(reached)
                waiting = waiting[~near]


def _compare(distance: int, small: int = 32):
    """Compares the fingerprints of each anchor in partitions sorted by anchor."""

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
            yield from _grow(prints[start:start + size], distance)
        keep = np.repeat((sizes > 1) & (sizes <= small), sizes)
        keys, prints = keys[keep], prints[keep]
        for gap in range(1, min(small, len(keys))):
            same = keys[gap:] == keys[:-gap]
            if not same.any():
                break
            near = same & (np.bitwise_count(prints[gap:] ^ prints[:-gap]) <= distance)
            yield prints[:-gap][near], prints[gap:][near]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.array([], dtype=np.int64), np.array([], dtype=np.uint64)

        def found(keys, prints):
            pairs = list(links(keys, prints))
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs, strict=True))
                yield pd.DataFrame({"src": a, "dst": b}).drop_duplicates()

        for batch in batches:
            keys = np.concatenate([keys, batch["anchor"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            # The last anchor may go on in the next batch.
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield from found(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield from found(keys, prints)

    return compare


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints (column ``print``, long) within
    ``distance`` bits, at most four. They connect exactly the groups that all
    close pairs connect, without listing every pair of a dense group. Rows: (src, dst).
    """
    if not 0 <= distance <= 4:
        raise ValueError("the anchors cover distances up to 4 bits")
    return (prints.mapInPandas(_replicate, "anchor long, print long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(_compare(distance), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Rows: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id
    of the group), one per input row. Null and empty texts share fingerprint 0
    and are linked like any other. Other columns are left out.
    """
    checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    marked = docs.select("doc_id", prints("text").alias("print")).checkpoint()
    # Copies are folded into one fingerprint before anything is compared.
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(nodes.select("print"), distance).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links).select(F.col("node").alias("print"), "label")
    labelled = nodes.join(groups, "print", "left").withColumn("label", F.coalesce("label", "print"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(smallest, "label").select("print", "component_id")
    return marked.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without those that have a near duplicate of smaller
    doc_id. Documents without an id are kept."""
    groups = near_duplicates(docs, shingle_words, distance)
    spare = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
