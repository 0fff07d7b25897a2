"""Words, shingles and their hashes, shared by the text operators.

A word is a run of characters other than space and the controls tab to
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Texts are hashed together in pieces of about this many bytes, which fit a processor's cache.
_PIECE = 1 << 16
_POWERS = np.cumprod(np.full(_PIECE, _BASE))
_BACK = np.cumprod(np.full(_PIECE, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64))


class Memo(dict):
    """Remembers ``compute(key)``. Corpora repeat most words, so looking a word
    up is much cheaper than working on it again. Emptied at ``limit`` entries,
    so a worker's memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _hash_words(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some UTF-8 text begins, and its hash: a polynomial in its
    bytes, taken from running sums over a piece of the text."""
    inside = np.zeros(len(letters) + 2, dtype=bool)
    inside[1:-1] = (letters != 0x20) & (letters - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = starts[at]
        # A word longer than a piece is a piece of its own.
        until = max(int(np.searchsorted(ends, low + _PIECE, side="right")), at + 1)
        piece = letters[low:ends[until - 1]]
        powers = _POWERS[:len(piece)] if len(piece) <= _PIECE else np.cumprod(np.full(len(piece), _BASE))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece + np.uint64(1)) * powers, out=sums[1:])
        begins = starts[at:until] - low
        hashes[at:until] = (sums[ends[at:until] - low] - sums[begins]) * _BACK[begins]
        at = until
    return starts, scramble(hashes)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, one 64-bit hash per word, in order. Short texts are hashed together."""
    def hashed(waiting: list[bytes]) -> list[np.ndarray]:
        starts, hashes = _hash_words(np.frombuffer(b" ".join(waiting), dtype=np.uint8))
        ends = np.cumsum([len(data) + 1 for data in waiting])
        return np.split(hashes, np.searchsorted(starts, ends[:-1]))

    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "replace"))
        size += len(waiting[-1])
        if size >= _PIECE:
            yield from hashed(waiting)
            waiting, size = [], 0
    if waiting:
        yield from hashed(waiting)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, given their hashes; fewer words are one run,
    none give none."""
    if not len(words):
        return words
    count = max(len(words) - size + 1, 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(min(size, len(words))):
        out = out * _BASE + words[k:k + count]
    return scramble(out)


def shingle_hashes(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the hash of every run of ``size`` words; a shorter text is one
    shingle, a text without words has none."""
    return (run_hashes(words, size) for words in word_hashes(texts))
