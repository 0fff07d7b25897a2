"""Token counts without tokens: a linear longest-match automaton.

Greedy longest-match word pieces are counted in one pass over each word. The
vocabulary is a trie whose nodes carry a failure link: where to go on when the
next character does not fit, and how many pieces are finished by then.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame

from schoolstats.llm.words import Memo

# Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"


class PieceCounter:
    """Counts the greedy pieces of words over ``pieces``.

    Pieces that start a word begin with ``WORD_START``. A word that greedy
    matching cannot split counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.fail: list[int] = [-1]
        self.popped: list[int] = [0]
        ends = set()
        for piece in pieces:
            node = 0
            for char in piece:
                child = self.next[node].get(char)
                if child is None:
                    child = self.next[node][char] = len(self.next)
                    self.next.append({})
                    self.fail.append(-1)
                    self.popped.append(0)
                node = child
            if node:
                ends.add(node)
        self._link(ends)

    def _link(self, ends: set[int]) -> None:
        """Breadth first, so that a node's link is known before its children's.

        A node that is a piece pops that piece and goes on at the root. Any
        other node first pops what its parent pops, then follows links until the
        node's last character fits.
        """
        queue = deque((0, char, child) for char, child in self.next[0].items())
        while queue:
            parent, char, node = queue.popleft()
            if node in ends:
                self.fail[node], self.popped[node] = 0, 1
            else:
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and char not in self.next[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][char], count
            queue.extend((node, c, child) for c, child in self.next[node].items())

    def count(self, word: str) -> int:
        """Pieces of the word, or -1 if it has none."""
        node, total = 0, 0
        for char in WORD_START + word:
            while char not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return -1
            node = self.next[node][char]
        while node:
            total += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return -1
        return total


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Rows: doc_id, n_words, n_tokens and n_unknown (words counted as one
    unknown token) of each whole text; zeros for null and empty texts. The
    vocabulary, a fixed list, is sent to every task."""
    shared = docs.sparkSession.sparkContext.broadcast(sorted(pieces))

    def count(batches):
        counter = PieceCounter(shared.value)
        memo = Memo(lambda word: counter.count(word.decode("utf-8", "replace")))
        for batch in batches:
            found = [list(map(memo.__getitem__, (t or "").encode("utf-8", "replace").split()))
                     for t in batch["text"]]
            unknown = [counts.count(-1) for counts in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [len(c) for c in found],
                "n_tokens": [sum(c) + 2 * u for c, u in zip(found, unknown, strict=True)],
                "n_unknown": unknown})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {key}, n_words long, n_tokens long, n_unknown long")


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece model that are written text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    or model.is_unused(i))]
