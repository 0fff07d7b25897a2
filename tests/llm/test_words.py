"""Words and their hashes."""

import random
import re

from schoolstats.llm.words import shingle_hashes, word_hashes


def test_words_have_equal_hashes_when_they_are_equal():
    rng = random.Random(5)
    parts = ["a", "b", "ab", "ba", "é", "\x00", "\x00\x00", "\x1f", "\x85", " ", "z" * 70_000, "z" * 70_001]
    blanks = [" ", "\t", "\n", "\r\n", "\x0b\x0c", "  "]
    texts = [None, "", " ", "ab", " ab "]
    for size in (3, 50, 400, 5):
        texts.append("".join(rng.choice(parts[:10] if size > 5 else parts) + rng.choice(blanks)
                             for _ in range(size)))
    names = {}
    hashes = list(word_hashes(texts))
    assert len(hashes) == len(texts)
    for text, found in zip(texts, hashes, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert len(words) == len(found)
        for word, value in zip(words, found.tolist(), strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names) >= 9


def test_short_texts_are_one_shingle():
    none, one, five, six = shingle_hashes(["", "a", "a b c d e", "a b c d e f"])
    assert [len(none), len(one), len(five), len(six)] == [0, 1, 1, 2]
    assert six[0] == five[0]
