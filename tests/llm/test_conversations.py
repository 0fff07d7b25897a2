"""Repaired conversations against plain enumeration of all edits. All turns are made up."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from schoolstats.llm.conversations import diagnose_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, repeated string"
BLANKS = " \t\n\v\f\r"


def all_edits(rows, spare):
    """Every list of edits with at most ``spare`` inserted turns: (cost, letters, result)."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        faults.append("go" if not end or (role, text) in seen else "" if end in ".!?" else "cut")
        seen.add((role, text))
    choices = [[(3, "D", [])] + ([] if fault == "go" else
               [((fault == "cut") + cost, letter, [(new, text)])
                for cost, letter, new in ((0, "K", role), (2, "R", "user"), (2, "R", "assistant"))])
               for (role, text), fault in zip(rows, faults)]
    for kept in product(*choices):
        for inserts in product(range(spare + 1), repeat=len(rows) + 1):
            if sum(inserts) > spare:
                continue
            for roles in product(("user", "assistant"), repeat=sum(inserts)):
                new, cost, letters, result = iter(roles), 0, "", []
                for i, more in enumerate(inserts):
                    for _ in range(more):
                        cost, letters = cost + 2, letters + "I"
                        result.append((next(new), ""))
                    if i < len(kept):
                        cost, letters = cost + kept[i][0], letters + kept[i][1]
                        result += kept[i][2]
                yield cost, letters, result


def sound(result):
    initials = "".join(role[:1] or "?" for role, _ in result)
    pairs = initials[initials.startswith("s"):]
    return not initials or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def lines_hash(result):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()


def conversation(rng, number, length):
    texts = ["Yes.", "No!", "and then", "", " \n", "Why?"]
    return [(number, t if rng.random() > 0.1 else None, rng.choice(["user", "assistant", "system", "tool", ""]),
             rng.choice(texts) + ("" if rng.random() < 0.4 else f" {t}."), "x", None) for t in range(length)]


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(9)
    rows = [row for number in range(150) for row in conversation(rng, number, rng.randint(1, 4))]
    return rows, spark.createDataFrame(rows, SCHEMA)


def in_order(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        talks[conv_id].append((turn is not None, turn or 0, role if role is not None else " ",
                               text if text is not None else " "))
    return {i: [(role, text) for *_, role, text in sorted(talk)] for i, talk in talks.items()}


def test_repairs_equal_enumeration(made_up):
    rows, turns = made_up
    got = {r.conv_id: r for r in diagnose_conversations(turns).collect()}
    talks = in_order(rows)
    assert got.keys() == talks.keys()
    for number, talk in talks.items():
        cost, letters, result = min(edit for edit in all_edits(talk, 2) if sound(edit[2]))
        row = got[number]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, letters, lines_hash(result))


def test_repaired_turns_have_the_hash(made_up):
    _, turns = made_up
    repairs = diagnose_conversations(turns)
    talks = defaultdict(list)
    for row in repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        assert row.turn == len(talks[row.conv_id])
        talks[row.conv_id].append((row.role, row.text))
    for row in repairs.collect():
        assert sound(talks[row.conv_id]) and lines_hash(talks[row.conv_id]) == row.repaired_sha256


def test_counts_of_faults(spark):
    rows = [(1, 0, "system", "Be kind.", "x", "y"), (1, 2, "user", "Hi.", "x", "y"),
            (1, 2, "user", "Hi.", "x", "y"), (1, 5, "assistant", "Well", "x", "y"),
            (1, 6, "user", None, "x", "y"), (2, None, None, "Hm.", None, None),
            (None, 3, "user", "So?", None, None), (None, 4, "assistant", "So.", None, None)]
    got = {r[0]: tuple(r)[1:8] for r in diagnose_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (3, 1, 1, 1, 1, 7, "KKDKD"), 2: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}


def plain_search(talk):
    """Best edits by keeping, row after row, the best way to every state."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                to = following[state]
                best[to] = min(best.get(to, (cost + 3, "")), (cost + 2, letters + "I"))
        return best

    best, seen = {"": (0, "")}, set()
    for role, text in talk:
        end, now = text.rstrip(BLANKS)[-1:], {}
        for state, (cost, letters) in with_inserts(best).items():
            ways = [(3, "D", state)]
            if end and (role, text) not in seen:
                cut = end not in ".!?"
                if role[:1] == following[state] or (role[:1] == "s" and not state):
                    ways.append((cut, "K", role[:1]))
                ways.append((2 + cut, "R", following[state]))
            for more, letter, to in ways:
                now[to] = min(now.get(to, (cost + 9, "")), (cost + more, letters + letter))
        seen.add((role, text))
        best = now
    return min(value for state, value in with_inserts(best).items() if state in ("", "a"))


def test_long_conversations(spark):
    rng = random.Random(4)
    rows = [row for number in range(12) for row in conversation(rng, number, 400)]
    rows += [(20, t, ("user", "assistant")[t % 2], "word " * 200_000 + f"{t}.", "x", "y") for t in range(3)]
    got = {r.conv_id: (r.cost, r.audit) for r in diagnose_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {number: plain_search(talk) for number, talk in in_order(rows).items()}


def test_no_turns(spark):
    empty = diagnose_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.isEmpty()
