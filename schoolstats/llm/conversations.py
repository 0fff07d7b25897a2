"""Repair conversations whose turns are lost, repeated, cut short or out of order.

A sound conversation is an optional system turn, then user and assistant turns in
pairs. The cheapest edits that lead there are found by depth-first branch and bound:
an explicit stack of partial edits, a lower bound on the cost of the rows still to
come, the best complete edits so far, and for every place in the search the best way
to reach it, which rules out all worse ones. The search ends when the stack is empty,
so its result is proved best.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# What an unfinished turn that stays adds to the cost.
CUT_SHORT = 1
# A conversation is searched this many rows at a time; see _Conversation.
ROWS_AT_ONCE = 24

# Where a conversation stands after a turn, and the role that must follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = (_START, _ASSISTANT)

# A row as the search sees it: its role's initial ("o" for any other), upper case if
# the turn is unfinished, or this if it must go.
_MUST_GO = "x"

_REPAIRS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


def _least_cost(row: str) -> int:
    """The least that a row costs, whatever stands around it."""
    if row == _MUST_GO:
        return COSTS[DELETE]
    return (COSTS[REROLE] if row in "oO" else 0) + (CUT_SHORT if row.isupper() else 0)


def _steps(row: str | None, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits possible before or at ``row``: (cost, letter, rows used, next state)."""
    role = _NEXT[state]
    yield COSTS[INSERT], INSERT, 0, _AFTER[role]
    if row is None:
        return
    yield COSTS[DELETE], DELETE, 1, state
    if row != _MUST_GO:
        initial, cut = row.lower(), CUT_SHORT if row.isupper() else 0
        if initial == role or (initial == "s" and state == _START):
            yield COSTS[KEEP] + cut, KEEP, 1, _AFTER[initial]
        if initial != role:
            yield COSTS[REROLE] + cut, REROLE, 1, _AFTER[role]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(starts: tuple[tuple[int, int], ...], rows: str,
                   last: bool) -> tuple[tuple[int, int, int, str], ...]:
    """Best edits of ``rows`` for every state they can end in: (state, cost, number of
    the start, letters), least letters first.

    ``starts`` are (state, cost) of the best edits of the rows before, least letters
    first. With ``last``, the conversation must be complete and one result is left.
    Of equally cheap edits, the least letters win. Two ways to the same place never
    have letters of which one begins the other, as more inserted turns cost more; so
    what is best up to a place stays best whatever follows.
    """
    to_come = list(accumulate(map(_least_cost, reversed(rows)), initial=0))[::-1]
    ends = (_ASSISTANT,) if last else tuple(_NEXT)
    incumbents: dict[int, tuple[int, str]] = {}
    reached: list[dict[int, tuple[int, str]]] = [{} for _ in to_come]
    stack = [(0, state, cost, chr(number)) for number, (state, cost) in enumerate(starts)][::-1]
    while stack:
        at, state, cost, letters = stack.pop()
        if (cost, letters) >= reached[at].get(state, (cost + 1, "")):
            continue
        bound = cost + to_come[at]
        if len(incumbents) == len(ends) and all(
                (bound, letters) > (least, best[:len(letters)]) for least, best in incumbents.values()):
            continue
        reached[at][state] = cost, letters
        if at == len(rows) and (not last or state in _COMPLETE):
            end = _ASSISTANT if last else state
            incumbents[end] = min((cost, letters), incumbents.get(end, (cost, letters)))
            continue
        row = rows[at] if at < len(rows) else None
        # The step that promises least cost goes on top of the stack.
        stack += sorted(((at + used, after, cost + more, letters + letter)
                         for more, letter, used, after in _steps(row, state)),
                        key=lambda s: (s[2] + to_come[s[0]], s[3]), reverse=True)
    return tuple(sorted(((end, cost, ord(letters[0]), letters[1:])
                         for end, (cost, letters) in incumbents.items()), key=lambda e: e[2:]))


class _Conversation:
    """Reads the turns of one conversation in order.

    A few rows are searched at once, from every state that the rows before can end in.
    For each state only the best edits, their cost and a running hash are kept, so a
    conversation of any length takes little memory besides its list of edits.
    """

    def __init__(self):
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.distinct_turns = 0
        self.rows: list[tuple[str, str, str]] = []
        # (state, cost, edits so far as (earlier edits, letters), running hash).
        self.best = [(_START, 0, None, hashlib.sha256())]

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = initial
        ending = text.rstrip(BLANKS)[-1:]
        code = initial if initial and initial in "sua" else "o"
        if not ending:
            self.blank, code = self.blank + 1, _MUST_GO
        elif repeated:
            self.duplicate, code = self.duplicate + 1, _MUST_GO
        elif ending not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        if len(self.rows) == ROWS_AT_ONCE:
            self._search(last=False)
        self.rows.append((code, role, text))

    def _search(self, last: bool) -> None:
        least = min(cost for _, cost, *_ in self.best)
        found = cheapest_edits(tuple((state, cost - least) for state, cost, *_ in self.best),
                               "".join(code for code, *_ in self.rows), last)
        self.best = [(end, cost + least, (self.best[start][2], letters),
                      self._hashed(*self.best[start][::3], letters))
                     for end, cost, start, letters in found]
        self.rows = []

    def _hashed(self, state: int, before, letters: str):
        digest, rows = before.copy(), iter(self.rows)
        for letter in letters:
            _, role, text = next(rows) if letter != INSERT else (None, "", "")
            if letter == DELETE:
                continue
            begun, after = state != _START, _AFTER[role[:1] if letter == KEEP else _NEXT[state]]
            if letter != KEEP:
                role = _ROLES[_NEXT[state]]
            digest.update(f"{chr(10) * begun}{role}:{text}".encode())
            state = after
        return digest

    def finish(self) -> tuple:
        self._search(last=True)
        (_, cost, edits, digest), pieces = self.best[0], []
        while edits is not None:
            edits, letters = edits
            pieces.append(letters)
        if self.first_turn is not None:
            self.gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns
        return (self.gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join(reversed(pieces)), digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row per conversation."""
    ids, rows, current = [], [], None

    def made(schema=None) -> pa.RecordBatch:
        columns = list(zip(*rows))
        counts = [pa.array(c, pa.int64()) for c in columns[:6]]
        texts = [pa.array(c, pa.string()) for c in columns[6:]]
        names = ["conv_id"] + [field.split()[0] for field in _REPAIRS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *counts, *texts], names)

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != ids[-1]:
                if current is not None:
                    rows.append(current.finish())
                    if len(rows) >= 10_000:
                        yield made()
                        ids, rows = [], []
                ids.append(conv_id)
                current = _Conversation()
            current.read(*turn)
    if current is not None:
        rows.append(current.finish())
        yield made()


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _spoken(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def diagnose_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn,
    role, text).

    Rows: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256). A turn's first fault counts: blank, a repeat of an earlier turn,
    or cut short (it ends without ``.``, ``!`` or ``?``). ``gaps`` are missing turn
    numbers, ``illegal`` neighbours of roles that can't follow each other. ``audit``
    names the edits in order: D delete, I insert an empty turn, K keep, R change the
    role; of equally cheap ones the first in the alphabet. The hash is that of the
    repaired ``role:text`` lines.

    Turns are taken by number, those without one first, then by role and text. A null
    role or text counts as one blank; a role without an initial never fits. Rows
    without a conv_id form one conversation. Other columns are ignored; no turns give
    no rows. The hash needs a conversation's turns in order, so one task reads them as
    a stream; sorting spills to disk, and no conversation is held in memory.
    """
    dealt = _spoken(turns).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = (dealt.withColumn("repeated", F.row_number().over(same) > 1)
              .sortWithinPartitions("conv_id", *_order()))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return marked.mapInArrow(_repair, f"conv_id {kind}, {_REPAIRS}")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audits to repaired turns: (conv_id, place, source row or null, role if changed)."""
    for batch in batches:
        ids, places, sources, roles = [], [], [], []
        for conv_id, audit in zip(*(column.to_pylist() for column in batch.columns)):
            source, place = 0, 0
            system = (len(audit) - audit.count(DELETE)) % 2
            for letter in audit:
                source += letter != INSERT
                if letter != DELETE:
                    ids.append(conv_id)
                    places.append(place)
                    sources.append(None if letter == INSERT else source)
                    roles.append(None if letter == KEEP else _ROLES["ua"[(place - system) % 2]])
                    place += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field(0).type), pa.array(places, pa.int64()),
             pa.array(sources, pa.int64()), pa.array(roles, pa.string())],
            ["conv_id", "place", "source", "new_role"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as turns: (conv_id, turn, role, text), numbered from 0.

    ``repairs`` is the result of ``diagnose_conversations`` for the same turns. A
    conversation of which nothing is left has no rows.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", "audit").mapInArrow(
        _places, f"conv_id {kind}, place long, source long, new_role string").alias("e")
    numbered = _spoken(turns).withColumn(
        "source", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_order()))).alias("t")
    return (edits.join(numbered, F.col("e.conv_id").eqNullSafe(F.col("t.conv_id"))
                       & (F.col("e.source") == F.col("t.source")), "left")
            .select("e.conv_id", F.col("place").alias("turn"),
                    F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))
