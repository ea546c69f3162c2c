"""Repair of conversations whose turns were lost, doubled, emptied or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest edits that make one sound are found:
keep a turn (free), change its role (3), delete it (4), insert an empty turn (3).
Blank and repeated turns must go; a truncated one that stays costs 3 more.

What matters of the turns so far is one of four states: nothing yet, or a
system, user or assistant turn last.  Two vectors of four costs, one for the
turns before a point and one for those after it, meet in the middle of the
conversation; the best crossing splits the work in two, and so on.  Beside the
vectors this needs one byte for each turn.  Texts don't take part: they flow past
the finished edits afterwards, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 40
WHITE = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a user or assistant turn is added in each state.
NEXT = (USER, USER, ASSISTANT, USER)
# Edits that finish a conversation from each state.
FINISH = ("", "II", "I", "")
START_COSTS = tuple(INSERT * len(f) for f in FINISH)
CUT_OFF, MUST_GO = 8, 16  # added to the role of a turn: 1 to 3, or 0 for any other role

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@lru_cache(1 << 16)
def _best_edits(after: tuple[int, ...], turn: int) -> tuple[tuple[int, str, int], ...]:
    """For each state before a turn: cost, edits and next state that are best, given the costs after it.

    The edits are insertions, then what happens to the turn.  Equal costs: the first in the alphabet.
    """
    def own(state: int) -> list[tuple[int, str, int]]:
        options = [(DELETE + after[state], "D", state)]
        if turn < MUST_GO:
            extra, role, new = TRUNCATED if turn & CUT_OFF else 0, turn & 3, NEXT[state]
            options.append((REROLE + extra + after[new], "R", new))
            if role == new or (role == SYSTEM and state == NOTHING):
                options.append((extra + after[role], "K", role))
        return options

    out = []
    for state in range(4):
        options, inserted = own(state), state
        for n in (1, 2):  # more insertions lead to a state met before
            inserted = NEXT[inserted]
            options += [(cost + n * INSERT, "I" * n + edits, to) for cost, edits, to in own(inserted)]
        out.append(min(options))
    return tuple(out)


@lru_cache(1 << 16)
def _forward(before: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """Costs of each state after a turn, from those before it (above the least)."""
    out = []
    for end in range(4):
        only = tuple(0 if s == end else NEVER for s in range(4))
        out.append(min(NEVER, *(b + e[0] for b, e in zip(before, _best_edits(only, turn)))))
    return _shifted(out)


@lru_cache(1 << 16)
def _backward(after: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """Costs from each state before a turn on, from those after it (above the least)."""
    return _shifted([e[0] for e in _best_edits(after, turn)])


def _shifted(costs: list[int]) -> tuple[int, ...]:
    """Costs above the least, so that few different vectors occur."""
    least = min(costs)
    return tuple(c - least if c < NEVER else NEVER for c in costs)


def _meet(turns: bytes, first: int, last: int, start: int, ends: tuple[int, ...]) -> tuple[int, int]:
    """The middle of some turns, and the state there of the best edits (equal costs: first in the alphabet)."""
    middle = (first + last) // 2
    before = tuple(0 if s == start else NEVER for s in range(4))
    for i in range(first, middle):
        before = _forward(before, turns[i])
    after = ends
    for i in range(last - 1, middle - 1, -1):
        after = _backward(after, turns[i])
    both = [b + a for b, a in zip(before, after)]
    if both.count(min(both)) == 1:
        return middle, both.index(min(both))
    crossing = tuple(range(4))  # where the first edits of the alphabet cross, from each state
    for i in range(middle - 1, first - 1, -1):
        crossing = tuple(crossing[e[2]] for e in _best_edits(after, turns[i]))
        after = _backward(after, turns[i])
    return middle, crossing[start]


def cheapest_edits(turns: bytes) -> str:
    """The initials of the edits in order, for turns coded as role + CUT_OFF, or MUST_GO."""
    edits: list[str] = []
    open_ = [(0, len(turns), NOTHING, START_COSTS)]
    state = NOTHING
    while open_:
        first, last, start, ends = open_.pop()
        if last - first > 1:
            middle, crossing = _meet(turns, first, last, start, ends)
            at_middle = tuple(0 if s == crossing else NEVER for s in range(4))
            open_ += [(middle, last, crossing, ends), (first, middle, start, at_middle)]
        elif last > first:
            _, edit, state = _best_edits(ends, turns[first])[start]
            edits.append(edit)
    return "".join(edits) + FINISH[state]


def edit_cost(edits: str, turns: bytes) -> int:
    """What edits cost: their own prices, and that of truncated turns which stay."""
    stays = [t for t, e in zip(turns, edits.replace("I", "")) if e != "D"]
    return (INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D")
            + TRUNCATED * sum(bool(t & CUT_OFF) for t in stays))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with what orders those of one number."""
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plain.withColumns({"head": F.substring("text", 1, 32), "digest": F.unhex(F.md5("text"))})


ORDER = ["turn", "role", "head", "digest"]  # ascending, nulls first


class _Conversation:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self):
        self.turns = bytearray()
        self.faults = dict.fromkeys("bdt-", 0)
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.role = None

    def add(self, number: int | None, fault: str, role: str) -> None:
        self.faults[fault] += 1
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.numbers += 1
        code = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role, 0)
        self.turns.append(MUST_GO if fault in "bd" else code | CUT_OFF * (fault == "t"))

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        turns = bytes(self.turns)
        edits = cheapest_edits(turns)
        return gaps, *(self.faults[f] for f in "bdt"), self.illegal, edit_cost(edits, turns), edits


def find_edits(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and the cheapest edits (``audit``) with their cost.

    ``turns`` has conv_id, turn, role and text.  Each turn counts with its first
    fault: ``blank`` (white space only), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (no full stop, exclamation or question mark at
    the end).  ``gaps`` are missing turn numbers, ``illegal`` neighbours whose
    roles can't follow each other.  ``audit`` has the initials of keep, rerole,
    delete and insert in order; of equally cheap edits the first in the alphabet.

    A role counts by its first letter.  Missing text is blank and a missing role
    fits nowhere.  Turns without a number come first, those of one number by
    role and text, and those without a conv_id form one conversation.
    """
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = (_ordered(turns).withColumn("end", end).drop("text")
              .withColumn("again", F.row_number().over(earlier) > 1)
              .withColumn("fault", F.when(F.col("end") == "", "b").when(F.col("again"), "d")
                          .when(F.col("end").isin(".", "!", "?"), "-").otherwise("t")))
    rows = (marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
            .select("conv_id", "turn", "fault", F.substring("role", 1, 1).alias("role")))
    schema = StructType([turns.schema["conv_id"], *(StructField(c, LongType()) for c in COUNTS),
                         StructField("audit", StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, current, done = None, None, []
        for batch in batches:
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv != key:
                    if current:
                        done.append((key, *current.row()))
                    key, current = conv, _Conversation()
                current.add(*turn)
            yield _batch(done, schema)
            done = []
        if current:
            yield _batch([(key, *current.row())], schema)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    types = to_arrow_schema(schema)
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)


class _Editor:
    """Applies the edits of one conversation to its turns as they pass by."""

    def __init__(self, edits: str):
        self.edits, self.at, self.last = edits, 0, ""

    def _add(self, role: str, text: str) -> tuple[str, str]:
        self.last = role[:1]
        return role, text

    def _new_role(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def inserted(self) -> Iterator[tuple[str, str]]:
        """The turns to insert at this place."""
        while self.edits[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._add(self._new_role(), "")

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What comes of the next turn, after insertions."""
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self._add(role if edit == "K" else self._new_role(), text)


def _with_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Every conversation's row of edits, followed by its turns in order."""
    found = F.struct(*[c for c in edits.columns if c != "conv_id"])
    rows = _ordered(turns).withColumn("found", F.lit(None).cast(edits.select(found.alias("f")).schema["f"].dataType))
    return (rows.unionByName(edits.select("conv_id", found.alias("found")), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("found").isNull(), *ORDER)
            .select("conv_id", "found", "role", "text"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role and text of every turn.

    ``edits`` is what ``find_edits`` gives for the same turns.
    """
    schema = StructType([turns.schema["conv_id"], StructField("position", LongType()),
                         StructField("role", StringType()), StructField("text", StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, editor, position = None, None, 0
        for batch in batches:
            done = []
            for conv, found, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                made = editor.inserted() if found and editor else () if found else editor.turn(role, text)
                for turn in made:
                    done.append((key, position, *turn))
                    position += 1
                if found:
                    key, editor, position = conv, _Editor(found["audit"]), 0
            yield _batch(done, schema)
        if editor:
            yield _batch([(key, i, *turn) for i, turn in enumerate(editor.inserted(), position)], schema)

    return _with_edits(turns, edits).mapInArrow(run, schema)


def with_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``edits`` with ``repaired_sha256``: the digest of each repaired conversation, a line ``role:text`` a turn."""
    schema = StructType([*edits.schema, StructField("repaired_sha256", StringType())])
    names = edits.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, editor, digest, between = None, None, None, b""

        def add(made: Iterable[tuple[str, str]]) -> None:
            nonlocal between
            for role, text in made:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"

        def finished() -> tuple:
            add(editor.inserted())
            return (*row, digest.hexdigest())

        for batch in batches:
            done = []
            for conv, found, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if found:
                    if row:
                        done.append(finished())
                    row = tuple(conv if n == "conv_id" else found[n] for n in names)
                    editor, digest, between = _Editor(found["audit"]), hashlib.sha256(), b""
                else:
                    add(editor.turn(role, text))
            yield _batch(done, schema)
        if row:
            yield _batch([finished()], schema)

    return _with_edits(turns, edits).mapInArrow(run, schema)
