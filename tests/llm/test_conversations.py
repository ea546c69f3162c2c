"""Cheapest repairs against a search through all edits; texts of the repaired turns."""

import heapq
import itertools
import random
import re

from paddock.llm import conversations
from paddock.llm.conversations import CUT_OFF, MUST_GO

AFTER = {0: 2, 1: 2, 2: 3, 3: 2}


def search(turns):
    """Cost and edits by Dijkstra's algorithm, ordered by cost and then by the alphabet."""
    open_, seen = [(0, "", 0, 0)], set()
    while open_:
        cost, edits, at, state = heapq.heappop(open_)
        if at == len(turns) and state in (0, 3):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(open_, (cost + 3, edits + "I", at, AFTER[state]))
        if at < len(turns):
            heapq.heappush(open_, (cost + 4, edits + "D", at + 1, state))
            role, extra = turns[at] & 3, 3 * bool(turns[at] & CUT_OFF)
            if turns[at] < MUST_GO:
                heapq.heappush(open_, (cost + 3 + extra, edits + "R", at + 1, AFTER[state]))
                if role == AFTER[state] or (role == 1 and state == 0):
                    heapq.heappush(open_, (cost + extra, edits + "K", at + 1, role))


def test_cheapest_edits_equal_a_full_search():
    rnd = random.Random(2)
    kinds = [0, 1, 2, 3, 8, 9, 10, 11, MUST_GO]
    cases = [bytes(t) for n in range(4) for t in itertools.product(kinds, repeat=n)]
    cases += [bytes(rnd.choices(kinds, k=rnd.randint(4, 20))) for _ in range(1500)]
    for turns in cases:
        edits = conversations.cheapest_edits(turns)
        assert (conversations.edit_cost(edits, turns), edits) == search(turns), list(turns)


def test_a_very_long_conversation():
    turns = bytes([2, 3] * 50_000)
    assert conversations.cheapest_edits(turns) == "K" * 100_000


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day!"),
    (2, 0, "user", "Hello."), (2, 1, "user", "Are you there?"), (2, 5, "assistant", "Yes."), (2, 5, "assistant", "Yes."),
    (3, None, None, None), (3, 1, "tool", "42."), (3, 2, "assistant", " \n"),
    (None, 0, "user", "Whose turn is this?"),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    edits = conversations.find_edits(turns).cache()
    got = {r.conv_id: tuple(r)[1:] for r in edits.collect()}
    #                gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 0, 2, 7, "KIKKD"), 3: (0, 2, 0, 0, 2, 12, "DDD"),
                   None: (0, 0, 0, 0, 0, 3, "KI")}
    repaired = {}
    for r in conversations.repaired_turns(turns, edits).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[1] == [(role, text) for conv, _, role, text in TURNS if conv == 1]
    assert repaired[2] == [("user", "Hello."), ("assistant", ""), ("user", "Are you there?"), ("assistant", "Yes.")]
    assert repaired[None] == [("user", "Whose turn is this?"), ("assistant", "")]
    for found in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in found))


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.with_digests(turns, conversations.find_edits(turns)).count() == 0
