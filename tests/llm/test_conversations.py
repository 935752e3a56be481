"""Conversation repair against a search through all edits, on turns made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from blotter.llm import conversations
from blotter.llm.conversations import cheapest_edits


def searched_edits(codes):
    """The cheapest edits by trying them all in the order of cost, then letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, roles = heapq.heappop(queue)
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        # What follows depends on the last role alone, and on whether there is any.
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        queue_up = [(3, "I", i, role) for role in "ua"]
        if i < len(codes):
            queue_up.append((4, "D", i + 1, ""))
            if codes[i] != "x":
                extra = 3 * codes[i].isupper()
                queue_up += [(3 + extra, "R", i + 1, role) for role in "ua"]
                queue_up.append((extra, "K", i + 1, codes[i].lower()))
        for more, letter, at, role in queue_up:
            heapq.heappush(queue, (cost + more, letters + letter, at, roles + role))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    for _ in range(4000):
        codes = "".join(rng.choice("suauauaSUAox") for _ in range(rng.randrange(14)))
        assert cheapest_edits(codes) == searched_edits(codes), codes


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 50_000 + "xuxa" * 10 + "u") == (83, "K" * 100_001 + "DK" * 20 + "KI")


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!\n "),
    (2, None, "user", "One."), (2, 3, "user", "One."), (2, 3, "user", "Two"), (2, 7, None, "Three."), (2, 7, "assistant", None),
    (3, None, "assistant", ""), (3, None, "tool", " \t"),
    (None, 5, "user", "No id."), (None, 5, "user", "No id."), (None, 6, "assistant", "é" * 50_000 + "."),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    return rows.select("*", *[F.lit(1).alias(c) for c in ("conv", "fault", "is_turn", "edits", "cost")])


def test_plans_and_repairs(turns):
    plans = conversations.plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # In order: One., One. again, Two, Three. without a role, no text.
        2: (3, 1, 1, 1, 4, 15, "KDDRD"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 1, 0, 1, 4, "KDK"),
    }
    repaired = conversations.repair(turns, plans)
    rows = sorted(((r.conv_id or 0, r.turn, r.role, r.text) for r in repaired.collect()))
    for conv, group in groupby(rows, key=lambda r: r[0]):
        group = list(group)
        assert [r[1] for r in group] == [*range(len(group))]
        assert re.fullmatch("(s?(ua)+)?", "".join(r[2][0] for r in group))
        assert conv != 1 or [r[2:] for r in group] == [r[2:] for r in ROWS[:3]]
    digests = dict(map(tuple, conversations.conversation_digests(repaired).collect()))
    assert digests == {conv or None: hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in group).encode()).hexdigest()
                       for conv, group in groupby(rows, key=lambda r: r[0])}


def test_empty_table(turns):
    plans = conversations.plan_repairs(turns.limit(0))
    assert plans.collect() == [] == conversations.repair(turns.limit(0), plans).collect()
