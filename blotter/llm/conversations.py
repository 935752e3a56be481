"""Repair of conversations whose turns don't alternate, with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Turns
may be kept, given another role, deleted or inserted. What the rest of a conversation costs from each
state is worked out backwards, but stored only at about every square root of n turns; the way forward
then works out one block of costs at a time again and takes the first edit that fits them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
MUST_GO = "x"

# States: before the first turn, after the system turn, after a user turn, after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# Where a turn leads that is inserted or given another role, and which role that is.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
LEGAL_ENDS = (0, inf, inf, 0)

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ROWS_PER_BATCH = 1000


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: its id; gaps, the turn numbers missing between its first and last; how many
    turns are blank, duplicate (same role and text as an earlier one) or truncated (no full stop, question or
    exclamation mark at the end), where the first of these counts; illegal, the neighbours whose roles may not
    follow each other; and the cheapest edits with their cost, as letters: Delete, Insert, Keep, Rerole. Of
    equally cheap edits the first in alphabetical order are taken.

    Turns are ordered by number, role and text, NULLs first. A role is known by its first letter. NULL roles
    and texts count as empty, so such turns need another role or are blank. Repeated rows are duplicates.
    Blank and duplicate turns are always deleted, and leaving a truncated one costs as much as a new role.
    A NULL id is a conversation like any other; other columns aren't read, whatever their names. An empty
    table has no conversations. Turns stream from a sort that spills; of each, a task holds one letter, as
    the result does.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).repartition("conv")
    # This window finds its rows in one partition already.
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (F.when(body == "", BLANK).when(seen, DUPLICATE)
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    marked = (rows.withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text")
              .select("conv", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))
    schema = marked.select(F.col("conv").alias(conv_col), *[F.lit(0).cast("long").alias(c) for c in COUNTS],
                           F.lit("").alias("edits")).schema
    return marked.mapInArrow(lambda batches: _stream(batches, _plan, schema.names), schema)


def repair(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of every conversation after the edits of its plan: id, turn (0, 1, ...), role and text.

    A conversation's turns lie together and in order. Inserted ones have an empty text. `plans` must be those
    of the same `turns`; a conversation that loses all its turns has no rows.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True))
    edits = plans.select(F.col(f"`{conv_col}`").alias("conv"), F.lit(None).alias("turn"), F.lit("").alias("role"),
                         F.col("edits").alias("text"), F.lit(False).alias("is_turn"))
    ordered = (edits.unionByName(rows).repartition("conv")
               .sortWithinPartitions("conv", "is_turn", "turn", "role", "text").select("conv", "role", "text"))
    schema = ordered.select(F.col("conv").alias(conv_col), F.lit(0).cast("long").alias(turn_col),
                            F.col("role").alias(role_col), F.col("text").alias(text_col)).schema
    return ordered.mapInArrow(lambda batches: _stream(batches, _edited, schema.names), schema)


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation that `repair` returns, written as role:text lines, to compare repairs.
    Takes the result of `repair` as it is, since it relies on the order of the rows."""
    schema = repaired.select(f"`{conv_col}`", F.lit("").alias("sha256")).schema
    return repaired.mapInArrow(lambda batches: _stream(batches, _digest, schema.names), schema)


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))])


def _stream(batches: Iterable[pa.RecordBatch], work, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Apply `work` to the rows of each conversation, which come one after the other; it yields the
    columns that follow the id."""
    kind = None

    def rows() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field(0).type
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def packed() -> pa.RecordBatch:
        ids, *columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names=names)

    done = []
    for conv, group in groupby(rows(), key=lambda row: row[0]):
        for result in work(row[1:] for row in group):
            done.append((conv, *result))
            if len(done) == ROWS_PER_BATCH:
                yield packed()
                done = []
    if done:
        yield packed()


def _plan(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The counts and edits of one conversation."""
    counts, codes = dict.fromkeys(COUNTS, 0), []
    first = last = previous = None
    distinct = 0
    for turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if previous is not None and previous + initial not in ("su", "ua", "au"):
            counts["illegal"] += 1
        previous = initial
        for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated")):
            counts[name] += fault == letter
        role = initial if initial in ("s", "u", "a") else "o"
        codes.append(MUST_GO if fault in (BLANK, DUPLICATE) else role.upper() if fault == TRUNCATED else role)
    if distinct:
        counts["gaps"] = last - first + 1 - distinct
    counts["cost"], edits = cheapest_edits("".join(codes))
    yield (*counts.values(), edits)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the edits for turns given as the first letters of their roles: upper case for
    truncated ones, `o` for any other role, `x` for one that must go."""
    step, ends = isqrt(len(codes)) + 1, _with_inserts(LEGAL_ENDS)
    costs, checkpoints = ends, []
    for i in reversed(range(len(codes))):
        if (i + 1) % step == 0:
            checkpoints.append(costs)
        costs = _before(codes[i], costs)
    total, state, edits = costs[0], 0, []
    for start in range(0, len(codes), step):
        block = codes[start:start + step]
        costs = [checkpoints.pop() if len(block) == step else ends]
        for code in reversed(block):
            costs.append(_before(code, costs[-1]))
        letters = []
        for code in block:
            now, then = costs.pop(), costs[-1]
            letter = INSERT
            while letter == INSERT:
                letter, state = _first_tight(code, state, now, then)
                letters.append(letter)
        edits.append("".join(letters))
    while ends[state]:
        edits.append(INSERT)
        state = NEXT[state]
    return total, "".join(edits)


def _with_inserts(costs: Iterable[float]) -> list[float]:
    """The costs from each state if turns may be inserted first. Two are enough to reach any role."""
    costs = list(costs)
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _before(code: str, after: list[float]) -> list[float]:
    """The costs before a turn, from those after it."""
    return _with_inserts(min(cost for _, cost, _ in _choices(code, state, after)) for state in range(4))


def _choices(code: str, state: int, after: list[float]) -> Iterator[tuple[str, float, int]]:
    """What may be done with a turn: letter, cost of it and all that follows, next state."""
    yield DELETE, DELETE_COST + after[state], state
    if code != MUST_GO:
        extra, role = TRUNCATED_COST if code.isupper() else 0, code.lower()
        if role in AFTER[state]:
            yield KEEP, extra + after[AFTER[state][role]], AFTER[state][role]
        yield REROLE, extra + REROLE_COST + after[NEXT[state]], NEXT[state]


def _first_tight(code: str, state: int, now: list[float], then: list[float]) -> tuple[str, int]:
    """The first letter in the alphabet whose edit costs no more than the cheapest, and the next state."""
    tight = [(letter, to) for letter, cost, to in _choices(code, state, then) if cost == now[state]]
    if INSERT_COST + now[NEXT[state]] == now[state]:
        tight.append((INSERT, NEXT[state]))
    return min(tight)


def _edited(rows: Iterable[tuple[str, str]]) -> Iterator[tuple[int, str, str]]:
    """The turns of one conversation after its edits, which come as the text of its first row."""
    rows = iter(rows)
    state = place = 0
    for letter in next(rows)[1]:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        state = AFTER[state][role[:1]] if letter == KEEP else NEXT[state]
        yield place, role if letter == KEEP else ROLES[state], text
        place += 1


def _digest(rows: Iterable[tuple[int, str, str]]) -> Iterator[tuple[str]]:
    digest = hashlib.sha256()
    for place, role, text in rows:
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)
