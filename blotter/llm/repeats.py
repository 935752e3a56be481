"""Passages that occur more than once in a corpus: finding them without comparing all positions.

A text is a sequence of symbols, bytes or words, and the question is which windows of a fixed length
also occur earlier. Each window has an anchor, the short run of symbols in it whose hash is smallest,
so equal windows have equal anchors wherever they occur. Consecutive windows with the same anchor form
a stretch. Only stretches are shuffled:

1. A stretch that occurs earlier as a whole has only repeated windows.
2. A stretch whose anchor occurs nowhere else has none.
3. The rest, mostly the edges of copied passages, are compared window by window by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import store

# Texts are hashed together in groups of about this many symbols.
GROUP_SYMBOLS = 1 << 20
# Stretches of one anchor that may be compared in one place.
MOST_RIVALS = 50_000
# Odd, so that it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)

def byte_symbols(text: bytes) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def word_symbols(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word."""
    digest = xxhash.xxh3_64_intdigest
    words = text.split()
    return np.fromiter(map(digest, words), np.uint64, len(words))


class Windows(NamedTuple):
    """Windows of `length` symbols, anchored by runs of `run` symbols."""

    symbols: Callable[[bytes], np.ndarray]
    length: int
    run: int


class _Hashes:
    """Hashes of any part of a sequence from running sums."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, symbols: np.ndarray):
        if len(self.powers) <= len(symbols):
            size = max(len(symbols), GROUP_SYMBOLS) + 1
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.cumprod(steps))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[:len(symbols)], out=self.sums[1:])

    def parts(self, start, stop) -> np.ndarray:
        """A hash of the symbols from `start` to `stop` for each pair."""
        value = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))

    def runs(self, length: int) -> np.ndarray:
        """A hash of every `length` neighbouring symbols."""
        at = np.arange(max(0, len(self.sums) - length))
        return self.parts(at, at + length)


def find_stretches(sequences: Sequence[np.ndarray], windows: Windows) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: index of the text, start and number of symbols, hash of the
    anchor, and hash of the whole stretch."""
    ends = np.cumsum([len(s) for s in sequences])
    symbols = np.concatenate(sequences) if len(sequences) else np.empty(0, np.uint64)
    n = len(symbols) - windows.length + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = _Hashes(symbols)
    runs = hashes.runs(windows.run)
    # Smallest hash, then leftmost, of the runs in each window: minima over doubling distances.
    least = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
    wide, width = windows.length - windows.run + 1, 1
    while width < wide:
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    inside = np.flatnonzero(owner[:n] == owner[windows.length - 1:])
    if not len(inside):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    anchor, text = anchor[inside], owner[inside]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    start, last = inside[first], inside[np.append(first[1:], len(inside)) - 1]
    anchor, text = anchor[first], text[first]
    stop = last + windows.length
    whole = hashes.parts(start, stop) + (anchor - start).astype(np.uint64) * np.uint64(BASE)
    base = (ends - [len(s) for s in sequences])[text]
    return text, start - base, stop - start, runs[anchor].view(np.int64), whole.view(np.int64)


def in_groups(texts: pa.Array, windows: Windows) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The texts' symbols in groups of bounded size, with the number of the group's first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append(windows.symbols((text.as_py() or "").encode()))
        size += len(group[-1])
        if size >= GROUP_SYMBOLS or i == len(texts) - 1:
            yield first, group
            first, group, size = i + 1, [], 0


def repeated_stretches(texts: DataFrame, windows: Windows, other_text: bool) -> DataFrame:
    """Stretches of `texts` (id, text) that may hold repeated windows: id, start, symbols, anchor,
    whole (true: the stretch occurs earlier as it is; false: compare its windows), and rivals, how many
    stretches of the same anchor are to be compared.

    "Earlier" is a smaller id, or, without `other_text`, also an earlier start in the same text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, group in in_groups(batch.column(1), windows):
                text, start, symbols, anchor, stretch = find_stretches(group, windows)
                found = ids[text + first]
                # Copies of a stretch in this group are settled here. They no longer need to meet their
                # anchor, so a passage that fills the corpus sends one row from here to its task.
                order = np.lexsort((start, found, stretch, anchor))
                new = np.append(True, (anchor[order][1:] != anchor[order][:-1])
                                | (stretch[order][1:] != stretch[order][:-1]))[:len(order)]
                earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                settled = np.empty(len(order), bool)
                # A row that repeats an id brings the earliest copy again, which is no repeat of itself.
                later = (found[order] == found[earliest]) & (start[order] > start[earliest])
                settled[order] = (found[order] > found[earliest]) | (later & (not other_text))
                anchor = np.where(settled, (found * 0x2545F4914F6CDD1D) ^ (start * 0x1B873593), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(start.astype(np.int32)), pa.array(symbols.astype(np.int32)),
                     pa.array(anchor), pa.array(stretch), pa.array(settled)],
                    ["id", "start", "symbols", "anchor", "stretch", "settled"])

    # One shuffle and one sort serve both windows, which stream through the rows and can spill.
    alike, anchored = Window.partitionBy("anchor", "stretch"), Window.partitionBy("anchor")
    place: Column = F.col("id") if other_text else F.struct("id", "start")
    return (texts.mapInArrow(run, "id long, start int, symbols int, anchor long, stretch long, "
                             "settled boolean")
            .repartition("anchor")
            .withColumn("whole", F.col("settled") | (place > F.min(place).over(alike)))
            .withColumn("_mixed", F.min("stretch").over(anchored) != F.max("stretch").over(anchored))
            .withColumn("rivals", F.count_if(~F.col("whole")).over(anchored))
            .where("_mixed OR whole").select("id", "start", "symbols", "anchor", "whole", "rivals"))


def remove_repeats(docs: DataFrame, windows: Windows, other_text: bool, id_col: str, text_col: str,
                   cut: Callable[[bytes], Sequence], join: bytes, order: Sequence[str],
                   compare: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """One row per row of `docs`: its id, symbols, removed, spans (maximal removed runs) and kept
    (the bytes that are left), after removing every symbol that a repeated window covers.

    `cut` splits a text into its symbols and `join` puts them together again. `compare` gets the
    stretches (anchor, id, start, text) to be compared, with equal anchors in one partition and sorted
    by `order`, and returns the runs of repeated windows (id, start, symbols). Where an anchor has very
    many stretches, each window comes alone, and a hash of all of it takes the anchor's place.

    Texts without an id stay whole and are no source of repeats; NULL texts count as empty. Rows that
    repeat an id are taken for the same text.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marks = store(repeated_stretches(rows.where("id IS NOT NULL"), windows, other_text), "stretches")
    wanted = (marks.where("NOT whole").groupBy("id")
              .agg(F.collect_set(F.struct("start", "symbols", "anchor", "rivals")).alias("marks")))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, text, stretches in zip(*batch.columns, strict=True):
                symbols = cut((text.as_py() or "").encode())
                for s in stretches.as_py():
                    start, size = s["start"], s["symbols"]
                    alone = s["rivals"] > MOST_RIVALS
                    for at in range(start, start + size - windows.length + 1) if alone else (start,):
                        part = symbols[at:at + (windows.length if alone else size)]
                        part = join.join(part) if join else part
                        key = xxhash.xxh3_64_intdigest(part) - (1 << 63) if alone else s["anchor"]
                        found.append((key, at, part))
                        ids.append(i.as_py())
            anchor, start, parts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(ids, pa.int64()), pa.array(start, pa.int32()),
                 pa.array(parts, pa.binary())], names=["anchor", "id", "start", "text"])

    edges = (rows.join(wanted, "id").select("id", "text", "marks")
             .mapInArrow(extract, "anchor long, id long, start int, text binary")
             .repartition("anchor").sortWithinPartitions(*order)
             .mapInArrow(compare, "id long, start int, symbols int"))
    removed = (marks.where("whole").select("id", "start", "symbols").unionByName(edges)
               .groupBy("id").agg(F.collect_set(F.struct("start", "symbols")).alias("removed")))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(cut((t.as_py() or "").encode()), r.as_py() or (), join)
                    for t, r in zip(*batch.columns[1:], strict=True)]
            counts = [pa.array([d[k] for d in done], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([d[3] for d in done], pa.binary())],
                names=["id", "symbols", "removed", "spans", "kept"])

    return (rows.join(removed, "id", "left").select("id", "text", "removed")
            .mapInArrow(clean, "id long, symbols long, removed long, spans long, kept binary")
            .withColumnRenamed("id", id_col))


def _without(symbols: Sequence, removed: Sequence[dict], join: bytes) -> tuple[int, int, int, bytes]:
    """Number of symbols, of removed ones and of their runs, and what is left."""
    kept, gone, runs, end = [], 0, 0, 0
    for start, stop in sorted((r["start"], r["start"] + r["symbols"]) for r in removed):
        if start > end or not runs:
            kept.append(symbols[end:start])
            runs += 1
            gone += stop - start
        else:
            gone += max(0, stop - end)
        end = max(end, stop)
    kept.append(symbols[end:])
    left = join.join(s for part in kept for s in part) if join else b"".join(kept)
    return len(symbols), gone, runs, left


def window_runs(ids: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Repeated windows, given by text and start, as runs of symbols: neighbours are put together."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1))
                           [:len(ids)])
    last = np.append(first[1:], len(ids))[:len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(starts[first].astype(np.int32)),
         pa.array((starts[last] - starts[first] + length).astype(np.int32))], ["id", "start", "symbols"])
