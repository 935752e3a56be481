"""Long byte strings that occur earlier in the corpus, found with a family of suffix arrays.

Strings that may be equal meet in one task, in text order. Each new batch of text gets a suffix array
of its own, is looked up in every level of the index for long matches, and joins the index as a level;
levels of equal size merge, so there are few of them and each suffix is rewritten only a logarithmic
number of times. All comparisons are of the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.repeats import Windows, byte_symbols, remove_repeats, window_runs

# Stretches that make up one batch of an index.
BATCH_ROWS = 4_000


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """`starts` in order of the `length` bytes from there, equal ones in text order, and whether each
    differs from the one before it. Every start has that many bytes.

    The ranks of all strings of eight bytes give those of sixteen, and so on."""
    if not len(starts):
        return starts, np.empty(0, bool)
    width = min(8, length)
    rank = np.zeros(len(text) - width + 1, np.uint64)
    for k in range(width):
        rank = rank << np.uint64(8) | text[k:k + len(rank)]
    while width < length:
        rank = np.unique(rank, return_inverse=True)[1]
        step = min(width, length - width)
        rank = rank[:-step] << 32 | rank[step:]
        width += step
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    rank = rank[order]
    return starts[order], np.append(True, rank[1:] != rank[:-1])


class SuffixArray(NamedTuple):
    """Positions in a text in order of the `length` bytes from there, all different."""

    text: np.ndarray
    order: np.ndarray
    length: int

    def strings(self, at: np.ndarray | None = None) -> np.ndarray:
        """The strings at some places of the order, or at all."""
        starts = self.order if at is None else self.order[at]
        found = np.lib.stride_tricks.sliding_window_view(self.text, self.length)[starts]
        return found.view(f"S{self.length}")[:, 0]

    def places(self, strings: np.ndarray) -> np.ndarray:
        """How many suffixes come before each string."""
        low, high = np.zeros(len(strings), np.int64), np.full(len(strings), len(self.order))
        for _ in range(len(self.order).bit_length()):
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            before = self.strings(middle) < strings
            undecided = low < high
            low = np.where(undecided & before, middle + 1, low)
            high = np.where(undecided & ~before, middle, high)
        return low

    def holds(self, strings: np.ndarray) -> np.ndarray:
        """Whether each string is among the suffixes."""
        return self.strings(np.minimum(self.places(strings), len(self.order) - 1)) == strings

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Both arrays in one; they have no string in common."""
        order = np.insert(self.order, self.places(other.strings()), other.order + len(self.text))
        return SuffixArray(np.concatenate([self.text, other.text]), order, self.length)


class SuffixIndex:
    """The different strings of `length` bytes seen so far, as suffix arrays of falling size."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Add the strings that begin at `starts`; says which of them occur earlier."""
        order, differs = sort_suffixes(text, starts, self.length)
        fresh = SuffixArray(text, order[differs], self.length)
        if self.levels and len(fresh.order):
            strings = fresh.strings()
            known = np.any([level.holds(strings) for level in self.levels], axis=0)
            fresh = fresh._replace(order=fresh.order[~known])
        repeated = np.ones(len(text), bool)
        repeated[fresh.order] = False
        while self.levels and len(self.levels[-1].order) <= len(fresh.order):
            fresh = self.levels.pop().merge(fresh)
        if len(fresh.order):
            self.levels.append(fresh)
        return repeated[starts]


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove from every text the bytes covered by a `length`-byte string that also starts earlier,
    in a smaller id or before it in the same text. Matches never cross texts and are judged on the
    input. An empty table gives an empty result, and very long texts are treated as any other. See
    `remove_repeats` for the columns; symbols are bytes."""
    windows = Windows(byte_symbols, length, max(1, length // 4))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, current, before = SuffixIndex(length), None, None
        for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, len(b), BATCH_ROWS)):
            anchors, ids, starts = (c.to_numpy() for c in batch.columns[:3])
            # A row that repeats an id brings the same stretch again; it is no match of itself.
            places = list(zip(anchors.tolist(), ids.tolist(), starts.tolist(), strict=True))
            new = [p != q for p, q in zip(places, [before, *places], strict=False)]
            before = places[-1]
            parts = batch.column(3).to_pylist()
            ends = np.cumsum([0, *map(len, parts)])
            counts = np.where(new, np.maximum(0, np.diff(ends) - length + 1), 0)
            row = np.repeat(np.arange(len(ids)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            text, at = np.frombuffer(b"".join(parts), np.uint8), ends[row] + inside
            # Equal strings have equal anchors, so only the anchor that a batch ends with needs its index
            # in the next one.
            changes = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
            repeated = []
            for first, stop in pairwise(sorted({0, *changes[:1], *changes[-1:], len(ids)})):
                if anchors[first] != current:
                    index = SuffixIndex(length)
                current = anchors[stop - 1]
                mine = at[slice(*np.searchsorted(row, [first, stop]))]
                repeated.append(index.add(text[ends[first]:ends[stop]], mine - ends[first]))
            found = np.concatenate(repeated)
            yield window_runs(ids[row][found], (starts[row] + inside)[found], length)

    return remove_repeats(docs, windows, False, id_col, text_col, cut=bytes, join=b"",
                          order=["anchor", "id", "start"], compare=compare)
