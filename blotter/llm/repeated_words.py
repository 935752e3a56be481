"""Word sequences that occur in an earlier document, found with suffix trees of parts of the corpus.

Suffixes are split into groups that fit into memory. A group's tree is grown from the root, one word
at a time: the suffixes below a node are divided by their next word, and a node that only one suffix
reaches is a leaf and is dropped. The nodes left at the required depth are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.repeats import MOST_RIVALS, Windows, remove_repeats, window_runs, word_symbols

# Stretches whose suffixes make up one tree.
GROUP_ROWS = 20_000


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow the tree of `suffixes` (positions in `words`) down to `depth` words. Returns the suffixes
    that share a node there with another one, and the number of each one's node."""
    node = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        order = np.lexsort((words[suffixes + level], node))
        suffixes, node = suffixes[order], node[order]
        word = words[suffixes + level]
        opens = np.append(True, (node[1:] != node[:-1]) | (word[1:] != word[:-1]))[:len(node)]
        node = np.cumsum(opens) - 1
        inner = np.bincount(node)[node] > 1 if len(node) else opens
        suffixes, node = suffixes[inner], node[inner]
    return suffixes, node


def remove_repeated_words(docs: DataFrame, length: int = 13, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove from every text the words covered by a sequence of `length` words that also occurs in a
    text of smaller id. Sequences are judged on the input. See `remove_repeats` for the columns;
    symbols are words, and what is left is joined by single spaces."""
    windows = Windows(word_symbols, length, max(1, (length - 1) // 2))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, starts = (np.concatenate([b.column(k).to_numpy() for b in group]) for k in (1, 2))
            parts = [word_symbols(t.as_py()) for b in group for t in b.column(3)]
            sizes = np.array([len(p) for p in parts])
            counts = np.maximum(0, sizes - length + 1)
            row = np.repeat(np.arange(len(ids)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at, node = deep_nodes(np.concatenate(parts), (np.cumsum(sizes) - sizes)[row] + inside, length)
            owner = np.searchsorted(np.cumsum(sizes), at, "right")
            start = starts[owner] + at - (np.cumsum(sizes) - sizes)[owner]
            earliest = np.full(int(node.max(initial=-1)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, node, ids[owner])
            later = ids[owner] > earliest[node]
            yield window_runs(ids[owner][later], start[later], length)

    return remove_repeats(docs, windows, True, id_col, text_col, cut=bytes.split, join=b" ",
                          order=["anchor", "id", "start"], compare=compare)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by anchor in groups of bounded size, each anchor in one of them. Only an anchor that
    stands for a single window may hold more; its later rows then meet its first row, the earliest."""
    group, rows = [], 0
    for batch in batches:
        group.append(batch)
        rows += len(batch)
        if rows < GROUP_ROWS:
            continue
        anchors = batch.column(0).to_numpy()
        border = int(np.searchsorted(anchors, anchors[-1]))
        if border:
            yield [*group[:-1], batch.slice(0, border)]
            group = [batch.slice(border)]
        elif rows >= 2 * MOST_RIVALS + GROUP_ROWS:
            yield group
            whole = pa.Table.from_batches(group)
            first = int(np.searchsorted(whole.column(0).to_numpy(), anchors[-1]))
            group = whole.slice(first, 1).to_batches()
        rows = sum(map(len, group))
    if rows:
        yield group
