"""Byte-level BPE: texts to token ids and back, with the merging done by recursive SQL.

Spark splits every text into pieces with the tokenizer's split pattern. Inside each task DuckDB
then works on the distinct pieces only: rows of (piece, position, token) are joined with the table
of possible merges, the leftmost pair of smallest rank in each piece is contracted, and the query
recurses until no piece changes. Decoding joins ids with the vocabulary and concatenates the
tokens' bytes in order, again once per distinct run of ids. Both are narrow: nothing is shuffled,
and a lost task is simply run again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it; Java's own \s covers ASCII only.
SPACE = (r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
         r"\x{3000}")
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# The recursive query rewrites a piece at every merge, which is quadratic in its length. Longer
# pieces (unbroken runs of one character class) are merged through a heap; the ids are the same.
LONG_PIECE = 256
# Rows of one Arrow batch are handled in groups of about this many bytes of text.
GROUP_BYTES = 14 << 20
# The recursive query keeps every round of merges until it ends, so it takes a group's distinct pieces
# in parts of about this many bytes.
MERGE_BYTES = 512 << 10

# Positions stay gapless, so neighbours meet in an equi-join. `choice` packs rank and position, so
# its minimum is the leftmost pair of smallest rank; a piece without such a pair is done.
MERGE_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, pos, token, false AS done FROM start
    UNION ALL
    (WITH best AS (
        SELECT a.piece, min((m.merged::BIGINT << 20) | a.pos) AS choice
        FROM state a
        JOIN state b ON b.piece = a.piece AND b.pos = a.pos + 1
        JOIN merges m ON m.pair = (a.token::BIGINT << 32) | b.token
        WHERE NOT a.done
        GROUP BY a.piece)
     SELECT s.piece,
            CASE WHEN s.pos > (choice & 1048575) THEN s.pos - 1 ELSE s.pos END,
            CASE WHEN s.pos = (choice & 1048575) THEN (choice >> 20)::INTEGER ELSE s.token END,
            choice IS NULL
     FROM state s LEFT JOIN best USING (piece)
     WHERE NOT s.done AND (choice IS NULL OR s.pos <> (choice & 1048575) + 1))
)
SELECT piece, token FROM state WHERE done ORDER BY piece, pos
"""

# Token bytes are kept as text with one character per byte, which string_agg can join in order.
DECODE_SQL = """
SELECT coalesce(string_agg(v.bytes, '' ORDER BY r.pos), '') AS bytes
FROM runs r LEFT JOIN vocabulary v USING (token)
GROUP BY r.run ORDER BY r.run
"""


class Vocabulary(NamedTuple):
    """A tokenizer's tokens by id, and the id that each mergeable pair of ids becomes."""

    tokens: list[bytes | None]
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (base64 token and rank per line) on the driver; the executors need no copy of it.
    Its size is the tokenizer's, whatever the data."""
    with open(path, encoding="ascii") as lines:
        rows = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    pairs, merged = [], []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append(left << 32 | right)
                merged.append(rank)
    return Vocabulary(tokens, np.array(pairs, np.int64), np.array(merged, np.int32))


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """Replace `text_col` by `ids_col`: the text's token ids as packed little-endian unsigned
    32-bit integers, the form training loaders map into memory.

    NULL and empty texts give no ids. Other columns and repeated rows pass unchanged; a column
    already named `ids_col` is replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    pieces = F.regexp_extract_all(F.coalesce(F.col(f"`{text_col}`"), F.lit("")),
                                  F.lit(SPLIT_PATTERN), F.lit(0))
    split = docs.select(*[f"`{c}`" for c in others], pieces.alias(ids_col))
    schema = split.withColumn(ids_col, F.lit(b"")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = _connect()
        con.register("merge_rows", pa.table({"pair": vocabulary.pairs, "merged": vocabulary.merged}))
        con.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        single = np.zeros(256, np.int32)
        for token_id, token in enumerate(vocabulary.tokens):
            if token is not None and len(token) == 1:
                single[token[0]] = token_id
        merges = dict(zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist(), strict=True))
        for batch in _groups(batches):
            lists = batch.column(len(others))
            words = lists.flatten().dictionary_encode()
            distinct = pa.concat_arrays([_merge(con, part, single, merges)
                                         for part in _parts(words.dictionary)])
            tokens = distinct.take(words.indices)
            ends = tokens.offsets.to_numpy()[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            yield _with_binary(batch, ends, tokens.values, ids_col)

    return split.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add `bytes_col`: the bytes that the packed ids of `ids_col` stand for (NULL: none). An id
    that the vocabulary lacks stands for no bytes."""
    others = [c for c in docs.columns if c != bytes_col]
    rows = docs.select(*[f"`{c}`" for c in others],
                       F.coalesce(F.col(f"`{ids_col}`"), F.lit(b"")).alias(bytes_col))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = _connect()
        known = [(i, t.decode("latin-1")) for i, t in enumerate(vocabulary.tokens) if t is not None]
        con.register("token_rows", pa.table({"token": pa.array([i for i, _ in known], pa.int32()),
                                             "bytes": pa.array([t for _, t in known])}))
        con.execute("CREATE TABLE vocabulary AS SELECT * FROM token_rows")
        # Ids are cut into runs before each token that starts with a space: runs are mostly words,
        # so few distinct ones are left to decode.
        opens = np.zeros(len(vocabulary.tokens) + 1, bool)
        opens[[i for i, t in known if t.startswith(" ")]] = True
        for batch in _groups(batches):
            packed = batch.column(len(others))
            width = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:][:len(packed) + 1]
            data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[width[0]:width[-1]]
            ids, docs_at = data.view(np.int32), (width - width[0]) // 4
            cuts = opens[np.clip(ids, 0, len(opens) - 1)]
            cuts[docs_at[docs_at < len(ids)]] = True
            at = np.append(np.flatnonzero(cuts), len(ids)).astype(np.int32)
            runs = _binary(at * 4, ids).dictionary_encode()
            text = _decode_runs(con, runs.dictionary).take(runs.indices)
            ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:][:len(text) + 1]
            ends = ends[np.searchsorted(at, docs_at)]
            yield _with_binary(batch, ends, text.buffers()[2], bytes_col)

    return rows.mapInArrow(run, rows.schema)


def _connect() -> duckdb.DuckDBPyConnection:
    """One thread and a small memory limit: each task has one core of a shared executor."""
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Even slices of the batches of about GROUP_BYTES, one row at least."""
    for batch in batches:
        step = max(1, -(-batch.num_rows // max(1, round(batch.nbytes / GROUP_BYTES))))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _parts(pieces: pa.Array) -> Iterator[pa.Array]:
    """Slices of the pieces of about MERGE_BYTES, one at least."""
    step = max(1, len(pieces) * MERGE_BYTES // max(1, pieces.nbytes))
    for start in range(0, max(1, len(pieces)), step):
        yield pieces.slice(start, step)


def _binary(offsets: np.ndarray, data) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
                                  pa.py_buffer(data)])


def _with_binary(batch: pa.RecordBatch, ends: np.ndarray, values, name: str) -> pa.RecordBatch:
    """The batch with its last column replaced by byte strings that end at `ends`."""
    if isinstance(values, pa.Array):
        column = _binary(ends * 4, np.ascontiguousarray(values.to_numpy()))
    else:
        column = _binary(ends, values or b"")
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column],
                                      [*batch.schema.names[:-1], name])


def _merge(con, pieces: pa.Array, single: np.ndarray, merges: dict[int, int]) -> pa.ListArray:
    """The token ids of each distinct piece."""
    raw = pieces.cast(pa.binary())
    ends = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:][:len(raw) + 1]
    sizes = np.diff(ends)
    piece = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]] if len(raw) else piece
    token = single[data]
    short = (sizes <= LONG_PIECE)[piece]
    pos = np.arange(len(piece), dtype=np.int32) - np.repeat(ends[:-1] - ends[0], sizes)
    con.register("start", pa.table({"piece": piece[short], "pos": pos[short].astype(np.int32),
                                    "token": token[short]}))
    done = con.sql(MERGE_SQL).to_arrow_table()
    con.unregister("start")
    owner, ids = done["piece"].to_numpy(), done["token"].to_numpy()
    if long := np.flatnonzero(sizes > LONG_PIECE).tolist():
        merged = [_merge_long(token[ends[i] - ends[0]:ends[i + 1] - ends[0]].tolist(), merges)
                  for i in long]
        owner = np.concatenate([owner, np.repeat(np.array(long, np.int32), [*map(len, merged)])])
        ids = np.concatenate([ids, *(np.array(m, np.int32) for m in merged)])
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
    starts = np.searchsorted(owner, np.arange(len(raw) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.array(ids, pa.int32()))


def _merge_long(tokens: list[int], merges: dict[int, int]) -> list[int]:
    """Contract the leftmost pair of smallest rank until none is left, with a heap of pairs."""
    after = [*range(1, len(tokens)), -1]
    before = [*range(-1, len(tokens) - 1)]

    def pair(i: int) -> tuple[int, int, int, int] | None:
        j = after[i]
        rank = merges.get(tokens[i] << 32 | tokens[j]) if j >= 0 else None
        return None if rank is None else (rank, i, tokens[i], tokens[j])

    heap = [p for i in range(len(tokens)) if (p := pair(i))]
    heapify(heap)
    while heap:
        rank, i, left, right = heappop(heap)
        j = after[i]
        if j < 0 or tokens[i] != left or tokens[j] != right:
            continue  # one of its tokens has been merged meanwhile
        tokens[i], tokens[j], after[i] = rank, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heappush(heap, p)
    return [t for t in tokens if t >= 0]


def _decode_runs(con, runs: pa.Array) -> pa.Array:
    """The bytes of each distinct run of packed ids."""
    ends = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset:][:len(runs) + 1] // 4
    sizes = np.diff(ends)
    ids = np.frombuffer(runs.buffers()[2] or b"", np.int32)[ends[0]:ends[-1]] if len(runs) else ends[:0]
    run = np.repeat(np.arange(len(runs), dtype=np.int32), sizes)
    con.register("runs", pa.table({"run": run, "pos": np.arange(len(run), dtype=np.int32),
                                   "token": ids}))
    text = con.sql(DECODE_SQL).to_arrow_table()
    con.unregister("runs")
    return pa.array([t.encode("latin-1") for t in text["bytes"].to_pylist()], pa.binary())
