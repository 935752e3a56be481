"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector by several random projections cut into intervals of equal width. A query
looks into its own bucket and into the perturbed buckets that are likeliest to hold neighbours: those
whose borders lie closest to the query's projections. Candidates of all tables are ranked by their
exact distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import store

# Points that are searched together in one step of a task.
BLOCK_ROWS = 20_000
BLOCK_SCHEMA = "block long, is_query boolean, id long, vector array<{}>, buckets array<long>"


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = 10, projections: int = 6,
                       probes: int = 300, width: float = 1.2, seed: int = 7) -> DataFrame:
    """The `k` nearest of the rows found for each row that `is_query` marks: query_id, rank (from
    1), the neighbour's id, and score, the Euclidean distance in double precision.

    Equal distances go to the smaller id; a row is no neighbour of itself. `width` is the length of
    a projection's interval relative to the root mean square norm of all vectors. More `tables` or
    `probes` raise recall and cost. A query that finds fewer than `k` rows is compared with all.
    Rows without an id, and vectors that are NULL, zero, of another length than most, or hold NULL
    or non-finite components take no part. Ids should be unique; equal rows of one id count once.
    """
    v = F.col(f"`{vector_col}`")
    usable = (v.isNotNull() & F.col(f"`{id_col}`").isNotNull()
              & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.where(usable).select(F.col(f"`{id_col}`").cast("long").alias("id"),
                                        v.alias("vector"), F.coalesce(is_query, F.lit(False))
                                        .alias("is_query"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length, norm, n = rows.agg(F.mode(F.size("vector"), True), F.sqrt(F.avg(square)),
                               F.count(F.lit(1))).first()
    rows = rows.where(F.size("vector") == F.lit(length))
    hashing = _Hashing(length or 1, norm or 1.0, tables, projections, probes, width, seed)
    found = store(_search(rows, hashing, -(-n * tables // BLOCK_ROWS) or 1, k), "neighbours")
    counts = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"))
    short = (rows.where("is_query").join(counts, F.col("id") == F.col("query_id"), "left")
             .where(F.coalesce("found", F.lit(0)) < min(k, n - 1)).select("id").distinct())
    if not short.isEmpty():
        short = store(short.withColumnRenamed("id", "short_id"), "queries")
        again = rows.join(short, F.col("id") == F.col("short_id"), "left").withColumn(
            "is_query", F.col("short_id").isNotNull()).select("id", "vector", "is_query")
        rest = _search(again, None, 1, k)
        found = found.join(short, F.col("query_id") == F.col("short_id"), "left_anti").unionByName(rest)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


class _Hashing:
    """Random projections, and the perturbations a query may try."""

    def __init__(self, length, norm, tables, projections, probes, width, seed):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(tables, length, projections)) / (norm * width)
        self.shifts = rng.uniform(size=(tables, projections))
        self.mix = rng.integers(1, 1 << 62, size=(tables, projections)) | 1
        # A perturbation moves some projections to the interval below (first half) or above.
        sets = [s for n in range(min(4, projections) + 1) for s in combinations(range(2 * projections), n)
                if len({i % projections for i in s}) == n]
        self.moved = np.array([[i in s for i in range(2 * projections)] for s in sets], float)
        self.offsets = self.moved[:, projections:] - self.moved[:, :projections]
        self.probes = min(probes, len(sets))

    def buckets(self, vectors: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each row, the buckets it lies in (a point) or visits (a query)."""
        own, visited = [], []
        for a, b, mix in zip(self.directions, self.shifts, self.mix, strict=True):
            place = vectors @ a + b
            cell = np.floor(place)
            own.append(cell.astype(np.int64) @ mix)
            inside = (place - cell)[queries]
            # Success falls with the sum of squared distances to the borders that are crossed.
            cost = np.hstack([inside, 1 - inside]) ** 2 @ self.moved.T
            best = np.argpartition(cost, self.probes - 1, axis=1)[:, :self.probes]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(cost, best, 1), axis=1), 1)
            visited.append((cell[queries][:, None] + self.offsets[best]).astype(np.int64) @ mix)
        return np.column_stack(own), np.hstack(visited) if len(queries) else np.empty((0, 0), np.int64)


def _search(rows: DataFrame, hashing: _Hashing | None, slots: int, k: int) -> DataFrame:
    """The best `k` of each query's candidates: points that share a bucket with it, or all points
    without `hashing`.

    Buckets are dealt to `slots`, and slots with many points are split into pages, so a bucket that
    holds a third of all points is searched by many tasks. A query goes once to each page of the
    slots it visits and brings back at most `k` rows from it.
    """
    element = rows.schema["vector"].dataType.elementType.simpleString()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0), _matrix(batch.column(1))
            queries = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            if hashing is None:
                own, visited = np.zeros((len(vectors), 1), np.int64), np.zeros((len(queries), 1), np.int64)
            else:
                own, visited = hashing.buckets(vectors.astype(float), queries)
            row = np.repeat(np.arange(len(vectors)), own.shape[1])
            single = pa.ListArray.from_arrays(np.arange(own.size + 1, dtype=np.int32), own.ravel())
            yield _blocks(row, own.ravel() % slots, single, ids, batch.column(1), False)
            for q, buckets in zip(queries, visited, strict=True):
                slot = buckets % slots
                lists = pa.array([buckets[slot == s] for s in np.unique(slot)], pa.list_(pa.int64()))
                yield _blocks(np.full(len(lists), q), np.unique(slot), lists, ids, batch.column(1), True)

    dealt = store(rows.select("id", "vector", "is_query").mapInArrow(
        deal, BLOCK_SCHEMA.format(element)), "buckets")
    pages = (dealt.where("NOT is_query").groupBy("block")
             .agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("pages")))
    page = F.when(F.col("is_query"), F.sequence(F.lit(0), F.col("pages") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("pages")).cast("int")))
    blocks = (dealt.join(pages, "block").withColumn("page", F.explode(page))
              .withColumn("block", F.xxhash64("block", "page"))
              .repartition("block").sortWithinPartitions("block", "is_query")
              .select("block", "is_query", "id", "vector", "buckets"))
    best = blocks.mapInArrow(lambda batches: _rank(batches, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _blocks(rows, slots, buckets, ids, vectors, is_query: bool) -> pa.RecordBatch:
    take = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(slots, pa.int64()), pa.array(np.full(len(rows), is_query)), ids.take(take),
         vectors.take(take), buckets],
        ["block", "is_query", "id", "vector", "buckets"])


def _rank(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block, points before queries: gather a block's points, then answer its
    queries one after the other."""
    block, parts, points = None, [], None
    for batch in batches:
        keys, asks = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:2])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, stop in zip(chain([0], cuts), chain(cuts, [len(keys)]), strict=True):
            if stop == start:
                continue
            part = batch.slice(start, stop - start)
            ids, vectors = part.column(2).to_numpy(), _matrix(part.column(3)).astype(float)
            if keys[start] != block:
                block, parts, points = keys[start], [], None
            if not asks[start]:
                parts.append((ids, vectors, part.column(4).flatten().to_numpy()))
                continue
            if points is None and parts:
                points = [np.concatenate(c) for c in zip(*parts, strict=True)]
            if points is None:
                continue
            for query, vector, buckets in zip(ids, vectors, part.column(4), strict=True):
                near = np.flatnonzero(np.isin(points[2], buckets.values.to_numpy())
                                      & (points[0] != query))
                # A point may sit in several visited buckets; count it once.
                near = near[np.unique(points[0][near], return_index=True)[1]]
                score = np.sqrt(((points[1][near] - vector) ** 2).sum(axis=1))
                if len(near) > k:
                    close = score <= np.partition(score, k - 1)[k - 1]
                    near, score = near[close], score[close]
                first = np.lexsort((points[0][near], score))[:k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), query)), pa.array(points[0][near[first]]),
                     pa.array(score[first])], ["query_id", "id", "score"])
