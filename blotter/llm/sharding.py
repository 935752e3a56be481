"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hashes. A row belongs to the first point
clockwise of its key's hash. A shard that is full passes its further rows on clockwise, so all
shards end up equally full, and only the overflow leaves the place its key alone would give it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.columns import order_of

RING_BITS = 32
# The ring is also cut into equal cells, so that a key finds its point by an equi-join.
CELL_BITS = 13


def assign_shards(rows: DataFrame, shards: int, key_col: str = "doc_id",
                  points_per_shard: int = 256) -> DataFrame:
    """Add shard (0 to `shards` - 1) and slot (0, 1, ... within the shard). Row counts of the
    shards differ by one at most.

    The result depends on the keys and the number of shards alone. Keys should be nearly unique:
    rows of equal keys (NULL is a key too) lie side by side on the ring and are ordered by the
    other columns. Columns of `rows` named shard or slot are replaced. An empty table stays empty.
    The ring has shards * points_per_shard points whatever the data, so its tables are small
    enough to broadcast.
    """
    spark = rows.sparkSession
    nodes = _virtual_nodes(spark, shards, points_per_shard)
    ring = F.broadcast(_cells(spark, [position for position, _ in nodes]))
    place = F.shiftrightunsigned(F.xxhash64("key"), 64 - RING_BITS)

    def on_ring(df: DataFrame) -> DataFrame:
        cell = F.shiftright(F.col("place"), RING_BITS - CELL_BITS).cast("int")
        return (df.withColumn("place", place)
                .join(ring, (cell == ring["cell"]) & (F.col("place") >= ring["from"])
                      & (F.col("place") < ring["to"]))
                .drop("cell", "from", "to"))

    key = F.col(f"`{key_col}`").alias("key")
    counts = dict(on_ring(rows.select(key)).groupBy("node").count().collect())
    spans = _fill(counts, [shard for _, shard in nodes], shards)
    taken = F.broadcast(spark.createDataFrame(
        spans, "at int, low long, high long, shard int, first_slot long"))

    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("node").orderBy("place", *order_of(rows, kept, "row"))
    numbered = (on_ring(rows.select(key, F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")))
                .withColumn("rank", F.row_number().over(order).cast("long") - 1))
    return (numbered.join(taken, (F.col("node") == F.col("at")) & (F.col("rank") >= F.col("low"))
                          & (F.col("rank") < F.col("high")))
            .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot")))


def _virtual_nodes(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise."""
    node = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "point"), 64 - RING_BITS)
    grid = spark.range(shards * points).select((F.col("id") % shards).cast("int").alias("shard"),
                                               F.floor(F.col("id") / shards).alias("point"))
    return sorted((r.position, r.shard) for r in grid.select(node.alias("position"), "shard").collect())


def _cells(spark: SparkSession, positions: Sequence[int]) -> DataFrame:
    """The arcs that end at each node, cut at cell borders: cell, from, to (exclusive), node."""
    width, arcs, start = 1 << (RING_BITS - CELL_BITS), [], 0
    ends = [*((p + 1, n) for n, p in enumerate(positions)), (1 << RING_BITS, 0)]
    for end, node in ends:  # past the last node, the ring begins again at the first
        while start < end:
            stop = min(end, (start // width + 1) * width)
            arcs.append((start // width, start, stop, node))
            start = stop
    return spark.createDataFrame(arcs, "cell int, from long, to long, node int")


def _fill(counts: dict[int, int], owners: Sequence[int], shards: int) -> list[tuple]:
    """Pour the nodes' row counts into the shards: (node, first rank, rank after the last, shard,
    first slot). What a full shard cannot take moves to the next node clockwise."""
    total = sum(counts.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    slots, spans = [0] * shards, []
    waiting = [(node, 0, n) for node, n in sorted(counts.items())]
    step = 0
    while waiting:
        moving = []
        for node, low, high in waiting:
            shard = owners[(node + step) % len(owners)]
            n = min(free[shard], high - low)
            if n:
                spans.append((node, low, low + n, shard, slots[shard]))
                free[shard] -= n
                slots[shard] += n
            if low + n < high:
                moving.append((node, low + n, high))
        waiting, step = moving, step + 1
    return spans
