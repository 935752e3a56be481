"""A Merkle manifest: one digest that vouches for every row, and a proof of membership for each.

Rows are the leaves of one hash tree per group, and the groups' roots those of a tree above. Every node
is labelled with the interval of leaf ranks that it covers. Nodes are stored in blocks of a few levels;
a row finds its ancestors by joining the block whose interval holds its rank, and its siblings are
the nodes inside the parent's interval but outside its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.numbering import number_rows
from blotter.llm.storage import store

FAN_OUT = 3
# Levels above its lowest nodes that a block holds: it then has at most 81 + 27 + 9 + 3 + 1 nodes.
BLOCK_LEVELS = 4
BLOCK_WIDTH = FAN_OUT ** BLOCK_LEVELS


def row_digest(*values: Column) -> Column:
    """Hexadecimal SHA-256 of the values, each written as its length in bytes, a colon and the value,
    or as a dash if NULL. Different rows are therefore never written alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def membership_proofs(rows: DataFrame, digest_col: str = "digest", id_col: str = "doc_id",
                      group_col: str = "source") -> DataFrame:
    """One row per row of `rows`: `document` (the row itself), subroot (its group's digest), root (that
    of the table) and path, the siblings' digests from the leaf up to the root: `left` and `right` of
    the node that they vouch for, each joined in order.

    Leaves are ordered by id, then digest; groups by name in byte order. NULL comes first in both, and
    NULL groups are one group. Rows that repeat an id, or a whole row, are leaves of their own. A group
    of one row has the row's digest as its root. An empty table has no rows and no root. `rows` are
    sorted and shuffled, so give only the columns that are needed, not long texts; their names are free.
    """
    leaves = number_rows(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("document"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{group_col}`").alias("tree"), F.col(f"`{digest_col}`").alias("digest")), "tree", ["id", "digest"])
    groups = _grow(leaves)
    subroots = _roots(groups).select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    tops = number_rows(subroots, "tree", ["name"])
    table = _grow(tops)
    start = _roots(table).select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                 F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    above = _descend(tops, table, start).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"),
                                                "root", "path")
    return _descend(leaves, groups, store(above, "subroots")).select("document", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


class Band(NamedTuple):
    """Blocks of the nodes between two levels; `width` is the number of leaves under a lowest node."""

    blocks: DataFrame
    width: int


def _grow(leaves: DataFrame) -> list[Band]:
    """The trees over `leaves` (tree, place, total, digest), lowest band first. Each band has a block for
    every 81 of the one below, so they soon shrink to one block per tree."""
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes = leaves.select("tree", "total", F.col("place").alias("low"), (F.col("place") + 1).alias("high"), "digest")
    bands, width = [], 1
    while True:
        blocks = store(_blocks(nodes, width), "blocks")
        bands.append(Band(blocks, width))
        width *= BLOCK_WIDTH
        if width >= most:
            return bands
        top = F.element_at(F.element_at("levels", -1), 1)
        nodes = blocks.where(F.col("total") > width).select("tree", "total", "low", "high", top["digest"].alias("digest"))


def _blocks(nodes: DataFrame, width: int) -> DataFrame:
    """One row per block: tree, total, low and high (the ranks it covers), and its nodes by level. A tree
    ends at the level where one node covers all its leaves."""

    def parents(below: Column) -> Column:
        def parent(first: Column) -> Column:
            run = F.slice(below, first, F.lit(FAN_OUT))
            return F.struct(F.element_at(run, 1)["low"].alias("low"), F.element_at(run, -1)["high"].alias("high"),
                            F.sha2(F.array_join(run["digest"], ""), 256).alias("digest"))
        return F.transform(F.sequence(F.lit(1), F.size(below), F.lit(FAN_OUT)), parent)

    lowest = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    widths = F.array(*[F.lit(width * FAN_OUT ** level) for level in range(BLOCK_LEVELS)])
    levels = F.aggregate(F.filter(widths, lambda w: w < F.col("total")), F.array("lowest"),
                         lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    return (nodes.groupBy("tree", "total", F.expr(f"low div {width * BLOCK_WIDTH}").alias("block"))
            .agg(lowest.alias("lowest"), F.min("low").alias("low"), F.max("high").alias("high"))
            .select("tree", "total", "block", "low", "high", levels.alias("levels")))


def _roots(bands: list[Band]) -> DataFrame:
    """The root of each tree: tree, digest."""
    roots = None
    for blocks, width in bands:
        found = _finished(blocks, width).select("tree", F.element_at(F.element_at("levels", -1), 1)["digest"].alias("digest"))
        roots = found if roots is None else roots.union(found)
    return store(roots, "roots")


def _finished(blocks: DataFrame, width: int) -> DataFrame:
    """Blocks that hold a root: each is the only one of its tree."""
    return blocks.where(F.col("total") <= width * BLOCK_WIDTH)


def _descend(leaves: DataFrame, bands: list[Band], above: DataFrame) -> DataFrame:
    """`leaves` with the root and path that their tree has in `above` (tree, subroot, root, path), and the
    steps inside the tree before it."""
    higher, higher_width = None, 0
    for blocks, width in reversed(bands):
        tops = _finished(blocks, width).join(
            above.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        if higher is not None:
            rest = blocks.where(F.col("total") > width * BLOCK_WIDTH)
            tops = tops.unionByName(_inside(rest, higher, higher_width))
        higher, higher_width = store(tops, "paths") if width > 1 else tops, width
    return _inside(leaves.withColumn("low", F.col("place")), higher, higher_width)


def _inside(rows: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Give every row the block whose interval holds its rank `low`, and the path that follows."""
    held = blocks.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), F.col("low").alias("_low"),
                         F.col("high").alias("_high"), F.col("levels").alias("_levels"), "subroot", "root",
                         F.col("path").alias("_path"))
    inside = (F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"low div {width * BLOCK_WIDTH}") == F.col("_block"))
              & (F.col("low") >= F.col("_low")) & (F.col("low") < F.col("_high")))

    def step(nodes: Column, level: Column) -> Column:
        spans = F.array(*[F.lit(width * FAN_OUT ** (n + 1)) for n in range(BLOCK_LEVELS)])
        parent = F.floor((F.col("low") - F.col("_low")) / F.element_at(spans, level + 1)).cast("int")
        run = F.slice(nodes, parent * FAN_OUT + 1, F.lit(FAN_OUT))
        left = F.filter(run, lambda node: node["high"] <= F.col("low"))
        right = F.filter(run, lambda node: node["low"] > F.col("low"))
        return F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))

    below_top = F.slice("_levels", F.lit(1), F.size("_levels") - 1)
    path = F.concat(F.transform(below_top, step), "_path")
    return rows.join(held, inside).select(*rows.columns, "subroot", "root", path.alias("path"))
