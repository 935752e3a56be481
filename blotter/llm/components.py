"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), root being the smallest node it reaches.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest, which
    needs about log(n) rounds even for long chains. A node with very many neighbours costs one
    aggregated row per task and a join that Spark can split. Rounds are stored in the shared folder,
    so a lost executor repeats one round at most. Links of a node to itself or to NULL are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = store(links.where(F.col("a") != F.col("b"))
                  .select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(least, "a")
                  .select(F.col("node").alias("a"), F.col("root").alias("b")))
        # A node whose only neighbours are smaller keeps its link to the smallest of them.
        larger = larger.unionByName(least.where("root < a").select("a", F.col("root").alias("b")))
        larger = store(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = (larger.join(least, "a").where("b != root")
                   .select(F.col("b").alias("a"), F.col("root").alias("b")))
        smaller = smaller.unionByName(least.select("a", F.col("root").alias("b")))
        edges, before = store(smaller.where("a != b").distinct(), "links"), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
