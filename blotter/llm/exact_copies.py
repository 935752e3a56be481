"""Exact deduplication: texts that are equal up to white space keep the row of smallest id.

Texts are grouped by a 128-bit hash and, inside a hash, by their bytes, so two texts that share a
hash are never taken for copies. Spark aggregates before it shuffles, so a text that fills a third
of the table leaves each task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import normal_text


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, keep_id (the smallest id with an equal text), group_size,
    kept, and text_sha256 of the normalised text.

    NULL texts count as empty and equal each other. A NULL id is never the smallest unless the
    whole group has none, and is then kept. Rows that repeat an id with the same text share its
    fate. Only hashes are shuffled for the rows themselves; each text is shuffled once per task
    that holds it, for the comparison of bytes.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), normal_text(text_col).alias("body"))
    digests = [F.unhex(F.md5("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")]
    groups = (rows.select(id_col, "body", digests[0]).groupBy("content_hash", "body")
              .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("keep_id", "group_size", *digests))
    kept = F.col(id_col).eqNullSafe(F.col("keep_id"))
    return (rows.select(id_col, *digests).join(groups, ["content_hash", "text_sha256"])
            .select(id_col, "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with exactly one row for each distinct normalised text: the one of smallest id (NULL
    ids last), unchanged in all its columns. Of rows that repeat that id, one stays."""
    first = F.min_by("row", F.struct(F.col("id").isNull(), F.col("id")))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{id_col}`").alias("id"), normal_text(text_col).alias("body"))
            .withColumn("content_hash", F.unhex(F.md5("body")))
            .groupBy("content_hash", "body").agg(first.alias("row")).select("row.*"))
