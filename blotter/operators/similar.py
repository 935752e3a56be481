"""Similarity join of sets: which texts are made of nearly the same words?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The different words of a text, lower-case and without punctuation; none for NULL."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(found)


def similar_sets(rows: DataFrame, within: str, item: str, tokens: str, least: float) -> DataFrame:
    """Pairs (`within`, a, b), a < b, of items of one group whose token sets share at least the part `least`
    of all tokens that either has. Items are unique in their group; empty sets resemble nothing.

    With the group's rarest tokens listed first, two sets that are similar enough share one of their first
    few: of n tokens, those that could be missing from the other set, and one more. Only items that meet in such
    a token are compared, so frequent words don't bring everything together.
    """
    listed = rows.where(F.size(tokens) > 0).select(within, item, F.explode(tokens).alias("token"))
    frequency = listed.groupBy(within, "token").agg(F.count(F.lit(1)).alias("times"))
    ordered = (listed.join(frequency, [within, "token"]).groupBy(within, item)
               .agg(F.array_sort(F.collect_list(F.struct("times", "token")))["token"].alias("tokens")))
    # The small amount keeps rounding from raising a whole number to the next.
    shared = F.ceil(F.size("tokens") * F.lit(least) - 1e-9)
    first = F.slice("tokens", F.lit(1), (F.size("tokens") - shared + 1).cast("int"))
    keyed = ordered.select(within, item, "tokens", F.explode(first).alias("token"))
    left = keyed.select(within, "token", F.col(item).alias("a"), F.col("tokens").alias("x"))
    right = keyed.select(within, "token", F.col(item).alias("b"), F.col("tokens").alias("y"))
    small, large = F.least(F.size("x"), F.size("y")), F.greatest(F.size("x"), F.size("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (left.join(right, [within, "token"]).where((F.col("a") < F.col("b")) & (small >= large * F.lit(least) - 1e-9))
            .where(both >= (small + large - both) * F.lit(least) - 1e-9)
            .select(within, "a", "b").distinct())
