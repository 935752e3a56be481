"""Most frequent value per key, with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _winner(value: str, count: str) -> Column:
    # Smallest struct wins: most rows first, then non-NULL before NULL, then binary text order.
    return F.min(F.struct((-F.col(count)).alias("neg_rows"),
                          F.col(value).isNull().alias("is_null"),
                          F.col(value).alias("value")))


def value_profile(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per `key`: rows, variants (distinct values, NULL counted as one), the dominant value and
    its row count.

    The dominant value is the one held by the most rows; texts compare exactly, NULL competes as a
    value but loses every tie, and other ties go to the smallest value in binary order. Counting
    (key, value) pairs first lets Spark pre-aggregate before any shuffle, and the pick is an
    aggregation too, so a key with very many distinct values is still reduced map-side.
    """
    return profile_counts(df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")), key, value,
                          "_n")


def profile_counts(pairs: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """`value_profile` from (key, value, count) rows that are already counted."""
    pairs = pairs.withColumnRenamed(count, "_n") if count != "_n" else pairs
    return (pairs.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"),
                 _winner(value, "_n").alias("_w"))
            .select(F.col(key), F.col("rows"), F.col("variants"),
                    F.col("_w.value").alias("dominant"),
                    (-F.col("_w.neg_rows")).alias("dominant_rows")))


def dominant_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): the dominant `value` of each non-NULL `key`, as `value_profile` picks it."""
    return (value_profile(df.where(F.col(key).isNotNull()), key, value)
            .select(F.col(key), F.col("dominant").alias(value)))
