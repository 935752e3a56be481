"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Most repeated keys that are sent to every task, as one number each.
REPEATED_MAX = 5_000_000


def first_by_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per `key`: the row that sorts first by `order_by`, then by its other columns.

    Written as an aggregation of one struct per key rather than a window, so that Spark reduces
    each key to one row per input partition before the shuffle; a key holding a large share of
    the rows therefore never lands whole in one task. The columns come out in input order.
    """
    key = list(key)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in key and c not in order_by]
    picked = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    return (df.groupBy(*key).agg(picked)
            .select(*[F.col(c) for c in key], *[F.col(f"_first.{c}").alias(c)
                                                 for c in order_by + rest])
            .select(*df.columns))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Hashes (column `_key`) of the keys that several rows share, to be broadcast; None where they are too
    many for that. Only the keys are read and shuffled. Keys that share a hash count as repeated."""
    shared_dir(df.sparkSession)  # found once, then used by several joins
    found = (df.groupBy(F.xxhash64(*key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
             .where("_rows > 1").select("_key").checkpoint())
    return F.broadcast(found) if found.count() <= REPEATED_MAX else None


def with_keys(df: DataFrame, key: Sequence[str], hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose key is among those of `repeated_keys`, or with `left_anti` all others."""
    return df.join(hashes, F.xxhash64(*key) == F.col("_key"), how)


def first_of_repeated(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The rows of `first_by_key`, for large tables with wide rows.

    Looks for the repeated keys first. Only their rows are sorted and shuffled; a row with a key of its own
    stays where it is read.
    """
    repeated = repeated_keys(df, key)
    if repeated is None:
        return first_by_key(df, key, order_by)
    several = first_by_key(with_keys(df, key, repeated), key, order_by)
    return with_keys(df, key, repeated, "left_anti").unionByName(several)


def distinct_versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct `key`, for inputs where rows sharing the key are identical copies."""
    return first_of_repeated(df, key, [])
