"""Surrogate keys and unknown members for dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.dedupe import first_by_key, first_of_repeated


def assign_surrogate_keys(members: DataFrame, key: str, order_by: Sequence[Column],
                          offset: Column | int = 0, distributed: bool = False) -> DataFrame:
    """Number the rows offset+1, offset+2, ... in `order_by` order into column `key` (first).

    By default one sorted window numbers the rows, which suits dimensions of thousands of
    members. With `distributed`, the members are range-partitioned on `order_by` and
    checkpointed (so partition ids are fixed), numbered within each partition, and shifted by
    the sizes of the partitions before them; no task then holds more than one range. Both give
    the same keys when `order_by` is unique.
    """
    off = F.lit(offset) if isinstance(offset, int) else offset
    if not distributed:
        rn = F.row_number().over(Window.orderBy(*order_by))
        return members.select((rn + off).cast("int").alias(key), *members.columns)
    ranged = members.repartitionByRange(*order_by).checkpoint()
    placed = ranged.withColumn("_part", F.spark_partition_id())
    local = placed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    # One row per partition, so this window and the broadcast below are bounded by the
    # partition count, not by the data.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                          .alias("_start"))
    keyed = local.join(F.broadcast(starts), "_part")
    return keyed.select((F.col("_start") + F.col("_pos") + off).cast("int").alias(key),
                        *members.columns)


def max_key(dim: DataFrame, key: str) -> Column:
    """The dimension's largest key as a scalar subquery, 0 when it is empty."""
    return F.coalesce(dim.select(F.max(key)).scalar(), F.lit(0))


def key_with_unknown_member(members: DataFrame, key: str, natural_key: str, member: dict,
                            order_by: Sequence[Column], distributed: bool = False) -> DataFrame:
    """Number `members` in `order_by` order, then append the unknown `member` with the next key
    unless the data already holds its natural key (the data member then keeps its attributes).

    The sentinel is unioned in with a flag and dropped per natural key in favour of a data row,
    so the members' plan is evaluated once.
    """
    spark = members.sparkSession
    row = spark.createDataFrame([tuple(member[c] for c in members.columns)], members.schema)
    flagged = (members.withColumn("_sentinel", F.lit(0))
               .unionByName(row.withColumn("_sentinel", F.lit(1))))
    one_each = first_by_key(flagged, [natural_key], ["_sentinel"])
    return assign_surrogate_keys(one_each, key, [F.asc("_sentinel"), *order_by],
                                 distributed=distributed).drop("_sentinel")


def absent_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str],
                small_incoming: bool = False) -> DataFrame:
    """Rows of `incoming` whose key is not in `existing`, compared null-safely (two NULLs match),
    so loading the same rows twice never adds them twice.

    With `small_incoming` (the caller has bounded its size), the incoming keys are broadcast into
    a semi-join over a scan of the existing keys; only the few keys found come back, so a large
    `existing` is read once and never shuffled. Otherwise both sides are shuffled on the keys.
    """
    old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys]
    if small_incoming:
        new_keys = F.broadcast(incoming.select(*keys))
        old = old.join(new_keys, [F.col(f"_old_{k}").eqNullSafe(new_keys[k]) for k in keys],
                       "left_semi")
    return incoming.join(old, cond, "left_anti")


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str], small_incoming: bool = False) -> DataFrame:
    """The rows to append so that `existing` gains each new key once: per new key, the incoming
    row first in `order_by` order. Existing rows are never changed."""
    return absent_rows(first_of_repeated(incoming, keys, order_by), existing, keys, small_incoming)


def new_or_earlier(incoming: DataFrame, stored: DataFrame, key: str, time: str,
                   small_incoming: bool = False) -> DataFrame:
    """Rows of `incoming` (one per `key`) that `stored` lacks or holds only with a later `time`.

    Column `replaced` is the stored row that an earlier one takes the place of, as a struct, and NULL
    for a new key. `stored` may hold several rows of a key; its earliest one counts. With
    `small_incoming`, the incoming keys are broadcast first, as in `absent_rows`.
    """
    if small_incoming:
        stored = stored.join(F.broadcast(incoming.select(key)), key, "left_semi")
    others = [c for c in stored.columns if c not in (key, time)]
    first = stored.groupBy(key).agg(F.min(F.struct(time, *others)).alias("replaced"))
    return (incoming.join(first, key, "left")
            .where(F.col("replaced").isNull() | (F.col(time) < F.col(f"replaced.{time}"))))
