"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time. Its integral up to a moment is the share of
the source's target that has been demanded by then; inverting it gives the moment at which the
source's next words are due, and documents sorted by that moment form the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import order_of

# A source's running totals are built per bucket of documents, so that no task sees a whole source.
BUCKET_BITS = 12


def cyclic_targets(sources: DataFrame, schedules: Sequence[Sequence[float]],
                   max_repeats: int) -> DataFrame:
    """Word targets for `sources` (source, source_size): adds target and schedule.

    Sources in code-point order (NULL last) take the schedules in turn; a schedule lists weights at
    equally spaced moments, linear in between, and its mean is the source's weight. The targets
    share the total size by weight. None exceeds `max_repeats` times its source's size: the excess
    is shared out by weight among the others until none is above. The windows hold one row per
    source.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    shapes = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    means = F.array(*[F.lit(_area(s)) for s in schedules])
    at = (turn % len(schedules)) + 1
    limit = F.col("source_size") * float(max_repeats)
    rows = (sources.withColumn("_at", at)
            .select("source", "source_size", limit.alias("_limit"),
                    F.element_at(means, F.col("_at")).alias("_weight"),
                    F.element_at(shapes, F.col("_at")).alias("schedule"))
            .withColumn("_fullness", F.col("_limit") / F.col("_weight")))
    # Sources reach their limits in order of _fullness. `_level` is the words per unit of weight
    # that are left if just the sources before this one stay at their limits; the first source with
    # room for it fixes the level for all that follow.
    by_fullness = Window.orderBy("_fullness", F.asc_nulls_last("source"))
    before, everything = by_fullness.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    spent = F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.select("*", F.row_number().over(by_fullness).alias("_rank"),
                       ((F.sum("source_size").over(everything) - capped)
                        / (F.sum("_weight").over(everything) - spent)).alias("_level"))
    level = F.min(F.when(F.col("_level") <= F.col("_fullness"), F.struct("_rank", "_level")))
    return (rows.withColumn("_final", level.over(everything)["_level"])
            .select("source", "source_size", "schedule",
                    F.least("_limit", F.coalesce(F.col("_final") * F.col("_weight"), "_limit"))
                    .alias("target")))


def mix(rows: DataFrame, schedules: Sequence[Sequence[float]], size_col: str,
        id_col: str = "doc_id", source_col: str = "source", max_repeats: int = 3) -> DataFrame:
    """One row per row of `rows`: `document` (the row itself), source_size, target, and positions,
    the moments from 0 to 1 at which training meets the document; sorted by the first of them, with
    documents that the mix leaves out last.

    Each source's documents are taken in an order that a hash of the id fixes, from the start again
    when the target exceeds the source, until the target is met to within half a document. NULL
    sizes count as 0. Rows that repeat an id are separate documents. Reruns give the same mix.
    """
    order = F.xxhash64(F.lit("mix"), F.col(f"`{id_col}`"))
    sized = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("document"),
                        F.col(f"`{source_col}`").alias("source"),
                        F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long").alias("size"),
                        order.alias("order"))
    sized = sized.withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS))
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = cyclic_targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             schedules, max_repeats)
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    starts = totals.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                           (F.sum("bucket_size").over(by_bucket) - F.col("bucket_size")).alias("start"))
    starts = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    inside = (Window.partitionBy("source", "bucket").orderBy("order", "size", *order_of(rows, rows.columns, "document"))
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.withColumn("_end", F.sum("size").over(inside))
              .join(starts, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("bucket") == F.col("_bucket"))))
    # The middle of the document decides, so that a source misses its target by half of one at most.
    middle = F.col("start") + F.col("_end") - F.col("size") / 2.0
    due = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                               lambda n: middle + n * F.col("source_size")),
                   lambda words: words <= F.col("target"))
    moments = F.transform(due, lambda words: _moment(
        F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0)),
        F.col("schedule")))
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(2.0))
    return (placed.select("document", "source_size", "target", moments.alias("positions"), "order")
            .repartitionByRange(first, "order").sortWithinPartitions(first, "order").drop("order"))


def training_order(mixed: DataFrame, position_col: str = "position") -> DataFrame:
    """The documents of a `mix` in the order training meets them, repeats included, with the moment
    from 0 to 1 in `position_col`: stored rows may be read in another order. An extra column of that
    name is replaced."""
    due = mixed.select("document", F.explode("positions").alias("_moment"))
    return (due.repartitionByRange("_moment").sortWithinPartitions("_moment")
            .select("document.*", "_moment").withColumn(position_col, F.col("_moment")).drop("_moment"))


def _area(weights: Sequence[float]) -> float:
    """Integral over training time of weights at equally spaced moments, linear in between."""
    return sum((a + b) / 2 for a, b in zip(weights, weights[1:], strict=False)) / (len(weights) - 1)


def _moment(share: Column, weights: Column) -> Column:
    """The time by which `share` of the schedule's integral has passed: find the interval in which
    it falls, then solve the quadratic that linear weights give."""
    n = F.size(weights) - 1
    areas = F.transform(F.sequence(F.lit(1), n), lambda k: (
        F.element_at(weights, k) + F.element_at(weights, k + 1)) / 2)
    whole = F.aggregate(areas, F.lit(0.0), lambda a, b: a + b)
    start = F.struct(F.lit(0).alias("k"), (share * whole).alias("left"))

    def step(state: Column, interval: Column) -> Column:
        passed = (state["k"] == interval["k"]) & (state["left"] > interval["area"])
        return F.struct((state["k"] + F.when(passed, 1).otherwise(0)).alias("k"),
                        F.when(passed, state["left"] - interval["area"])
                        .otherwise(state["left"]).alias("left"))

    intervals = F.transform(F.slice(areas, F.lit(1), n - 1),
                            lambda area, k: F.struct(area.alias("area"), k.alias("k")))
    at = F.aggregate(intervals, start, step)
    low = F.element_at(weights, at["k"] + 1)
    slope = F.element_at(weights, at["k"] + 2) - low
    root = F.sqrt(F.greatest(F.lit(0.0), low * low + slope * 2 * at["left"]))
    return (at["k"] + F.coalesce(F.try_divide(at["left"] * 2, low + root), F.lit(0.0))) / n
