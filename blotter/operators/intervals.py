"""Interval joins: rows whose value lies between two bounds of another table's row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(points: DataFrame, intervals: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """Every pair of a row of `points` and a row of `intervals` with low <= value <= high, with the columns
    of both.

    Values and bounds are whole numbers. An interval of less than 2^k numbers touches at most two of the equal
    bins of that width, so it is listed under those; each point is listed under its bin of every width that
    occurs. Both sides then meet in an equi-join, and the bounds are checked. So wide intervals cost no more
    than narrow ones, and nothing is compared with everything. Rows with a NULL value or bound, and
    intervals that end before they start, meet nothing.
    """
    sized = (intervals.where(F.col(high) >= F.col(low))
             .withColumn("_level", F.length(F.bin((F.col(high) - F.col(low)).cast("long")))))
    # At most 64 numbers, whatever the tables hold.
    levels = [r[0] for r in sized.select("_level").distinct().collect()]

    def binned(column: str, level: str) -> F.Column:
        return F.expr(f"shiftright(cast(`{column}` AS bigint), {level})")

    held = (sized.withColumn("_bin", F.explode(F.array_distinct(F.array(binned(low, "_level"), binned(high, "_level")))))
            .withColumnRenamed("_level", "_width"))
    placed = (points.where(F.col(value).isNotNull())
              .withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
              .withColumn("_at", binned(value, "_level")))
    return (placed.join(held, (F.col("_level") == F.col("_width")) & (F.col("_at") == F.col("_bin"))
                        & (F.col(value) >= F.col(low)) & (F.col(value) <= F.col(high)))
            .drop("_level", "_width", "_bin", "_at"))
