"""Statistics shared by the reports: dispersion, rates, shares, ranks and volume filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Decimal places of reported ratios and deviations. Floating-point sums depend on the order in
# which partitions are combined; rounding keeps results identical across partitionings.
PRECISION = 6


def rounded(c: Column) -> Column:
    """Round to PRECISION places; adding 0.0 turns a negative zero into zero."""
    return F.round(c, PRECISION) + F.lit(0.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a rounded double, NULL when den is 0 or NULL."""
    return rounded(F.try_divide(num.cast("double"), den.cast("double")))


def share(count: Column, total: Column) -> Column:
    """count / total, NULL when total is 0. A quotient of two whole numbers is the same on every run, so small
    shares keep all their digits."""
    return F.try_divide(count.cast("double"), total.cast("double"))


def dispersion(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group: months (row count), mean_n, volatility (sample standard deviation, NULL for one
    row) and volatility_index (coefficient of variation = volatility / mean_n)."""
    v = F.col(value).cast("double")
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("months"), F.avg(v).alias("_mean"),
                 F.stddev_samp(v).alias("_sd"))
            .select(*group, "months", rounded(F.col("_mean")).alias("mean_n"),
                    rounded(F.col("_sd")).alias("volatility"),
                    ratio(F.col("_sd"), F.col("_mean")).alias("volatility_index")))


def rank_desc(df: DataFrame, metric: str, name: str = "rank") -> DataFrame:
    """Standard competition rank, 1 for the largest `metric`; NULLs share the last rank.

    The window has no partition, so it runs in one task: use it on per-group results (divisions,
    premises types, offences), never on fact-sized data.
    """
    w = Window.orderBy(F.desc_nulls_last(metric))
    return df.withColumn(name, F.rank().over(w).cast("int"))


def with_share(df: DataFrame, count_col: str, total: Column, name: str = "share") -> DataFrame:
    """Add count / total (a scalar column, e.g. a scalar subquery)."""
    return df.withColumn(name, share(F.col(count_col), total))


def filter_by_volume(df: DataFrame, volume: DataFrame, keys: Sequence[str], count_col: str,
                     min_count: int | None) -> DataFrame:
    """Keep rows of `df` whose group in `volume` has strictly more than `min_count` rows."""
    if min_count is None:
        return df
    kept = volume.where(F.col(count_col) > F.lit(min_count)).select(*keys)
    return df.join(kept, list(keys), "left_semi")
