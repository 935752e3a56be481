"""Volatility and seasonality of monthly incident counts per division.

Everything starts from `monthly_division_counts`, which reduces the fact to one row per
(date_key, area_key) before it meets the small date and area dimensions, so only the first
aggregation touches fact-sized data. The per-division windows below partition by division and
hold at most one row per month of the covered period.

The capacity gap, seasonal baseline and baseline deviation formulas are this project's choice;
the analyses they come from only give the sign of the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.stats import dispersion, filter_by_volume, rank_desc, ratio, rounded
from blotter.plans.warehouse import Star

STATS = ["division", "months", "mean_n", "volatility", "volatility_index", "rank"]


def monthly_division_counts(star: Star) -> DataFrame:
    """(division, year, month, n): incidents with a known date and area per division and month.

    The division is the area member's area_name compared exactly, so spelling variants count
    separately; months without incidents are absent.
    """
    fact = star["fact_crime"].where(F.col("date_key").isNotNull() & F.col("area_key").isNotNull())
    per_key = fact.groupBy("date_key", "area_key").agg(F.count(F.lit(1)).alias("n"))
    dates = star["dim_date"].select("date_key", "year", "month")
    areas = star["dim_area"].select("area_key", F.col("area_name").alias("division"))
    return (per_key.join(dates, "date_key").join(areas, "area_key")
            .groupBy("division", "year", "month").agg(F.sum("n").cast("bigint").alias("n")))


def _division_volume(monthly: DataFrame, min_incidents: int | None) -> DataFrame:
    totals = monthly.groupBy("division").agg(F.sum("n").alias("total"))
    return filter_by_volume(monthly, totals, ["division"], "total", min_incidents)


def division_volatility(monthly: DataFrame, min_incidents: int | None = None) -> DataFrame:
    """Per division over its observed months: mean, sample deviation, their ratio (coefficient
    of variation) and rank by it; with `min_incidents`, only divisions above it."""
    stats = dispersion(_division_volume(monthly, min_incidents), ["division"], "n")
    return rank_desc(stats, "volatility_index").select(*STATS)


def division_volatility_zero_filled(monthly: DataFrame) -> DataFrame:
    """As `division_volatility`, but every division's series covers every (year, month) seen for
    any division, with 0 where it has none.

    The zeros are never materialised: with P periods, the sum S and the sum of squares Q of the
    observed counts, mean = S / P and sample variance = (P*Q - S^2) / (P*(P-1)), computed in
    exact integer (decimal) arithmetic before the square root.
    """
    periods = monthly.select("year", "month").distinct().select(F.count(F.lit(1))).scalar()
    n = F.col("n").cast("decimal(38,0)")
    per_div = monthly.groupBy("division").agg(F.sum(n).alias("s"), F.sum(n * n).alias("q"))
    p = periods.cast("decimal(38,0)")
    mean = F.col("s").cast("double") / periods.cast("double")
    var = F.when(periods > 1, ((p * F.col("q") - F.col("s") * F.col("s")).cast("double")
                               / (p * (p - 1)).cast("double")))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    stats = per_div.select("division", periods.cast("bigint").alias("months"),
                           rounded(mean).alias("mean_n"), rounded(sd).alias("volatility"),
                           ratio(sd, mean).alias("volatility_index"))
    return rank_desc(stats, "volatility_index").select(*STATS)


def division_volatility_by_year(monthly: DataFrame) -> DataFrame:
    """Per division and calendar year: dispersion of its observed monthly counts within the year,
    ranked among the divisions of that year (1 for the highest coefficient of variation), so
    periods can be compared as well as divisions."""
    stats = dispersion(monthly, ["division", "year"], "n")
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("volatility_index"))
    return stats.withColumn("rank", F.rank().over(w).cast("int")).select(
        "division", "year", "months", "mean_n", "volatility", "volatility_index", "rank")


def division_seasonality_month_of_year(monthly: DataFrame) -> DataFrame:
    """Dispersion of each division's month-of-year totals (years pooled), ranked."""
    moy = monthly.groupBy("division", "month").agg(F.sum("n").alias("n"))
    return rank_desc(dispersion(moy, ["division"], "n"), "volatility_index").select(*STATS)


def _division_mean() -> Column:
    return F.avg(F.col("n").cast("double")).over(Window.partitionBy("division"))


def capacity_gap(monthly: DataFrame) -> DataFrame:
    """Per division and month: the division's mean monthly count minus the month's count.
    Positive means the month needed less than average (overstaffed), negative more."""
    return monthly.select(
        "division", "year", "month", "n",
        rounded(_division_mean()).alias("division_mean"),
        rounded(_division_mean() - F.col("n")).alias("capacity_gap"))


def citywide_demand(monthly: DataFrame) -> DataFrame:
    """(year, month, demand): incidents over all divisions per month."""
    return monthly.groupBy("year", "month").agg(F.sum("n").cast("bigint").alias("demand"))


def _baseline(demand: DataFrame) -> DataFrame:
    mean = demand.select(F.avg(F.col("demand").cast("double"))).scalar()
    return demand.withColumn("_baseline", F.col("demand") / mean)


def seasonal_baseline(monthly: DataFrame) -> DataFrame:
    """Each month's citywide demand over the mean monthly demand (the baselines average 1)."""
    return (_baseline(citywide_demand(monthly))
            .select("year", "month", "demand", rounded(F.col("_baseline")).alias("baseline")))


def _normalized(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("_normalized", F.col("n") / _division_mean())


def normalized_division_volatility(monthly: DataFrame) -> DataFrame:
    """Per division: sample deviation of n / division mean, and that over the mean of the
    normalised values; the ratio equals the division's coefficient of variation."""
    x = F.col("_normalized")
    return (_normalized(monthly).groupBy("division")
            .agg(F.stddev_samp(x).alias("_sd"), F.avg(x).alias("_mean"))
            .select("division", rounded(F.col("_sd")).alias("normalized_volatility"),
                    ratio(F.col("_sd"), F.col("_mean")).alias("normalized_index")))


def baseline_deviation(monthly: DataFrame) -> DataFrame:
    """Per division and month: normalised count, citywide baseline, and their difference."""
    base = _baseline(citywide_demand(monthly)).select("year", "month", "_baseline")
    return (_normalized(monthly).join(base, ["year", "month"])
            .select("division", "year", "month", rounded(F.col("_normalized")).alias("normalized"),
                    rounded(F.col("_baseline")).alias("baseline"),
                    rounded(F.col("_normalized") - F.col("_baseline")).alias("deviation")))


def volatility_dashboard(monthly: DataFrame, min_incidents: int | None = None) -> DataFrame:
    """Per division and month: n, capacity gap, citywide demand (all divisions), and the
    division's volatility index and rank; with `min_incidents`, only divisions above it."""
    ranked = division_volatility(monthly, min_incidents).select("division", "volatility_index",
                                                                "rank")
    demand = citywide_demand(monthly)
    return (capacity_gap(monthly).join(ranked, "division").join(demand, ["year", "month"])
            .select("division", "year", "month", "n", "capacity_gap", "demand",
                    "volatility_index", "rank"))


def localized_instability_ranking(monthly: DataFrame) -> DataFrame:
    """Per division: normalised volatility index against the citywide baseline's own
    coefficient of variation; `localized` when the division's is higher."""
    base = _baseline(citywide_demand(monthly))
    city = base.select(ratio(F.stddev_samp("_baseline"), F.avg("_baseline"))).scalar()
    div = normalized_division_volatility(monthly).select("division", "normalized_index")
    out = div.select("division", "normalized_index", city.alias("citywide_index"))
    out = out.withColumn("localized", F.col("normalized_index") > F.col("citywide_index"))
    return rank_desc(out, "normalized_index")


def month_matrix(monthly: DataFrame) -> DataFrame:
    """Per division: incidents in each calendar month m01..m12 (years pooled, 0 when none) and
    their total."""
    months = list(range(1, 13))
    pivoted = monthly.groupBy("division").pivot("month", months).agg(F.sum("n"))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months]
    out = pivoted.select("division", *cols)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in months), F.lit(0))
                          .cast("bigint"))


def late_report_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per division and month in either series: counts before and after a load and the change."""
    b = before.withColumnRenamed("n", "n_before")
    a = after.withColumnRenamed("n", "n_after")
    joined = b.join(a, ["division", "year", "month"], "full_outer")
    return joined.select(
        "division", "year", "month",
        F.coalesce(F.col("n_before"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.col("n_after"), F.lit(0)).cast("bigint").alias("n_after"),
    ).withColumn("added", F.col("n_after") - F.col("n_before"))
