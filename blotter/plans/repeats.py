"""Near repeats: does one incident make another nearby soon after more likely?"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.stats import share
from blotter.plans.warehouse import Star

NEAR_PLACE, NEAR_DAYS = 20, 14


def _position(degrees: str) -> Column:
    """Ten-thousandths of a degree (about ten metres), rounded down in decimal arithmetic."""
    return F.floor(F.col(degrees).cast("string").cast("decimal(38,30)") * 10_000).cast("int")


def near_repeat_risk(star: Star) -> DataFrame:
    """Per offence: how many pairs of its incidents are near in place, in time, and in both, against the
    number that chance would give if place and time had nothing to do with each other."""
    lat, lon = F.col("lat"), F.col("lon")
    located = star["fact_crime"].where(F.col("date_key").isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
                                       & ((lat != 0) | (lon != 0)))
    per = (located.groupBy("crime_key", "date_key", _position("lat").alias("y"), _position("lon").alias("x"))
           .agg(F.count(F.lit(1)).alias("n"))
           .join(star["dim_date"].select("date_key", F.unix_date("date_occ").alias("day")), "date_key")
           .join(star["dim_crime"].select("crime_key", "crm_cd"), "crime_key"))
    place, time = {"y": NEAR_PLACE, "x": NEAR_PLACE}, {"day": NEAR_DAYS}
    found = per.groupBy("crm_cd").agg(F.sum("n").alias("incidents"))
    for name, limits in [("place_pairs", place), ("time_pairs", time), ("both_pairs", {**place, **time})]:
        found = found.join(near_pairs(per, "crm_cd", limits).withColumnRenamed("pairs", name), "crm_cd")
    n = F.col("incidents")
    expected = F.try_divide(F.col("place_pairs").cast("double") * F.col("time_pairs"), n * (n - 1) / 2)
    return found.select("crm_cd", "incidents", "place_pairs", "time_pairs", "both_pairs",
                        expected.alias("expected"), share(F.col("both_pairs"), expected).alias("ratio"))


def near_pairs(rows: DataFrame, group: str, limits: dict[str, int]) -> DataFrame:
    """Per `group`: the unordered pairs among its `n` incidents per row that differ by at most the given
    number in each column.

    Rows of equal values are counted together first, so a busy spot is one row. The rest meet in bins twice
    as wide as the limits: each row joins its own bin and, of every two neighbours, one, if that is near enough.
    """
    columns = list(limits)
    counts = rows.groupBy(group, *columns).agg(F.sum("n").alias("n"))
    widths = {c: 2 * (limits[c] + 1) for c in columns}
    bins = [F.floor(F.col(c) / widths[c]).cast("int") for c in columns]
    ahead = [step for step in product((-1, 0, 1), repeat=len(columns)) if step >= (0,) * len(columns)]
    steps = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in ahead])).alias("step")
    reached = F.lit(True)
    for i, c in enumerate(columns):
        step, place = F.col("step")[i], F.pmod(F.col(c), F.lit(widths[c]))
        reached &= ((step == 0) | ((step < 0) & (place < limits[c]))
                    | ((step > 0) & (place >= widths[c] - limits[c])))
    left = counts.select("*", steps, *[b.alias(f"_{c}") for b, c in zip(bins, columns, strict=True)]).where(reached).select(
        group, "n", *columns, (F.array_max(F.transform("step", F.abs)) == 0).alias("own"),
        *[(F.col(f"_{c}") + F.col("step")[i]).alias(f"_{c}") for i, c in enumerate(columns)])
    right = counts.select(F.col(group).alias("_group"), F.col("n").alias("_n"),
                          *[F.col(c).alias(f"_{c}_at") for c in columns],
                          *[b.alias(f"_{c}_bin") for b, c in zip(bins, columns, strict=True)])
    near = F.col(group) == F.col("_group")
    for c in columns:
        near &= (F.col(f"_{c}") == F.col(f"_{c}_bin")) & (F.abs(F.col(c) - F.col(f"_{c}_at")) <= limits[c])
    # In its own bin every pair is met twice, and every incident meets itself.
    ordered = F.sum(F.col("n") * F.col("_n") * F.when(F.col("own"), 1).otherwise(2))
    met = left.join(right, near).groupBy(group).agg(ordered.alias("ordered"))
    return (met.join(counts.groupBy(group).agg(F.sum("n").alias("total")), group)
            .select(group, ((F.col("ordered") - F.col("total")) / 2).cast("bigint").alias("pairs")))
