"""Standard reports on the star: trends, area comparison, weapons, demographics, weekdays and
volume rankings. Each reduces the fact by its keys first and joins the small dimensions after;
shares divide by a scalar-subquery total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import is_weekend, weapon_flag_code
from blotter.operators.stats import rank_desc, ratio, share, with_share
from blotter.plans.warehouse import Star


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _total(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def crime_trend_by_month(star: Star) -> DataFrame:
    """(year, month, incidents) over facts with a date, whatever their area."""
    per = _per_key(star["fact_crime"].where(F.col("date_key").isNotNull()), "date_key")
    return (per.join(star["dim_date"].select("date_key", "year", "month"), "date_key")
            .groupBy("year", "month").agg(F.sum("n").cast("bigint").alias("incidents")))


def crime_trend_by_offence(star: Star) -> DataFrame:
    """(year, month, crm_cd, crm_cd_desc, incidents) over facts with a date."""
    per = _per_key(star["fact_crime"].where(F.col("date_key").isNotNull()), "date_key",
                   "crime_key")
    return (per.join(star["dim_date"].select("date_key", "year", "month"), "date_key")
            .join(star["dim_crime"].select("crime_key", "crm_cd", "crm_cd_desc"), "crime_key")
            .groupBy("year", "month", "crm_cd", "crm_cd_desc")
            .agg(F.sum("n").cast("bigint").alias("incidents")))


def area_comparison(star: Star) -> DataFrame:
    """Per division: incidents, share of incidents with a known area, and rank by volume."""
    located = star["fact_crime"].where(F.col("area_key").isNotNull())
    per = (_per_key(located, "area_key")
           .join(star["dim_area"].select("area_key", F.col("area_name").alias("division")),
                 "area_key")
           .groupBy("division").agg(F.sum("n").cast("bigint").alias("incidents")))
    return rank_desc(with_share(per, "incidents", _total(located)), "incidents")


def district_comparison(star: Star) -> DataFrame:
    """Per area member with facts: incidents and share of its division's (area_name's) incidents."""
    per = (_per_key(star["fact_crime"].where(F.col("area_key").isNotNull()), "area_key")
           .join(star["dim_area"], "area_key"))
    division_total = per.groupBy("area_name").agg(F.sum("n").alias("_div"))
    return (per.join(division_total, "area_name")
            .select("area", "area_name", "rpt_dist_no", F.col("n").cast("bigint").alias("incidents"),
                    share(F.col("n"), F.col("_div")).alias("division_share")))


def weapon_usage(star: Star) -> DataFrame:
    """Per weapon member with facts, unknown included: incidents and share of all facts."""
    fact = star["fact_crime"]
    per = (_per_key(fact, "weapon_key")
           .join(star["dim_weapon"], "weapon_key")
           .select("weapon_used_cd", "weapon_desc", F.col("n").cast("bigint").alias("incidents")))
    return with_share(per, "incidents", _total(fact))


def demographic_distribution(star: Star) -> DataFrame:
    """Per (age group label, vict_sex, vict_descent) as stored: incidents and share."""
    fact = star["fact_crime"]
    per = (_per_key(fact, "age_group_key", "vict_sex", "vict_descent")
           .join(star["dim_age_group"].select("age_group_key", "age_group_label"),
                 "age_group_key", "left")
           .groupBy("age_group_label", "vict_sex", "vict_descent")
           .agg(F.sum("n").cast("bigint").alias("incidents")))
    return with_share(per, "incidents", _total(fact))


def weekend_vs_weekday(star: Star) -> DataFrame:
    """For weekend (Saturday, Sunday) and weekday: incidents, observed days, incidents per day."""
    per = (_per_key(star["fact_crime"].where(F.col("date_key").isNotNull()), "date_key")
           .join(star["dim_date"].select("date_key", "day_of_week"), "date_key"))
    day_type = F.when(is_weekend("day_of_week"), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (per.groupBy(day_type.alias("day_type"))
            .agg(F.sum("n").cast("bigint").alias("incidents"),
                 F.count(F.lit(1)).cast("bigint").alias("days"))
            .withColumn("per_day", ratio(F.col("incidents"), F.col("days"))))


def premises_volume_ranking(star: Star) -> DataFrame:
    """Per premises member with facts: incidents, share of all facts, rank by volume."""
    fact = star["fact_crime"]
    per = (_per_key(fact, "premis_key").join(star["dim_premis"], "premis_key")
           .select("premis_cd", "premis_desc", F.col("n").cast("bigint").alias("incidents")))
    return rank_desc(with_share(per, "incidents", _total(fact)), "incidents")


def offence_volume_ranking(star: Star) -> DataFrame:
    """Per offence member with facts (main code only): incidents, share, rank by volume."""
    fact = star["fact_crime"]
    per = (_per_key(fact, "crime_key").join(star["dim_crime"], "crime_key")
           .select("crm_cd", "crm_cd_desc", F.col("n").cast("bigint").alias("incidents")))
    return rank_desc(with_share(per, "incidents", _total(fact)), "incidents")


CUBE = ["year", "division", "crm_cd", "age_group_label"]


def incident_cube(star: Star) -> DataFrame:
    """Incidents, armed incidents and days with one, for every combination of year, division, offence and age
    group and every subtotal. `grouped_by` names the attributes that a row is about, which tells a subtotal
    from incidents without a date or area. The fact is reduced to counts per key before it is cubed."""
    dims = [("dim_date", ["year"], "date_key"), ("dim_area", ["area_name"], "area_key"),
            ("dim_crime", ["crm_cd"], "crime_key"), ("dim_age_group", ["age_group_label"], "age_group_key")]
    flags = star["dim_weapon"].select("weapon_key", weapon_flag_code("weapon_used_cd").alias("flag"))
    keys = [key for _, _, key in dims]
    per = (_per_key(star["fact_crime"], *keys, "weapon_key").join(flags, "weapon_key", "left")
           .groupBy(*keys).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("flag", F.lit(0))).alias("armed")))
    for table, columns, key in dims:
        per = per.join(star[table].select(key, *columns), key, "left")
    totals = (per.withColumnRenamed("area_name", "division").cube(*CUBE)
              .agg(F.grouping_id().alias("_id"), F.sum("n").cast("bigint").alias("incidents"),
                   F.sum("armed").cast("bigint").alias("armed"),
                   F.count_distinct("date_key").alias("active_days")))
    # The grouping id has a bit for each attribute that was summed over, the first one highest.
    names = [F.when(F.col("_id").bitwiseAND(F.lit(8 >> i)) == 0, F.lit(c)) for i, c in enumerate(CUBE)]
    return totals.select(F.concat_ws(",", *names).alias("grouped_by"), *CUBE, "incidents", "armed", "active_days")


def crime_period_comparison(star: Star) -> DataFrame:
    """Per area and offence: incidents in the latest 28 days and the 28 before, and in the year so far and the
    same part of the year before, with the relative changes. Days count back from the latest incident."""
    per = (_per_key(star["fact_crime"].where(F.col("date_key").isNotNull() & F.col("area_key").isNotNull()),
                    "date_key", "area_key", "crime_key")
           .join(star["dim_date"].select("date_key", "date_occ"), "date_key"))
    dated = per.withColumn("_last", per.select(F.max("date_occ")).scalar())
    day, last = F.col("date_occ"), F.col("_last")
    year_ago = F.add_months(last, -12)
    periods = {"last_28": (F.date_sub(last, 27), last), "prior_28": (F.date_sub(last, 55), F.date_sub(last, 28)),
               "ytd": (F.trunc(last, "year"), last), "last_ytd": (F.trunc(year_ago, "year"), year_ago)}
    counts = (dated.join(star["dim_area"].select("area_key", "area"), "area_key")
              .join(star["dim_crime"].select("crime_key", "crm_cd"), "crime_key").groupBy("area", "crm_cd")
              .agg(*[F.coalesce(F.sum(F.when(day.between(*ends), F.col("n"))), F.lit(0)).alias(name)
                     for name, ends in periods.items()])
              .where(F.greatest(*periods) > 0))

    def change(now: str, before: str):
        return share(F.col(now) - F.col(before), F.col(before))

    return counts.select("*", change("last_28", "prior_28").alias("change_28"),
                         change("ytd", "last_ytd").alias("change_ytd"))
