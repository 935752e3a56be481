"""Fact build: one row per report number with seven dimension keys and ten copied measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.functions import occurrence_date
from blotter.operators.dedupe import first_of_repeated
from blotter.operators.lookups import band_lookup, broadcast_if_small, row_counts
from blotter.plans.dimensions import AREA_COLS, CODED

# Valid victim ages; anything else (NULL, negative, above) goes to the unknown band.
AGE_MIN, AGE_MAX = 0, 200


def require_report_numbers(raw: DataFrame) -> DataFrame:
    """Fail the job on a NULL dr_no, inside the same pass that reads the rows."""
    guarded = F.when(F.col("dr_no").isNull(),
                     F.raise_error(F.lit("raw report with NULL dr_no"))).otherwise(F.col("dr_no"))
    return raw.withColumn("dr_no", guarded.cast("bigint"))


# Raw columns the fact is built from; the four description texts (the widest columns) are not.
FACT_INPUT = ["dr_no", "ingested_at", "date_occ", "area", "area_name", "rpt_dist_no", "crm_cd",
              "premis_cd", "weapon_used_cd", "status", *S.FACT_MEASURES]


def first_reports(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One raw row per dr_no: its earliest-landed version (copies share dr_no and ingested_at).

    `columns` limits the row to what the caller needs; they are selected before the shuffle, so
    unused wide text columns never cross the network.
    """
    rows = raw if columns is None else raw.select(*columns)
    return first_of_repeated(require_report_numbers(rows), ["dr_no"], ["ingested_at"])


def age_lookup_value(age) -> F.Column:
    """The value an age is looked up by: itself when valid, else -1, the unknown band's range."""
    return F.when(age.isNull() | (age < AGE_MIN) | (age > AGE_MAX), F.lit(-1)).otherwise(age)


def age_lookup(dim_age_group: DataFrame) -> DataFrame:
    """(value, age_group_key) for every value -1..200; at most 202 rows."""
    return band_lookup(dim_age_group, "age_group_key", "age_min", "age_max", -1, AGE_MAX)


def resolve_keys(reports: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Look up the seven keys of each report and keep the fact columns.

    Lookups are left equi-joins, so a failed lookup keeps the row with a NULL key. Every dimension
    is broadcast after its size is checked, and the unknown members are reached by joining on
    the code with NULL replaced by the unknown code, so no join needs an OR condition.
    """
    sizes = row_counts({t: dims[t] for t in ["dim_date", "dim_area", *CODED]})
    r = reports.select(
        "dr_no", *S.FACT_MEASURES,
        occurrence_date("date_occ").alias("_date"),
        *[F.col(c).alias(f"_{c}") for c in AREA_COLS],
        *[spec.lookup_code(F.col(spec.code)).alias(f"_{spec.code}") for spec in CODED.values()],
        age_lookup_value(F.col("vict_age")).alias("_age"),
    )
    d = broadcast_if_small(dims["dim_date"].select(F.col("date_occ").alias("_date"), "date_key"),
                           sizes["dim_date"])
    r = r.join(d, "_date", "left")
    a = broadcast_if_small(dims["dim_area"].select(*[F.col(c).alias(f"_{c}") for c in AREA_COLS],
                                                   "area_key"), sizes["dim_area"])
    r = r.join(a, [f"_{c}" for c in AREA_COLS], "left")
    for table, spec in CODED.items():
        m = broadcast_if_small(dims[table].select(F.col(spec.code).alias(f"_{spec.code}"),
                                                  spec.key), sizes[table])
        r = r.join(m, f"_{spec.code}", "left")
    ages = F.broadcast(age_lookup(dims["dim_age_group"]).withColumnRenamed("value", "_age"))
    r = r.join(ages, "_age", "left")
    return r.select(*S.FACT_CRIME.fieldNames())


def build_fact(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact of `raw` against the (stored) dimensions."""
    return resolve_keys(first_reports(raw, FACT_INPUT), dims)
