"""Declared schemas of the raw deliveries and of the eight star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Natural code and label of the member that absorbs missing values in each coded dimension.
UNKNOWN_LABEL = "UNKNOWN / NOT PROVIDED"
UNKNOWN_CODE = -1
UNKNOWN_STATUS = "UNK"

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One raw incident report record as delivered: 23 report columns plus its landing time.
RAW_SCHEMA = _struct(
    ("dr_no", _L), ("date_occ", _S), ("time_occ", _I), ("area", _I), ("area_name", _S),
    ("rpt_dist_no", _I), ("crm_cd", _I), ("crm_cd_desc", _S), ("premis_cd", _I),
    ("premis_desc", _S), ("weapon_used_cd", _I), ("weapon_desc", _S), ("status", _S),
    ("status_desc", _S), ("vict_age", _I), ("vict_sex", _S), ("vict_descent", _S),
    ("lat", _D), ("lon", _D), ("crm_cd_1", _I), ("crm_cd_2", _I), ("crm_cd_3", _I),
    ("crm_cd_4", _I), ("ingested_at", T.TimestampType()),
)

AGE_BANDS_SCHEMA = _struct(("age_group_label", _S), ("age_min", _I), ("age_max", _I))

DIM_DATE = _struct(("date_key", _I), ("date_occ", T.DateType()), ("year", _I), ("month", _I),
                   ("day", _I), ("day_of_week", _I))
DIM_AREA = _struct(("area_key", _I), ("area", _I), ("area_name", _S), ("rpt_dist_no", _I))
DIM_CRIME = _struct(("crime_key", _I), ("crm_cd", _I), ("crm_cd_desc", _S))
DIM_PREMIS = _struct(("premis_key", _I), ("premis_cd", _I), ("premis_desc", _S))
DIM_WEAPON = _struct(("weapon_key", _I), ("weapon_used_cd", _I), ("weapon_desc", _S))
DIM_STATUS = _struct(("status_key", _I), ("status", _S), ("status_desc", _S))
DIM_AGE_GROUP = _struct(("age_group_key", _I), ("age_group_label", _S), ("age_min", _I),
                        ("age_max", _I))

FACT_KEYS = ["date_key", "area_key", "crime_key", "premis_key", "weapon_key", "status_key",
             "age_group_key"]
FACT_MEASURES = ["time_occ", "vict_age", "vict_sex", "vict_descent", "lat", "lon",
                 "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"]
FACT_CRIME = _struct(
    ("dr_no", _L), *[(k, _I) for k in FACT_KEYS],
    ("time_occ", _I), ("vict_age", _I), ("vict_sex", _S), ("vict_descent", _S), ("lat", _D),
    ("lon", _D), ("crm_cd_1", _I), ("crm_cd_2", _I), ("crm_cd_3", _I), ("crm_cd_4", _I),
)

# Tables of the star in write order: dimensions first, the fact last.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_area": DIM_AREA,
    "dim_crime": DIM_CRIME,
    "dim_premis": DIM_PREMIS,
    "dim_weapon": DIM_WEAPON,
    "dim_status": DIM_STATUS,
    "dim_age_group": DIM_AGE_GROUP,
    "fact_crime": FACT_CRIME,
}
DIMENSIONS = [t for t in STAR_SCHEMAS if t.startswith("dim_")]

# Surrogate key and natural key columns of each table.
SURROGATE_KEY = {
    "dim_date": "date_key", "dim_area": "area_key", "dim_crime": "crime_key",
    "dim_premis": "premis_key", "dim_weapon": "weapon_key", "dim_status": "status_key",
    "dim_age_group": "age_group_key", "fact_crime": "dr_no",
}
NATURAL_KEY = {
    "dim_date": ["date_occ"], "dim_area": ["area", "area_name", "rpt_dist_no"],
    "dim_crime": ["crm_cd"], "dim_premis": ["premis_cd"], "dim_weapon": ["weapon_used_cd"],
    "dim_status": ["status"], "dim_age_group": ["age_group_label"],
}
# Fact foreign key -> dimension it refers to.
KEY_DIMENSION = {SURROGATE_KEY[d]: d for d in DIMENSIONS}


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when names, order and types agree; nullability is not compared."""
    return [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in declared.fields]
