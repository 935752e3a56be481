"""Dimension builds.

Every dimension is built from all raw rows, repeated ones included. Members are numbered 1, 2, ...
in natural-key order; the coded dimensions then get an unknown member unless the data already
holds its code. `grow_dimension` is the insert-if-absent form used by later deliveries: existing
members keep their row, key and text, and new ones are numbered after the largest key.

The warehouse build and the loads take all six raw-derived dimensions from one scan
(`member_profile`); the single-dimension builders (`build_dim_date`, ...) scan only the columns
they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.functions import date_parts, normalize_code, occurrence_date
from blotter.operators.dominant import dominant_value, profile_counts
from blotter.operators.keys import (absent_rows, assign_surrogate_keys, key_with_unknown_member,
                                   max_key)
from blotter.session import shared_dir


@dataclass(frozen=True)
class CodedDimension:
    """A dimension of one code with its dominant raw description."""

    table: str
    key: str
    code: str
    desc: str
    unknown_code: object

    def codes(self, raw: DataFrame) -> DataFrame:
        """(code, desc) per raw row; for status the code is normalised first."""
        if self.table == "dim_status":
            return raw.select(normalize_code(self.code).alias(self.code), F.col(self.desc))
        return raw.select(self.code, self.desc)

    def lookup_code(self, raw_code: Column) -> Column:
        """The member code a raw row points at: its code, or the unknown code when NULL."""
        c = normalize_code(raw_code) if self.table == "dim_status" else raw_code
        return F.coalesce(c, F.lit(self.unknown_code))


CODED = {
    "dim_crime": CodedDimension("dim_crime", "crime_key", "crm_cd", "crm_cd_desc",
                                S.UNKNOWN_CODE),
    "dim_premis": CodedDimension("dim_premis", "premis_key", "premis_cd", "premis_desc",
                                 S.UNKNOWN_CODE),
    "dim_weapon": CodedDimension("dim_weapon", "weapon_key", "weapon_used_cd", "weapon_desc",
                                 S.UNKNOWN_CODE),
    "dim_status": CodedDimension("dim_status", "status_key", "status", "status_desc",
                                 S.UNKNOWN_STATUS),
}

AREA_COLS = ["area", "area_name", "rpt_dist_no"]


def area_order() -> list[Column]:
    """area, then area_name in binary order, then rpt_dist_no, NULLs last in each."""
    return [F.asc_nulls_last(c) for c in AREA_COLS]


# ---------------------------------------------------------------- candidate members per table

def date_texts(raw: DataFrame) -> DataFrame:
    """(date_text, date_occ): each distinct non-NULL raw date value with its parsed date.

    Raw date values repeat heavily, so parsing after `distinct` parses each text once; the
    result doubles as the lookup from raw text to date for the fact.
    """
    return (raw.select(F.col("date_occ").alias("date_text")).where(F.col("date_text").isNotNull())
            .distinct()
            .select("date_text", occurrence_date("date_text").alias("date_occ")))


def dates_of_texts(texts: DataFrame) -> DataFrame:
    """Distinct valid dates of a column `date_text` of raw date values."""
    return (texts.select(occurrence_date("date_text").alias("date_occ"))
            .where(F.col("date_occ").isNotNull()).distinct())


def date_members(raw: DataFrame) -> DataFrame:
    """Distinct valid occurrence dates."""
    return dates_of_texts(date_texts(raw).select("date_text"))


def area_members(raw: DataFrame) -> DataFrame:
    """Distinct (area, area_name, rpt_dist_no) of rows with an area; NULL parts are values."""
    return raw.where(F.col("area").isNotNull()).select(*AREA_COLS).distinct()


def coded_members(raw: DataFrame, spec: CodedDimension) -> DataFrame:
    """(code, dominant description) per non-NULL code."""
    return dominant_value(spec.codes(raw), spec.code, spec.desc)


# ---------------------------------------------------------------- full builds

def _date_attributes(keyed: DataFrame) -> DataFrame:
    parts = date_parts("date_occ")
    return keyed.select("date_key", "date_occ", *[parts[p].cast("int").alias(p) for p in parts])


def build_dim_date(raw: DataFrame) -> DataFrame:
    """One row per valid occurrence date seen, keyed in date order, with its parts."""
    keyed = assign_surrogate_keys(date_members(raw), "date_key", [F.asc("date_occ")])
    return _date_attributes(keyed)


def build_dim_area(raw: DataFrame) -> DataFrame:
    """One row per distinct area triple, keyed by area, area_name (binary), rpt_dist_no."""
    return assign_surrogate_keys(area_members(raw), "area_key", area_order())


def build_coded_dimension(raw: DataFrame, table: str) -> DataFrame:
    """One row per code with its dominant description, keyed in code order, plus unknown."""
    spec = CODED[table]
    return key_with_unknown_member(coded_members(raw, spec), spec.key, spec.code,
                                   {spec.code: spec.unknown_code, spec.desc: S.UNKNOWN_LABEL},
                                   [F.asc(spec.code)])


def build_dim_crime(raw: DataFrame) -> DataFrame:
    return build_coded_dimension(raw, "dim_crime")


def build_dim_premis(raw: DataFrame) -> DataFrame:
    return build_coded_dimension(raw, "dim_premis")


def build_dim_weapon(raw: DataFrame) -> DataFrame:
    return build_coded_dimension(raw, "dim_weapon")


def build_dim_status(raw: DataFrame) -> DataFrame:
    return build_coded_dimension(raw, "dim_status")


def check_bands(bands: DataFrame) -> None:
    """Raise unless every band lies within 0..200 and no two overlap (bands are a handful of rows)."""
    rows = sorted(bands.select("age_group_label", "age_min", "age_max").collect(),
                  key=lambda r: (r.age_min, r.age_max))
    for r in rows:
        if r.age_min is None or r.age_max is None or not 0 <= r.age_min <= r.age_max <= 200:
            raise ValueError(f"age band {r.age_group_label!r} is not a range within 0..200")
    for a, b in zip(rows, rows[1:]):
        if b.age_min <= a.age_max:
            raise ValueError(f"age bands {a.age_group_label!r} and {b.age_group_label!r} overlap")


def build_dim_age_group(bands: DataFrame, validate: bool = True) -> DataFrame:
    """The given bands keyed in age_min order, then the unknown band (-1..-1)."""
    if validate:
        check_bands(bands)
    return key_with_unknown_member(
        bands.select("age_group_label", "age_min", "age_max"), "age_group_key", "age_group_label",
        {"age_group_label": S.UNKNOWN_LABEL, "age_min": -1, "age_max": -1}, [F.asc("age_min")])


PROFILE_KEYS = ["kind", "key_text", "key_int", *AREA_COLS, "description"]


def member_profile(raw: DataFrame) -> DataFrame:
    """Every dimension member candidate of the raw rows, counted, from one scan.

    Each raw row yields up to six candidates (kind, key, description): its date text, its area
    triple, and its offence, premises, weapon and normalised status codes with their texts,
    each only when its key is present. Counting them is one aggregation that Spark reduces
    within each input partition before the shuffle; the result holds one row per distinct
    candidate: codes, dates and districts, and each text a code has had, one-off narratives
    included.
    """
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")

    def candidate(kind, present, key_text=none_s, key_int=none_i, area=(none_i, none_s, none_i),
                  desc=none_s):
        return F.when(present, F.struct(
            F.lit(kind).alias("kind"), key_text.alias("key_text"), key_int.alias("key_int"),
            area[0].alias("area"), area[1].alias("area_name"), area[2].alias("rpt_dist_no"),
            desc.alias("description")))

    c = F.col
    candidates = [
        candidate("dim_date", c("date_occ").isNotNull(), key_text=c("date_occ")),
        candidate("dim_area", c("area").isNotNull(), area=(c("area"), c("area_name"),
                                                          c("rpt_dist_no"))),
        *[candidate(t, c(spec.code).isNotNull(), key_int=c(spec.code), desc=c(spec.desc))
          for t, spec in CODED.items() if t != "dim_status"],
        candidate("dim_status", c("status").isNotNull(), key_text=normalize_code("status"),
                  desc=c("status_desc")),
    ]
    # inline() keeps the expansion inside generated code; absent candidates come out as rows
    # of NULLs and are dropped before counting.
    return (raw.select(F.inline(F.array(*candidates))).where(F.col("kind").isNotNull())
            .groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("rows")))


def _coded_from_profile(profile: DataFrame, spec: CodedDimension) -> DataFrame:
    key = "key_text" if spec.table == "dim_status" else "key_int"
    pairs = profile.where(F.col("kind") == spec.table).select(
        F.col(key).alias(spec.code), F.col("description").alias(spec.desc), "rows")
    return (profile_counts(pairs, spec.code, spec.desc, "rows")
            .select(F.col(spec.code), F.col("dominant").alias(spec.desc)))


def members_from_profile(profile: DataFrame) -> dict[str, DataFrame]:
    """Unkeyed members of the six raw-derived dimensions: valid dates, area triples, and each
    code with its dominant description."""
    def of(kind: str) -> DataFrame:
        return profile.where(F.col("kind") == kind)

    members = {
        "dim_date": dates_of_texts(of("dim_date").select(F.col("key_text").alias("date_text"))),
        "dim_area": of("dim_area").select(*AREA_COLS).distinct(),
    }
    for table, spec in CODED.items():
        members[table] = _coded_from_profile(profile, spec)
    return members


# Up to this many members are numbered in one sorted task, more with the distributed numbering.
SINGLE_TASK_MEMBERS = 1_000_000


def many_members(profile: DataFrame) -> bool:
    """Whether the profile's members (its keys, however many texts each has) need the distributed
    numbering."""
    keys = profile.select("kind", "key_text", "key_int", *AREA_COLS).distinct()
    return keys.count() > SINGLE_TASK_MEMBERS


def dimensions_from_profile(profile: DataFrame, bands: DataFrame,
                            distributed: bool = False) -> dict[str, DataFrame]:
    """The seven dimensions from a `member_profile` (in write order)."""
    members = members_from_profile(profile)
    dims = {
        "dim_date": _date_attributes(assign_surrogate_keys(
            members["dim_date"], "date_key", [F.asc("date_occ")], distributed=distributed)),
        "dim_area": assign_surrogate_keys(members["dim_area"], "area_key", area_order(),
                                          distributed=distributed),
    }
    for table, spec in CODED.items():
        dims[table] = key_with_unknown_member(
            members[table], spec.key, spec.code,
            {spec.code: spec.unknown_code, spec.desc: S.UNKNOWN_LABEL}, [F.asc(spec.code)],
            distributed=distributed)
    dims["dim_age_group"] = build_dim_age_group(bands)
    return dims


def build_dimensions(raw: DataFrame, bands: DataFrame) -> dict[str, DataFrame]:
    """All seven dimensions, in write order, from a single scan of the raw rows.

    The member profile is checkpointed (to the session's checkpoint folder) so the seven small
    builds read it instead of the raw table.
    """
    shared_dir(raw.sparkSession)
    profile = member_profile(raw).checkpoint()
    return dimensions_from_profile(profile, bands, many_members(profile))


# ---------------------------------------------------------------- insert-if-absent growth

def grow_dimension(table: str, existing: DataFrame, candidates: DataFrame,
                   distributed: bool = False) -> DataFrame:
    """Candidate members (from `members_from_profile`) whose natural key `existing` lacks, keyed
    after its largest key in the table's natural-key order. Only the new rows are returned."""
    if table == "dim_date":
        new = absent_rows(candidates, existing, ["date_occ"])
        keyed = assign_surrogate_keys(new, "date_key", [F.asc("date_occ")],
                                      max_key(existing, "date_key"), distributed)
        return _date_attributes(keyed)
    if table == "dim_area":
        new = absent_rows(candidates, existing, AREA_COLS)
        return assign_surrogate_keys(new, "area_key", area_order(), max_key(existing, "area_key"),
                                     distributed)
    if table in CODED:
        spec = CODED[table]
        new = absent_rows(candidates, existing, [spec.code])
        return assign_surrogate_keys(new, spec.key, [F.asc(spec.code)],
                                     max_key(existing, spec.key), distributed)
    raise ValueError(f"{table} does not grow from raw reports")
