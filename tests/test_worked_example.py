"""Every table, check and weapon-risk report of a small delivery worked out by hand.

The six report records are made up for the test; report 1 is sent twice.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.plans import quality, reports
from blotter.plans.warehouse import build_crime_warehouse

UNKNOWN = "UNKNOWN / NOT PROVIDED"
COLUMNS = ["dr_no", "date_occ", "area", "area_name", "rpt_dist_no", "crm_cd", "crm_cd_desc",
           "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
           "vict_age", "ingested_at"]
FIRST, LATER = dt.datetime(2020, 4, 1), dt.datetime(2020, 5, 1)
REPORTS = [
    (1, "03/01/2020 12:00:00 AM", 1, "North", 101, 510, "THEFT", 101, "STREET", 400, "KNIFE",
     "IC", "OPEN", 17, FIRST),
    (2, "3/7/2020", 1, "North", 102, 510, "THEFT", 101, "STREET", None, None,
     " ic ", "OPEN", 18, FIRST),
    (3, "02/30/2020", 2, "South", 201, 510, "LARCENY", 102, "HOUSE", 500, "UNKNOWN WEAPON",
     None, None, -2, FIRST),
    (4, None, None, "South", 201, None, "X", None, None, 400, "KNIFE",
     "AA", "ARREST", None, FIRST),
    (5, "03/02/2020", 1, None, 101, 620, None, 101, "ROAD", None, None,
     "AA", "ARREST", 200, FIRST),
    (1, "03/03/2020", 2, "South", 201, 620, "BURGLARY", 102, "HOUSE", None, None,
     "AA", "ARREST", 44, LATER),
]


@pytest.fixture(scope="module")
def raw(spark):
    types = {f.name: f.dataType.simpleString() for f in S.RAW_SCHEMA.fields}
    rows = spark.createDataFrame(REPORTS, ", ".join(f"{c} {types[c]}" for c in COLUMNS))
    return rows.select(*[(F.col(c) if c in COLUMNS else F.lit(None)).cast(t).alias(c)
                         for c, t in types.items()])


@pytest.fixture(scope="module")
def star(spark, raw):
    bands = spark.createDataFrame([("minor", 0, 17), ("adult", 18, 200)], S.AGE_BANDS_SCHEMA)
    return build_crime_warehouse(raw, bands, tempfile.mkdtemp(prefix="run-"))


def _set(df, *columns):
    rows = [tuple(r) for r in df.select(*(columns or df.columns)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_dimensions(star):
    assert _set(star["dim_date"]) == {
        (1, dt.date(2020, 3, 1), 2020, 3, 1, 0), (2, dt.date(2020, 3, 2), 2020, 3, 2, 1),
        (3, dt.date(2020, 3, 3), 2020, 3, 3, 2), (4, dt.date(2020, 3, 7), 2020, 3, 7, 6)}
    assert _set(star["dim_area"], "area", "area_name", "rpt_dist_no") == {
        (1, None, 101), (1, "North", 101), (1, "North", 102), (2, "South", 201)}
    # A tie between a text and a missing one goes to the text.
    assert _set(star["dim_crime"], "crm_cd", "crm_cd_desc") == {
        (510, "THEFT"), (620, "BURGLARY"), (-1, UNKNOWN)}
    assert _set(star["dim_premis"], "premis_cd", "premis_desc") == {
        (101, "STREET"), (102, "HOUSE"), (-1, UNKNOWN)}
    assert _set(star["dim_weapon"], "weapon_used_cd", "weapon_desc") == {
        (400, "KNIFE"), (500, "UNKNOWN WEAPON"), (-1, UNKNOWN)}
    assert _set(star["dim_status"], "status", "status_desc") == {
        ("IC", "OPEN"), ("AA", "ARREST"), ("UNK", UNKNOWN)}
    assert _set(star["dim_age_group"]) == {
        (1, "minor", 0, 17), (2, "adult", 18, 200), (3, UNKNOWN, -1, -1)}


def test_fact_lookups(star):
    facts = star["fact_crime"]
    for table in S.DIMENSIONS:
        facts = facts.join(star[table], S.SURROGATE_KEY[table], "left")
    assert _set(facts, "dr_no", "date_occ", "area", "rpt_dist_no", "crm_cd", "premis_cd",
                "weapon_used_cd", "status", "age_group_label", "vict_age") == {
        (1, dt.date(2020, 3, 1), 1, 101, 510, 101, 400, "IC", "minor", 17),
        (2, dt.date(2020, 3, 7), 1, 102, 510, 101, -1, "IC", "adult", 18),
        (3, None, 2, 201, 510, 102, 500, "UNK", UNKNOWN, -2),
        (4, None, None, None, -1, -1, 400, "AA", UNKNOWN, None),
        (5, dt.date(2020, 3, 2), None, None, 620, 101, -1, "AA", "adult", 200)}


def test_load_checks(raw, star):
    assert _set(quality.validate_warehouse_load(raw, star)) == {(6, 5, 1, 2, 2, 0, 0, 0, 0, 0, 2)}
    assert _set(quality.count_unknown_members(star), "dimension", "rows") == {
        ("dim_crime", 1), ("dim_premis", 1), ("dim_weapon", 2), ("dim_status", 1),
        ("dim_age_group", 2)}


def test_checks_find_injected_faults(star):
    facts = star["fact_crime"]
    broken = {
        **star,
        "fact_crime": facts.withColumn(
            "crime_key", F.when(F.col("dr_no") != 1, F.col("crime_key"))).withColumn(
            "weapon_key", F.when(F.col("dr_no") < 3, 999).otherwise(F.col("weapon_key")))
        .union(facts.where("dr_no = 5")),
        "dim_status": star["dim_status"].union(star["dim_status"].where("status = 'IC'")),
        "dim_premis": star["dim_premis"].withColumn(
            "premis_cd", F.when(F.col("premis_cd") != 102, F.col("premis_cd")))}
    nulls = quality.audit_null_keys(broken["fact_crime"]).first().asDict()
    assert nulls == {"date_null": 2, "area_null": 3, "crime_null": 1, "premis_null": 0,
                     "weapon_null": 0, "status_null": 0, "age_group_null": 0}
    orphans = _set(quality.check_referential_integrity(broken), "key_column", "orphan_rows")
    assert {o for o in orphans if o[1]} == {("weapon_key", 2)}
    faults = _set(quality.check_unique_keys(broken))
    assert {f for f in faults if f[2] or f[3]} == {
        ("fact_crime", "dr_no", 1, 0), ("dim_status", "status_key", 1, 0),
        ("dim_status", "status", 1, 0), ("dim_premis", "premis_cd", 0, 1),
        ("dim_area", "area,area_name,rpt_dist_no", 0, 1)}  # no fault: the area without a name


def test_weekend_against_weekdays(star):
    # The 3rd of March is a known date without an incident, so it is no observed day.
    assert _set(reports.weekend_vs_weekday(star)) == {("weekday", 1, 1, 1.0), ("weekend", 2, 2, 1.0)}
