"""Column functions on hand-written values."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import (date_parts, is_weekend, normalize_code, occurrence_date,
                               weapon_flag_code, weapon_flag_description)


def test_occurrence_dates(spark):
    cases = {
        "03/01/2020 12:00:00 AM": (dt.date(2020, 3, 1), 0),
        "03/02/2020": (dt.date(2020, 3, 2), 1),
        "3/7/2020": (dt.date(2020, 3, 7), 6),
        "02/29/2020 11:59:00 PM": (dt.date(2020, 2, 29), 6),
        "12/31/2024 00:00": (dt.date(2024, 12, 31), 2),
        "02/30/2021 12:00:00 AM": (None, None),
        "2021-03-04": (None, None),
        "N/A": (None, None),
        "": (None, None),
        "   ": (None, None),
        "003/01/2020": (None, None),
        "03/01/20201": (None, None),
        "03/01/20": (None, None),
        "13/01/2020": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    d = occurrence_date("s")
    rows = df.select("s", d.alias("d"), date_parts(d)["day_of_week"].alias("dow")).collect()
    assert {r.s: (r.d, r.dow) for r in rows} == cases


def test_normalize_code_strips_spaces_only(spark):
    df = spark.createDataFrame([(" ic ",), ("  ",), ("Ao",), ("\tjo",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert got == ["IC", "", "AO", "\tJO", None]


def test_weapon_flags(spark):
    rows = [(-1, "UNKNOWN / NOT PROVIDED", 0, 0), (500, "UNKNOWN WEAPON", 0, 1),
            (501, "Unknown object", 0, 1), (502, "", 0, 1), (503, None, 0, 1), (504, " ", 1, 1),
            (505, "GUN, UNKNOWN TYPE", 1, 1), (506, "KNIFE", 1, 1), (None, "KNIFE", 1, 0)]
    df = spark.createDataFrame(rows, "code int, d string, fd int, fc int")
    out = df.select(weapon_flag_description("d").alias("a"), weapon_flag_code("code").alias("b"),
                    "fd", "fc").collect()
    assert all(r.a == r.fd and r.b == r.fc for r in out)


def test_weekend(spark):
    df = spark.range(7).select(F.col("id").cast("int").alias("dow"))
    assert [r[0] for r in df.select(is_weekend("dow")).orderBy("dow").collect()] == \
        [True, False, False, False, False, False, True]
