"""Case histories, demand forecasts, map cells and the weapon model on small made-up input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import armed, cases

DAY = [dt.datetime(2020, 1, d) for d in range(1, 9)]


def _periods(spark, target):
    return sorted((r.dr_no, r.valid_from.day, r.status, r.valid_to and r.valid_to.day, r.is_current)
                  for r in cases.case_status_history(spark, target).collect())


def test_status_history_whatever_the_order_of_deliveries(spark, tmp_path):
    schema = "dr_no long, ingested_at timestamp, status string"
    one = spark.createDataFrame([(1, DAY[0], "IC"), (1, DAY[0], "IC"), (1, DAY[2], " ic "),
                                 (1, DAY[4], "AA"), (2, DAY[0], None)], schema)
    two = spark.createDataFrame([(1, DAY[1], "AO"), (1, DAY[5], "IC"), (3, DAY[3], "")], schema)
    expected = [(1, 1, "IC", 2, False), (1, 2, "AO", 3, False), (1, 3, "IC", 5, False),
                (1, 5, "AA", 6, False), (1, 6, "IC", None, True), (2, 1, "UNK", None, True),
                (3, 4, "", None, True)]
    for name, order in (("forth", [one, two]), ("back", [two, one]), ("again", [one, two, one])):
        for i, delivery in enumerate(order):
            cases.load_statuses(delivery, f"{tmp_path}/{name}", f"load{i}")
        assert _periods(spark, f"{tmp_path}/{name}") == expected


def test_outcomes_count_the_newest_version(spark):
    rows = spark.createDataFrame(
        [(1, DAY[0], 510, "IC"), (1, DAY[1], 510, "aa "), (2, DAY[0], 510, "IC"), (3, DAY[0], None, None)],
        "dr_no long, ingested_at timestamp, crm_cd int, status string")
    assert {tuple(r) for r in cases.case_outcomes_by_offence(rows).collect()} == {
        (510, "AA", 1, 0.5), (510, "IC", 1, 0.5), (-1, "UNK", 1, 1.0)}


def _monthly(spark, counts):
    return spark.createDataFrame([(d, m // 12, m % 12 + 1, n) for d, m, n in counts],
                                 "division string, year int, month int, n long")


def _reports(spark, rows):
    return spark.createDataFrame(rows, "dr_no long, ingested_at timestamp, area int, premis_cd int, "
                                       "crm_cd int, time_occ int, weapon_used_cd int")


def test_weapon_model(spark):
    past = _reports(spark, [(i, DAY[0], 1, 101, 210 if i % 2 else 510, 1200, 400 if i % 2 else None)
                            for i in range(200)])
    new = _reports(spark, [(1, DAY[1], 1, 101, 210, 1200, 400), (900, DAY[1], 1, 101, 210, 1200, None),
                           (901, DAY[1], 1, 101, 510, 1200, 400), (902, DAY[1], 77, 77, 77, 77, -1),
                           (903, DAY[1], None, None, None, None, None), (901, DAY[2], 1, 1, 1, 1, None)])
    found = {r.dr_no: r for r in armed.predict_weapon_involvement(past, new).collect()}
    assert {k: r.armed for k, r in found.items()} == {900: 0, 901: 1, 902: 0, 903: 0}
    assert found[900].probability > 0.9 > 0.1 > found[901].probability
    assert all(0 <= r.probability <= 1 for r in found.values())
    hidden = new.withColumn("weapon_used_cd", F.lit(None).cast("int"))
    for r in armed.predict_weapon_involvement(past, hidden).collect():
        assert r.probability == pytest.approx(found[r.dr_no].probability)
    nothing = armed.predict_weapon_involvement(past.limit(0), new)
    assert all(r.probability == pytest.approx(0.5) for r in nothing.collect())
