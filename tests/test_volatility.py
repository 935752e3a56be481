"""Volatility formulas on a small hand-worked series (a dash is a month with no row).

    division  month 1, 2, 3   mean  volatility  index     index with zero fill
    A         10, 20, 30      20    10          0.5       0.5
    B         20, 20, 20      20    0           0         0
    C         6,  -,  12      9     4.242641    0.471405  1
    D         5,  -,  -       5     NULL        NULL      1.732051
"""

import pytest

from blotter.plans import volatility as V

ROWS = [("A", 2020, 1, 10), ("A", 2020, 2, 20), ("A", 2020, 3, 30),
        ("B", 2020, 1, 20), ("B", 2020, 2, 20), ("B", 2020, 3, 20),
        ("C", 2020, 1, 6), ("C", 2020, 3, 12), ("D", 2020, 1, 5)]


@pytest.fixture(scope="module")
def monthly(spark):
    return spark.createDataFrame(ROWS, "division string, year int, month int, n bigint")


def test_volatility(monthly):
    got = {r.division: r for r in V.division_volatility(monthly).collect()}
    assert (got["A"].mean_n, got["A"].volatility, got["A"].volatility_index) == (20, 10, 0.5)
    assert got["B"].volatility_index == 0
    assert (got["C"].volatility, got["C"].volatility_index) == (4.242641, 0.471405)
    assert got["D"].volatility is None and got["D"].volatility_index is None
    assert [got[d].rank for d in "ACBD"] == [1, 2, 3, 4]


def test_zero_filled(monthly):
    got = {r.division: r for r in V.division_volatility_zero_filled(monthly).collect()}
    assert {d: r.months for d, r in got.items()} == {"A": 3, "B": 3, "C": 3, "D": 3}
    assert got["C"].volatility_index == 1.0
    assert got["D"].volatility_index == 1.732051
    assert got["A"].volatility_index == 0.5


def test_zero_filled_equals_materialised_zeros(spark):
    import random
    rng = random.Random(3)
    rows = [(f"d{d}", 2020 + m // 12, m % 12 + 1, rng.randint(1, 10 ** 6))
            for d in range(6) for m in range(40) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "division string, year int, month int, n bigint")
    periods = sorted({(y, m) for _, y, m, _ in rows})
    got = {r.division: r.volatility_index
           for r in V.division_volatility_zero_filled(df).collect()}
    for d in {r[0] for r in rows}:
        series = [next((n for dd, y, m, n in rows if dd == d and (y, m) == p), 0) for p in periods]
        mean = sum(series) / len(series)
        sd = (sum((x - mean) ** 2 for x in series) / (len(series) - 1)) ** 0.5
        assert got[d] == pytest.approx(sd / mean, abs=1e-6)


def test_demand_baseline_gap_and_deviation(monthly):
    demand = {r.month: r.demand for r in V.citywide_demand(monthly).collect()}
    assert demand == {1: 41, 2: 40, 3: 62}
    base = {r.month: r.baseline for r in V.seasonal_baseline(monthly).collect()}
    assert base == {1: 0.86014, 2: 0.839161, 3: 1.300699}
    gaps = {(r.division, r.month): r.capacity_gap for r in V.capacity_gap(monthly).collect()}
    assert [gaps[("A", m)] for m in (1, 2, 3)] == [10, 0, -10]
    dev = {(r.division, r.month): r for r in V.baseline_deviation(monthly).collect()}
    assert [dev[("A", m)].normalized for m in (1, 2, 3)] == [0.5, 1, 1.5]
    assert [dev[("A", m)].deviation for m in (1, 2, 3)] == [-0.36014, 0.160839, 0.199301]


def test_normalized_index_equals_volatility_index(monthly):
    a = {r.division: r.volatility_index for r in V.division_volatility(monthly).collect()}
    b = {r.division: r.normalized_index
         for r in V.normalized_division_volatility(monthly).collect()}
    assert a == b


def test_month_matrix(monthly):
    got = {r.division: r for r in V.month_matrix(monthly).collect()}
    assert (got["C"].m01, got["C"].m02, got["C"].m03, got["C"].m12, got["C"].total) == (6, 0, 12, 0, 18)


def test_laws_on_built_star(spark, data_dir):
    from pyspark.sql import functions as F

    from blotter import jobs
    star = jobs.warehouse_for(spark, f"{data_dir}/sf0.001")
    monthly = V.monthly_division_counts(star)
    with_keys = star["fact_crime"].where("date_key IS NOT NULL AND area_key IS NOT NULL").count()
    assert monthly.agg(F.sum("n")).first()[0] == with_keys
    gaps = V.capacity_gap(monthly).groupBy("division").agg(F.sum("capacity_gap").alias("s"))
    assert all(abs(r.s) < 1e-4 for r in gaps.collect())
    base = V.seasonal_baseline(monthly).agg(F.avg("baseline")).first()[0]
    assert base == pytest.approx(1.0, abs=1e-5)
