"""Laws the reports must satisfy on a built star."""

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import reports


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return jobs.warehouse_for(spark, f"{data_dir}/odd")


@pytest.mark.parametrize("report", ["area_comparison", "weapon_usage", "demographic_distribution",
                                    "premises_volume_ranking", "offence_volume_ranking"])
def test_shares_add_up_to_one(star, report):
    total = getattr(reports, report)(star).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-4)


def test_offence_trend_sums_to_monthly_trend(star):
    by_offence = (reports.crime_trend_by_offence(star).groupBy("year", "month")
                  .agg(F.sum("incidents").alias("incidents")))
    monthly = reports.crime_trend_by_month(star)
    assert sorted(by_offence.collect()) == sorted(monthly.select(*by_offence.columns).collect())


def test_district_shares_add_up_per_division(star):
    sums = (reports.district_comparison(star).groupBy("area_name")
            .agg(F.sum("division_share").alias("s")).collect())
    assert all(r.s == pytest.approx(1.0, abs=1e-4) for r in sums)


def test_late_load_only_adds(spark, data_dir):
    impact = jobs.late_report_impact(spark, f"{data_dir}/odd")
    assert impact.where("added < 0").count() == 0
    assert impact.agg(F.sum("added")).first()[0] > 0
