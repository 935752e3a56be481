"""Physical plans: no nested-loop joins, Cartesian products or Python evaluation anywhere, and
no description text read for the fact."""

import contextlib
import io

import pytest

from blotter import jobs
from blotter import schemas as S
from blotter.plans.fact import build_fact

FORBIDDEN = ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_load_plan(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    star = jobs.warehouse_for(spark, src)
    plan = plan_text(build_fact(jobs.raw_reports(spark, src), {t: star[t] for t in S.DIMENSIONS}))
    assert not [w for w in FORBIDDEN if w in plan]
    assert plan.count("BroadcastHashJoin") >= 7
    scan = next(line for line in plan.splitlines() if "crime_reports.parquet" in line or
                "ReadSchema: struct<dr_no" in line)
    assert scan
    assert "crm_cd_desc" not in plan.split("ReadSchema: struct<dr_no")[1].split("\n")[0]


@pytest.mark.parametrize("name", [
    "validate_warehouse_load", "check_referential_integrity", "check_unique_keys",
    "division_volatility", "division_volatility_zero_filled", "volatility_dashboard",
    "localized_instability_ranking", "weapon_risk_by_premise_division", "weapon_risk_analysis",
    "area_comparison", "district_comparison", "demographic_distribution", "description_conflicts",
    "repeated_report_ids", "premises_volume_vs_risk"])
def test_analysis_plans(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [w for w in FORBIDDEN if w in plan]


def test_key_filters_reach_the_fact_scan(spark, data_dir):
    from pyspark.sql import functions as F
    fact = jobs.warehouse_for(spark, f"{data_dir}/sf0.001")["fact_crime"]
    for key in S.FACT_KEYS:
        plan = plan_text(fact.where(F.col(key) == 3).select("dr_no"))
        scan = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert scan and f"EqualTo({key},3)" in scan[0]
        read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
        assert "vict_sex" not in read


def test_reports_sent_once_are_not_shuffled(spark, data_dir):
    plan = plan_text(jobs.dedupe_reports(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("(1) ")[0].splitlines()
    once = next(i for i, line in enumerate(tree) if "BroadcastHashJoin LeftAnti" in line)
    several = next(i for i, line in enumerate(tree) if "BroadcastHashJoin LeftSemi" in line)
    assert not [line for line in tree[:once] if "Aggregate" in line or " Exchange" in line]
    assert [line for line in tree[once:several] if " Exchange" in line]
