"""Raw history: distinct record versions, order-independent, re-loads add nothing."""

import tempfile

import pytest

from blotter import jobs
from blotter import schemas as S
from blotter.__main__ import main as cli
from blotter.streaming.ingest import append_versions, ingest_deliveries, read_history
from tests.compare import normalized


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_either_order_and_reloads(spark, data_dir):
    src = f"{data_dir}/odd"
    a, b = jobs.raw_reports(spark, src), jobs.late_reports(spark, src)
    one = ingest_deliveries({"a": a, "b": b}, tempfile.mkdtemp(prefix="run-"))
    target = tempfile.mkdtemp(prefix="run-")
    other = ingest_deliveries({"b": b, "a": a}, target)
    assert _rows(one) == _rows(other)
    before = read_history(spark, target).count()
    append_versions(a, target, "a-again")
    append_versions(b, target, "b")
    assert read_history(spark, target).count() == before
    distinct = a.unionByName(b).select("dr_no", "ingested_at").distinct().count()
    assert before == distinct
    assert one.columns == S.RAW_SCHEMA.fieldNames()


def test_command_line_load_adds_late_reports(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-")
    cli(["build", "--raw", f"{src}/crime_reports.parquet", "--bands", f"{src}/age_bands.parquet",
         "--target", target])
    cli(["load", "--raw", f"{src}/crime_reports_late.parquet", "--target", target,
         "--load-id", "late"])
    fact = spark.read.schema(S.FACT_CRIME).parquet(f"{target}/fact_crime")
    ids = (jobs.raw_reports(spark, src).unionByName(jobs.late_reports(spark, src))
           .select("dr_no").distinct().count())
    assert fact.count() == ids


def test_command_line_sets_job_parameters(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-") + "/rows"
    job = ["job", "weapon_risk_by_division", "--source-dir", f"{data_dir}/sf0.001", "--out", out]
    cli([*job, "--set", "min_division=45", "--set", "rule=code"])
    rows = spark.read.parquet(out).collect()
    assert rows and min(r.incidents for r in rows) > 45
    with pytest.raises(SystemExit):
        cli([*job, "--set", "min_divisions=45"])
