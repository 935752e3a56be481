"""Corrections bring the fact to each report's newest version, once."""

import tempfile

from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans.corrections import CHANGES, CHANGES_SCHEMA, apply_corrections
from blotter.plans.warehouse import build_crime_warehouse, load_delivery, read_star
from blotter.sinks.tables import read_batch


def test_fact_follows_the_newest_version(spark, data_dir):
    src, target = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    raw, late = jobs.raw_reports(spark, src), jobs.late_reports(spark, src)
    build_crime_warehouse(raw, jobs.age_bands(spark, src), target)
    before = {r.dr_no: r for r in load_delivery(late, target, "late")["fact_crime"].collect()}
    records = raw.unionByName(late)
    apply_corrections(records, target, "fix")
    star = read_star(spark, target)
    after = {r.dr_no: r for r in star["fact_crime"].collect()}
    assert len(after) == star["fact_crime"].count() == len(before)

    newest = records.groupBy("dr_no").agg(F.max(F.struct("ingested_at", "vict_age", "lat")).alias("v"),
                                          F.count_distinct("ingested_at").alias("n")).collect()
    for r in newest:
        assert (after[r.dr_no].vict_age, after[r.dr_no].lat) == (r.v.vict_age, r.v.lat)
        assert r.n > 1 or after[r.dr_no] == before[r.dr_no]
    assert after != before

    apply_corrections(records, target, "fix")
    apply_corrections(records, target, "again")
    assert {r.dr_no: r for r in read_star(spark, target)["fact_crime"].collect()} == after
    assert read_batch(spark, target, "fact_crime", "again").isEmpty()
    assert not read_batch(spark, target, CHANGES, "fix", CHANGES_SCHEMA).isEmpty()
