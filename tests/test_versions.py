"""Readers of a versioned warehouse see complete versions only."""

import tempfile

import pytest

from blotter import jobs
from blotter import schemas as S
from blotter.operators.lookups import row_counts
from blotter.plans import versions


def test_a_stopped_refresh_changes_nothing_for_readers(spark, data_dir):
    src, ns = f"{data_dir}/sf0.001", "versions_test"
    store, bands = tempfile.mkdtemp(prefix="run-"), jobs.age_bands(spark, src)
    late, raw = jobs.late_reports(spark, src), jobs.raw_reports(spark, src)
    with pytest.raises(ValueError, match="no version"):
        versions.read_version(spark, store)
    assert versions.publish_version(late, bands, store, ns) == 1
    before = versions.read_version(spark, store)
    counts = row_counts(before)
    dates = sorted(before["dim_date"].collect())

    for last in ["dim_area", "fact_crime"]:  # stops among the dimensions, and after the last table
        def stop(table, last=last):
            assert row_counts(versions.read_version(spark, store)) == counts
            if table == last:
                raise RuntimeError("stopped by the test")
        with pytest.raises(RuntimeError, match="stopped by the test"):
            versions.publish_version(raw, bands, store, ns, on_table_written=stop)
        assert row_counts(versions.read_version(spark, store)) == counts

    assert versions.publish_version(raw, bands, store, ns) == 2
    assert sorted(before["dim_date"].collect()) == dates  # tables opened earlier stay at their version
    sizes = {(r.version, r.table_name): (r.rows, r.is_current) for r in versions.version_sizes(spark, store).collect()}
    new = row_counts(versions.read_version(spark, store))
    assert sizes == {(v, t): (rows[t], v == 2) for v, rows in [(1, counts), (2, new)] for t in S.STAR_SCHEMAS}

    home = spark.catalog.currentDatabase()
    try:
        for version, rows in [(None, new), (1, counts)]:
            name = versions.use_version(spark, store, ns, version)
            assert {t.name: t.tableType for t in spark.catalog.listTables(name) if not t.isTemporary} == dict.fromkeys(
                S.STAR_SCHEMAS, "EXTERNAL")
            assert spark.sql("SELECT count(*) FROM fact_crime JOIN dim_crime USING (crime_key)").first()[0] == rows["fact_crime"]
    finally:
        spark.catalog.setCurrentDatabase(home)
