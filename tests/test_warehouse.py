"""Warehouse builds and loads: empty input, bad input, idempotent and restartable loads."""

import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import schemas as S
from blotter.operators.lookups import row_counts
from blotter.plans import quality
from blotter.plans.warehouse import build_crime_warehouse, load_delivery, read_star
from blotter.sources.raw import SchemaMismatch, read_raw


def _contents(star):
    return {t: sorted(tuple(r) for r in df.collect()) for t, df in star.items()}


def test_empty_raw_table(spark, data_dir):
    bands = jobs.age_bands(spark, f"{data_dir}/sf0.001")
    raw = spark.createDataFrame([], S.RAW_SCHEMA)
    star = build_crime_warehouse(raw, bands, tempfile.mkdtemp(prefix="run-"))
    counts = row_counts(star)
    assert counts == {"dim_date": 0, "dim_area": 0, "dim_crime": 1, "dim_premis": 1,
                      "dim_weapon": 1, "dim_status": 1, "dim_age_group": 8, "fact_crime": 0}
    checks = quality.validate_warehouse_load(raw, star).first().asDict()
    assert set(checks.values()) == {0}
    assert {r.rows for r in quality.count_unknown_members(star).collect()} == {0}


def test_null_report_number_fails_the_load(spark, data_dir):
    bands = jobs.age_bands(spark, f"{data_dir}/sf0.001")
    raw = jobs.raw_reports(spark, f"{data_dir}/sf0.001").limit(20)
    # A record with a NULL report number, made up for the test.
    bad = raw.unionByName(raw.limit(1).withColumn("dr_no", F.lit(None).cast("bigint")))
    with pytest.raises(Exception, match="NULL dr_no"):
        build_crime_warehouse(bad, bands, tempfile.mkdtemp(prefix="run-"))


def test_delivery_with_other_columns_is_rejected(spark, data_dir):
    path = tempfile.mkdtemp(prefix="run-") + "/bad"
    raw = jobs.raw_reports(spark, f"{data_dir}/sf0.001")
    # A delivery with a retyped column, made up for the test.
    raw.withColumn("vict_age", F.col("vict_age").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, path)


def test_repeated_and_restarted_loads_change_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-")
    build_crime_warehouse(jobs.raw_reports(spark, src), jobs.age_bands(spark, src), target)
    late = jobs.late_reports(spark, src)
    first = _contents(load_delivery(late, target, "late"))
    # The same delivery under a new id adds nothing; re-running the same id rewrites it.
    assert _contents(load_delivery(late, target, "late-again")) == first
    assert _contents(load_delivery(late, target, "late")) == first


def test_load_never_changes_existing_rows(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-")
    before = _contents(build_crime_warehouse(jobs.raw_reports(spark, src),
                                             jobs.age_bands(spark, src), target))
    after = _contents(load_delivery(jobs.late_reports(spark, src), target, "late"))
    for table, rows in before.items():
        assert set(rows) <= set(after[table]), table
    facts = {r[0] for r in after["fact_crime"]}
    raw_ids = {r.dr_no for r in jobs.raw_reports(spark, src).select("dr_no").distinct().collect()}
    late_ids = {r.dr_no for r in jobs.late_reports(spark, src).select("dr_no").distinct().collect()}
    assert facts == raw_ids | late_ids


def test_after_full_build_checks_are_clean(spark, data_dir):
    star = jobs.warehouse_for(spark, f"{data_dir}/odd")
    assert {r.orphan_rows for r in quality.check_referential_integrity(star).collect()} == {0}
    for r in quality.check_unique_keys(star).collect():
        assert r.duplicate_values == 0
        if r.key_columns != "area,area_name,rpt_dist_no":
            assert r.null_rows == 0
    nulls = quality.audit_null_keys(star["fact_crime"]).first()
    assert (nulls.crime_null, nulls.premis_null, nulls.weapon_null, nulls.status_null,
            nulls.age_group_null) == (0, 0, 0, 0, 0)


def test_results_ignore_input_partitioning(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    raw = jobs.raw_reports(spark, src)
    bands = jobs.age_bands(spark, src)
    a = build_crime_warehouse(raw, bands, tempfile.mkdtemp(prefix="run-"))
    b = build_crime_warehouse(raw.repartition(13, "area"), bands, tempfile.mkdtemp(prefix="run-"))
    assert _contents(a) == _contents(b)


class Stop(Exception):
    pass


def test_load_restarted_after_a_stop_ends_like_one_run(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    raw, bands, late = (jobs.raw_reports(spark, src), jobs.age_bands(spark, src),
                        jobs.late_reports(spark, src))
    once = tempfile.mkdtemp(prefix="run-")
    build_crime_warehouse(raw, bands, once)
    expected = _contents(load_delivery(late, once, "late"))
    stopped = tempfile.mkdtemp(prefix="run-")
    build_crime_warehouse(raw, bands, stopped)
    written = []

    def stop_after_two(table):
        written.append(table)
        if len(written) == 2:
            raise Stop(table)

    with pytest.raises(Stop):
        load_delivery(late, stopped, "late", on_table_written=stop_after_two)
    assert _contents(load_delivery(late, stopped, "late")) == expected


def test_full_refresh_stores_its_load_checks(spark, data_dir):
    from blotter.plans.quality import full_refresh
    src = f"{data_dir}/sf0.001"
    raw = jobs.raw_reports(spark, src)
    star, checks = full_refresh(raw, jobs.age_bands(spark, src), tempfile.mkdtemp(prefix="run-"))
    row = checks.first()
    assert row.raw_rows == raw.count() and row.fact_rows == star["fact_crime"].count()
    assert row.row_difference == row.raw_rows - row.fact_rows


def test_repeating_an_earlier_load_leaves_later_ones_intact(spark, data_dir):
    src, target = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    build_crime_warehouse(jobs.raw_reports(spark, src), jobs.age_bands(spark, src), target)
    late = jobs.late_reports(spark, src)
    # Two made-up deliveries that share an offence code the warehouse lacks.
    a, b = (late.where(f"dr_no % 2 = {k}").withColumn("crm_cd", F.lit(4321)) for k in (0, 1))
    load_delivery(a, target, "a")
    after = _contents(load_delivery(b, target, "b"))
    assert _contents(load_delivery(a, target, "a")) == after
    for delivery, load_id, reason in ((b, "full", "full refresh"), (b, "a", "another delivery")):
        with pytest.raises(ValueError, match=reason):
            load_delivery(delivery, target, load_id)
    assert _contents(read_star(spark, target)) == after


def test_a_rejected_refresh_leaves_the_warehouse_and_a_good_one_replaces_it(spark, data_dir):
    src, target = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    raw, bands, late = (jobs.raw_reports(spark, src), jobs.age_bands(spark, src),
                        jobs.late_reports(spark, src))
    fresh = _contents(build_crime_warehouse(raw, bands, target))
    before = _contents(load_delivery(late, target, "late"))
    bad = late.unionByName(late.limit(1).withColumn("dr_no", F.lit(None).cast("bigint")))
    with pytest.raises(ValueError, match="NULL dr_no"):
        build_crime_warehouse(bad, bands, target)
    assert _contents(read_star(spark, target)) == before
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert _contents(build_crime_warehouse(raw, bands, target)) == fresh
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_one_bad_file_in_a_delivery_is_rejected(spark, data_dir):
    path = tempfile.mkdtemp(prefix="run-") + "/delivery"
    raw = jobs.raw_reports(spark, f"{data_dir}/sf0.001")
    raw.write.parquet(path)
    raw.limit(5).withColumnRenamed("area_name", "division").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, path)


def test_analyses_follow_a_replaced_source(spark, data_dir):
    folder, src = tempfile.mkdtemp(prefix="run-"), f"{data_dir}/sf0.001"
    jobs.age_bands(spark, src).write.parquet(f"{folder}/age_bands.parquet")
    raw = jobs.raw_reports(spark, src)
    raw.write.parquet(f"{folder}/crime_reports.parquet")
    old = jobs.area_comparison(spark, folder)
    count = old.count()
    raw.withColumn("area_name", F.lit("Renamed")).write.mode("overwrite").parquet(
        f"{folder}/crime_reports.parquet")
    assert {r[0] for r in jobs.area_comparison(spark, folder).collect()} == {"Renamed"}
    assert old.count() == count > 1


def test_repeated_rows_count_in_what_a_load_id_stands_for(spark, data_dir):
    src, target = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    build_crime_warehouse(jobs.raw_reports(spark, src).limit(50), jobs.age_bands(spark, src), target)
    a, b, c = (jobs.late_reports(spark, src).where(f"dr_no = {r.dr_no}").limit(1)
               for r in jobs.late_reports(spark, src).select("dr_no").distinct().orderBy("dr_no").limit(3).collect())
    load_delivery(a.union(a).union(b), target, "late")
    with pytest.raises(ValueError, match="another delivery"):
        load_delivery(c.union(c).union(b), target, "late")
