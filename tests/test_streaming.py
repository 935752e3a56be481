"""Streams give the batch results however the input is split, and survive a restart."""

import os
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException

from blotter import jobs
from blotter.plans import quality
from blotter.plans.warehouse import build_crime_warehouse, load_delivery, read_star
from blotter.streaming import facts, ingest, monthly
from blotter.streaming.ingest import read_history
from tests.compare import normalized


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """Both deliveries of the smallest tables, cut into files by landing time, oldest first."""
    src = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-")
    rows = jobs.raw_reports(spark, src).unionByName(jobs.late_reports(spark, src))
    cuts = [int(c) for c in rows.selectExpr(
        "percentile(unix_micros(ingested_at), array(0.25, 0.5, 0.75))").first()[0]]
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = rows
        if lo is not None:
            part = part.where(f"unix_micros(ingested_at) >= {lo}")
        if hi is not None:
            part = part.where(f"unix_micros(ingested_at) < {hi}")
        path = f"{folder}/part-{i}"
        part.coalesce(1).write.parquet(path)
        stamp = time.time() - 100 + i
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (stamp, stamp))
    return f"{folder}/part-*", src


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_stream_ingest_in_batches_equals_batch_ingest(spark, landing):
    pattern, src = landing
    run = tempfile.mkdtemp(prefix="run-")
    q = ingest.start_raw_ingest(spark, [pattern], f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(read_history(spark, f"{run}/t")) == _rows(jobs.ingest_raw_deliveries(spark, src))


def test_a_backlog_of_many_files_takes_few_batches(spark, landing):
    src, folder = landing[1], tempfile.mkdtemp(prefix="run-")
    rows = jobs.raw_reports(spark, src)
    rows.repartition(12).write.parquet(f"{folder}/crime_reports.parquet")
    jobs.late_reports(spark, src).write.parquet(f"{folder}/crime_reports_late.parquet")
    history = jobs.stream_raw_ingest(spark, folder)
    loads = {os.path.basename(os.path.dirname(f)) for f in history.inputFiles()}
    assert 2 <= len(loads) <= 5
    assert _rows(history) == _rows(jobs.ingest_raw_deliveries(spark, src))


def test_stream_fact_load_does_not_depend_on_batches(spark, landing):
    pattern, src = landing
    out = []
    for per_trigger in (1, 4):
        run = tempfile.mkdtemp(prefix="run-")
        q = facts.start_fact_load(spark, [pattern], jobs.age_bands(spark, src), f"{run}/t",
                                  f"{run}/c", max_files_per_trigger=per_trigger)
        q.awaitTermination()
        out.append(_rows(facts.read_arrivals(spark, f"{run}/t")))
        star = read_star(spark, f"{run}/t")
        orphans = quality.check_referential_integrity(star).collect()
        assert {r.orphan_rows for r in orphans} == {0}
    assert out[0] == out[1]


def test_stream_counts_survive_a_restart(spark, landing):
    pattern, src = landing
    run = tempfile.mkdtemp(prefix="run-")
    # First run takes one file and stops; the restart picks up the rest from the checkpoint.
    first = monthly.start_monthly_counts(spark, [pattern], f"{run}/t", f"{run}/c",
                                         max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    again = monthly.start_monthly_counts(spark, [pattern], f"{run}/t", f"{run}/c",
                                         max_files_per_trigger=1)
    again.awaitTermination()
    once = tempfile.mkdtemp(prefix="run-")
    q = monthly.start_monthly_counts(spark, [pattern], f"{once}/t", f"{once}/c")
    q.awaitTermination()
    assert _rows(monthly.current_counts(spark, f"{run}/t")) == \
        _rows(monthly.current_counts(spark, f"{once}/t"))


@pytest.fixture(scope="module")
def backwards(spark, landing):
    """The same reports in files that arrive newest first, with a report that was re-sent with another
    date and area (made up for the test)."""
    _, src = landing
    folder = tempfile.mkdtemp(prefix="run-")
    rows = jobs.raw_reports(spark, src).unionByName(jobs.late_reports(spark, src))
    moved = rows.orderBy("dr_no", "ingested_at").limit(1).selectExpr(*[{
        "date_occ": "'01/02/2021 12:00:00 AM' AS date_occ", "area_name": "'Moved' AS area_name",
        "ingested_at": "ingested_at + INTERVAL 900 DAYS AS ingested_at"}.get(c, c)
        for c in rows.columns])
    middle = rows.selectExpr("percentile(unix_micros(ingested_at), 0.5)").first()[0]
    parts = [moved, rows.where(f"unix_micros(ingested_at) >= {int(middle)}"),
             rows.where(f"unix_micros(ingested_at) < {int(middle)}")]
    for i, part in enumerate(parts):
        path = f"{folder}/part-{i}"
        part.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (time.time() - 100 + i,) * 2)
    return f"{folder}/part-*", src


def test_earliest_version_counts_in_whatever_order_files_arrive(spark, landing, backwards):
    src = landing[1]
    found = []
    for pattern in (landing[0], backwards[0]):
        run = tempfile.mkdtemp(prefix="run-")
        facts.start_fact_load(spark, [pattern], jobs.age_bands(spark, src), f"{run}/t", f"{run}/c",
                              max_files_per_trigger=1).awaitTermination()
        monthly.start_monthly_counts(spark, [pattern], f"{run}/m", f"{run}/d",
                                     max_files_per_trigger=1).awaitTermination()
        star = read_star(spark, f"{run}/t")
        assert star["fact_crime"].count() == star["fact_crime"].select("dr_no").distinct().count()
        dated = (star["fact_crime"].join(star["dim_date"], "date_key")
                 .select("dr_no", "date_occ", "vict_age", "lat"))
        found.append([_rows(facts.read_arrivals(spark, f"{run}/t")), _rows(dated),
                      _rows(monthly.current_counts(spark, f"{run}/m"))])
    assert found[0] == found[1]


def _keyed(spark, target, pattern, bands, **options):
    return facts.start_fact_load(spark, [pattern], bands, f"{target}/t", f"{target}/c",
                                 max_files_per_trigger=1, keyed_state=True, **options)


def _fact(star):
    return _rows(star["fact_crime"].join(star["dim_date"], "date_key", "left")
                 .select("dr_no", "date_occ", "vict_age", "lat"))


def test_keyed_state_keeps_the_earliest_version_over_a_restart(spark, landing, backwards):
    src, run = landing[1], tempfile.mkdtemp(prefix="run-")
    bands = jobs.age_bands(spark, src)
    first = _keyed(spark, run, backwards[0], bands, available_now=False)
    deadline = time.time() + 240
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    _keyed(spark, run, backwards[0], bands).awaitTermination()
    built = build_crime_warehouse(jobs.raw_reports(spark, src).unionByName(jobs.late_reports(spark, src)), bands,
                                  tempfile.mkdtemp(prefix="run-"))
    star = read_star(spark, f"{run}/t")
    assert _fact(star) == _fact(built)
    assert {r.orphan_rows for r in quality.check_referential_integrity(star).collect()} == {0}


def test_keyed_state_knows_the_reports_that_batch_loads_stored(spark, landing):
    src, run = landing[1], tempfile.mkdtemp(prefix="run-")
    bands, raw, late = jobs.age_bands(spark, src), jobs.raw_reports(spark, src), jobs.late_reports(spark, src)
    for folder in ("t", "batch"):
        build_crime_warehouse(raw, bands, f"{run}/{folder}")
    _keyed(spark, run, f"{src}/crime_reports_l*.parquet", bands).awaitTermination()
    assert _fact(read_star(spark, f"{run}/t")) == _fact(load_delivery(late, f"{run}/batch", "late"))


def test_stream_rejects_a_file_with_a_renamed_column(spark, landing):
    _, src = landing
    folder = tempfile.mkdtemp(prefix="run-")
    rows = jobs.late_reports(spark, src)
    rows.write.parquet(f"{folder}/part-0")
    rows.withColumnRenamed("area_name", "division").write.parquet(f"{folder}/part-1")
    run = tempfile.mkdtemp(prefix="run-")
    q = ingest.start_raw_ingest(spark, [f"{folder}/part-*"], f"{run}/t", f"{run}/c")
    with pytest.raises(StreamingQueryException, match="differ from the declared"):
        q.awaitTermination()
