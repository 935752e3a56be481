"""Stored layouts and exported copies."""

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import schemas as S
from blotter.__main__ import main as cli
from blotter.functions import occurrence_date
from blotter.operators.keys import insert_if_absent
from blotter.plans.versions import read_version
from blotter.sinks.tables import _on_hilbert_curve, clustered_fact_writer, curve_fact_writer


def test_clustered_fact_files_cover_disjoint_date_ranges(spark, data_dir):
    fact = jobs.warehouse_for(spark, f"{data_dir}/sf0.01")["fact_crime"]
    path = tempfile.mkdtemp(prefix="run-") + "/fact"
    # Small data would be coalesced into one file; keep the range partitions to inspect them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered_fact_writer(fact.repartition(4)).parquet(path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        meta = pq.read_metadata(f)
        if meta.num_rows == 0:
            continue
        col = meta.schema.to_arrow_schema().get_field_index("date_key")
        stats = [meta.row_group(i).column(col).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats if s.has_min_max),
                       max(s.max for s in stats if s.has_min_max)))
    assert len(ranges) > 1
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    back = spark.read.schema(S.FACT_CRIME).parquet(path)
    assert sorted(back.collect()) == sorted(fact.collect())


def test_strict_date_parsing_fails_on_bad_text(spark):
    df = spark.createDataFrame([("03/01/2020",), (None,), ("02/30/2021",)], "s string")
    assert df.select(occurrence_date("s")).where("1 = 1").count() == 3
    with pytest.raises(Exception, match="not a valid date"):
        df.select(occurrence_date("s", strict=True)).collect()


def test_insert_if_absent_is_null_safe_and_idempotent(spark):
    existing = spark.createDataFrame([(1, None, "a")], "k1 int, k2 string, v string")
    incoming = spark.createDataFrame([(1, None, "b"), (2, "x", "c"), (2, "x", "d")],
                                     "k1 int, k2 string, v string")
    added = insert_if_absent(existing, incoming, ["k1", "k2"], ["v"])
    assert [tuple(r) for r in added.collect()] == [(2, "x", "c")]
    grown = existing.unionByName(added)
    assert insert_if_absent(grown, incoming, ["k1", "k2"], ["v"]).count() == 0


def test_command_line_build_and_job(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-")
    cli(["build", "--raw", f"{src}/crime_reports.parquet", "--bands", f"{src}/age_bands.parquet",
         "--target", target])
    fact = spark.read.schema(S.FACT_CRIME).parquet(f"{target}/fact_crime")
    assert fact.count() == jobs.raw_reports(spark, src).select("dr_no").distinct().count()
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    cli(["publish", "--raw", f"{src}/crime_reports.parquet", "--bands", f"{src}/age_bands.parquet", "--store", f"{out}-store"])
    assert read_version(spark, f"{out}-store")["dim_age_group"].count() == 8
    cli(["job", "area_comparison", "--source-dir", src, "--out", out])
    assert spark.read.parquet(out).agg(F.round(F.sum("share"), 3)).first()[0] == 1.0


def test_curve_layout_skips_files_for_ranges_of_either_key(spark, data_dir):
    fact = jobs.warehouse_for(spark, f"{data_dir}/sf0.01")["fact_crime"]
    path = tempfile.mkdtemp(prefix="run-") + "/fact"
    curve_fact_writer(fact, files=32).parquet(path)
    stored = spark.read.schema(S.FACT_CRIME).parquet(path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
    for key in ("date_key", "area_key"):
        files = (stored.groupBy("_metadata.file_path").agg(F.min(key).alias("low"), F.max(key).alias("high")).collect())
        cuts = fact.selectExpr(f"percentile({key}, array(0, 0.25, 0.5, 0.75, 1))").first()[0]
        read = [sum(f.low <= high and f.high >= low for f in files if f.low is not None)
                for low, high in zip(cuts, cuts[1:], strict=False)]
        assert len(files) == 32 and max(read) <= 16, read


def test_hilbert_curve_visits_neighbours_in_turn(spark):
    cells = spark.range(256).select((F.col("id") % 16).cast("int").alias("x"), (F.col("id") / 16).cast("int").alias("y"))
    way = [(r.x, r.y) for r in cells.orderBy(_on_hilbert_curve(F.col("x"), F.col("y"), 4)).collect()]
    assert all(abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1 for a, b in zip(way, way[1:], strict=False))
