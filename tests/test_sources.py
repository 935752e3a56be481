"""Raw sources: catalog tables and CSV files read with the declared schema."""

import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter import schemas as S
from blotter.sources.raw import SchemaMismatch, read_raw


def test_catalog_table_source(spark, data_dir):
    raw = jobs.raw_reports(spark, f"{data_dir}/sf0.001")
    raw.createOrReplaceTempView("raw_reports_view")
    assert read_raw(spark, "raw_reports_view").count() == raw.count()
    raw.drop("status").createOrReplaceTempView("raw_reports_short")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, "raw_reports_short")


def test_csv_source_gets_declared_types(spark, data_dir):
    raw = jobs.raw_reports(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="run-") + "/raw_csv"
    raw.write.option("header", True).csv(path)
    back = read_raw(spark, path, fmt="csv")
    assert [(f.name, f.dataType) for f in back.schema.fields] == \
        [(f.name, f.dataType) for f in S.RAW_SCHEMA.fields]
    assert back.count() == raw.count()
    assert back.agg(F.sum("vict_age")).first()[0] == raw.agg(F.sum("vict_age")).first()[0]
