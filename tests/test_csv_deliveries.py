"""CSV deliveries: columns found by name, texts kept exactly, misfits set aside. The files are made up."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from blotter.sources.csv import read_csv_delivery
from blotter.sources.raw import SchemaMismatch

SCHEMA = T.StructType([T.StructField("dr_no", T.LongType()), T.StructField("area", T.IntegerType()),
                       T.StructField("status", T.StringType()),
                       T.StructField("ingested_at", T.TimestampType())])
TIME = "2020-01-01T00:00:00.000001Z"


def _read(spark, folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return read_csv_delivery(spark, f"file://{folder}", SCHEMA)


def test_columns_are_found_by_name(spark, tmp_path):
    found = _read(spark, tmp_path, a=f"dr_no,area,status,ingested_at\n1,7,IC,{TIME}\n",
                  b=f'"status",more,ingested_at,area,dr_no\r\nAA,x,{TIME},8,2\r\n')
    assert {tuple(r)[:3] for r in found.rows.collect()} == {(1, 7, "IC"), (2, 8, "AA")}
    assert found.rows.first().ingested_at.microsecond == 1
    assert found.rejected.count() == 0


@pytest.mark.parametrize(("field", "text"), [
    ("", None), ('""', ""), ("  ", "  "), (" IC ", " IC "), ('"a,b"', "a,b"), ('"say ""x"""', 'say "x"'),
    ("a\\b\\", "a\\b\\"), ('"two\nlines"', "two\nlines")])
def test_texts_are_kept(spark, tmp_path, field, text):
    found = _read(spark, tmp_path, a=f"dr_no,status,area,ingested_at\n1,{field},,{TIME}\n")
    assert [(r.dr_no, r.status, r.area) for r in found.rows.collect()] == [(1, text, None)]


def test_misfits_are_set_aside(spark, tmp_path):
    found = _read(spark, tmp_path, a="dr_no,area,status,ingested_at\n"
                  f"1,7,IC,{TIME}\n2,x,IC,{TIME}\n3,1.5,IC,{TIME}\n4,7,IC,soon\n5,7,IC\n"
                  f"6,7,IC,{TIME},more\n,7,IC,{TIME}\n8,99999999999,IC,{TIME}\n")
    assert [r.dr_no for r in found.rows.collect()] == [1]
    assert {r.dr_no for r in found.rejected.collect()} == {"2", "3", "4", "5", "6", None, "8"}
    assert {r.area for r in found.rejected.where("dr_no in (2, 3)").collect()} == {"x", "1.5"}


def test_a_file_without_a_declared_column_is_rejected(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="1 of 2 files"):
        _read(spark, tmp_path, a=f"dr_no,area,status,ingested_at\n1,7,IC,{TIME}\n",
              b=f"dr_no,region,status,ingested_at\n2,7,IC,{TIME}\n")


def test_time_zone_of_a_timestamp_counts(spark, tmp_path):
    found = _read(spark, tmp_path, a="dr_no,area,status,ingested_at\n1,7,IC,2020-01-01T02:00:00+02:00\n")
    seconds = found.rows.selectExpr("unix_seconds(ingested_at) AS s").first().s
    assert seconds == dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc).timestamp()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_in_pieces(spark, tmp_path, end):
    lines = ["dr_no,status,area,ingested_at", *[f'{n},"a, ""b""",7,{TIME}' for n in range(20_000)]]
    (tmp_path / "a.csv").write_bytes((end.join(lines) + end).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = read_csv_delivery(spark, f"file://{tmp_path}", SCHEMA)
        assert found.rows.rdd.getNumPartitions() > 4
        assert found.rows.where("status = 'a, \"b\"' AND area = 7").distinct().count() == 20_000
        assert found.rejected.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", ['"x\n2,y,7,z"', '"x\r2,y,7,z"', '"""\n"""', '"\n\n"', '","",\n"', "x\ry"])
def test_a_line_break_never_cuts_a_text(spark, tmp_path, text):
    (tmp_path / "a.csv").write_bytes(f"dr_no,status,area,ingested_at\n1,{text},7,{TIME}\n3,,7,{TIME}\n".encode())
    found = read_csv_delivery(spark, f"file://{tmp_path}", SCHEMA)
    kept = text[1:-1].replace('""', '"') if text.startswith('"') else text
    assert {(r.dr_no, r.status) for r in found.rows.collect()} == {(1, kept), (3, None)}
    assert found.rejected.count() == 0
