"""Deliveries that arrive as CSV files whose columns may stand in any order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S
from blotter.sources.raw import SchemaMismatch

# Stands for a quoted empty field while reading; an unquoted one is NULL.
EMPTY = "\u0001empty\u0001"
# Quotes inside a text are doubled, backslashes mean nothing, and a quoted text may hold line breaks.
# A file with such a text is read by one task; all other files are read in pieces (see `_layouts`).
FORMAT = {"header": True, "enforceSchema": False, "quote": '"', "escape": '"',
          "nullValue": "", "emptyValue": EMPTY, "mode": "PERMISSIVE",
          "columnNameOfCorruptRecord": "_record"}


class Delivery(NamedTuple):
    """Typed rows, and the records set aside: all columns as text, with the file they came from."""

    rows: DataFrame
    rejected: DataFrame


def _holds_whole_records(line: Column) -> Column:
    """Whether a line that starts with a record also ends with one, read the same with or without its
    neighbours: every quote in it belongs to a field quoted from end to end."""
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^|,)"[^"]*+"(?=,|\z)', "$1")
    blank = (line != "") & ~F.rlike(line, F.lit(r"[^\x00-\x20]"))  # a record only where lines aren't read alone
    return ~F.contains(unquoted, F.lit('"')) & ~F.contains(line, F.lit("\r")) & ~blank


def _layouts(spark: SparkSession, path: str, declared: list[str]) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files under `path` by the column names of their header, in the header's order, and by whether
    a text in them may go on over a line break. Only file names and headers reach the Spark driver."""
    files = {r.path for r in spark.read.format("binaryFile").load(path).where("length > 0")
             .select("path").collect()}
    value = F.col("value")
    plain = F.regexp_replace(F.substring_index(value, "\r", 1), '["\\uFEFF]', "")
    names = F.transform(F.split(plain, ","), lambda name: F.trim(name))
    header = F.when(F.contains(value, F.lit(declared[0])) & (F.size(F.array_except(F.lit(declared), names)) == 0), names)
    returns = F.endswith(value, F.lit("\r"))
    line = F.when(returns, F.expr("left(value, length(value) - 1)")).otherwise(value)
    found = (spark.read.text(path, lineSep="\n").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.collect_set(header).alias("headers"),
                  (F.bool_and(_holds_whole_records(line)) & (F.min(returns) == F.max(returns))).alias("by_line"))
             .where(F.size("headers") > 0).collect())
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in found:
        for names_found in row.headers:
            layouts.setdefault((tuple(names_found), not row.by_line), []).append(row.file)
    lacking = len(files) - len(found)
    if lacking:
        raise SchemaMismatch(f"{path}: {lacking} of {len(files)} files lack a declared column")
    return layouts


def _typed(field: T.StructField) -> Column:
    text = F.when(F.col(field.name) == EMPTY, F.lit("")).otherwise(F.col(field.name))
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def read_csv_delivery(spark: SparkSession, path: str, schema: T.StructType = S.RAW_SCHEMA,
                      required: tuple[str, ...] = ("dr_no", "ingested_at")) -> Delivery:
    """Read the CSV files under `path`, finding each declared column by its header name.

    A file whose header lacks a declared column is an error; further columns are left out. Records
    with too few or too many fields, with a value that does not fit its declared type or without a
    `required` value are set aside.
    """
    declared = schema.fieldNames()
    parts = []
    for (header, multi_line), files in _layouts(spark, path, declared).items():
        texts = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "_record")])
        parts.append(spark.read.options(**FORMAT, multiLine=multi_line).schema(texts).csv(files)
                     .select(*declared, "_record", F.col("_metadata.file_path").alias("file")))
    if not parts:
        empty = spark.createDataFrame([], schema)
        return Delivery(empty, empty.select(*[F.col(c).cast("string") for c in declared],
                                            F.lit("").alias("file")))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    bad = F.col("_record").isNotNull()
    for field in schema.fields:
        typed = _typed(field)
        bad = bad | (F.col(field.name).isNotNull() & typed.isNull())
        if field.name in required:
            bad = bad | F.col(field.name).isNull()
    rows = records.where(~bad).select(*[_typed(f).alias(f.name) for f in schema.fields])
    rejected = records.where(bad).select(
        *[F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in declared], "file")
    return Delivery(rows, rejected)
