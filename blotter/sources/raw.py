"""Raw deliveries read with their declared schema."""

from __future__ import annotations

from pyspark.errors import PySparkException as SparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter import schemas as S


class SchemaMismatch(ValueError):
    """A delivery whose column names or types differ from the declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    if not S.same_columns(actual, declared):
        got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in actual.fields)
        want = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared.fields)
        raise SchemaMismatch(f"{what}: columns ({got}) differ from the declared ({want})")


def check_files(spark: SparkSession, paths: list[str], declared: T.StructType, what: str) -> None:
    """Check the columns that the Parquet files under `paths` hold together. Spark merges the footers
    on the executors; a column that any file renames or retypes makes the check fail."""
    try:
        found = spark.read.option("mergeSchema", True).parquet(*paths).schema
    except SparkException as e:
        if "MERGE_SCHEMA" not in str(e):
            raise
        raise SchemaMismatch(f"{what}: files differ in their column types") from e
    check_schema(found, declared, what)


def read_declared(spark: SparkSession, source: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read a table name or a Parquet/CSV path and check it against `schema`.

    Parquet sources are checked against the footers of all their files before the declared schema is
    applied, so a delivery with renamed, missing or retyped columns is rejected rather than read
    as NULLs. Catalog tables are checked against their catalog schema.
    """
    if "/" not in source and ":" not in source:
        df = spark.table(source)
        check_schema(df.schema, schema, source)
        return df
    if fmt == "parquet":
        check_files(spark, [source], schema, source)
        return spark.read.schema(schema).parquet(source)
    # Without enforceSchema, a CSV header in another order is an error instead of shifted columns.
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .format(fmt).load(source))


def read_raw(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """A raw incident delivery with the declared 24-column schema."""
    return read_declared(spark, source, S.RAW_SCHEMA, fmt)


def read_age_bands(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The victim-age bands (label, age_min, age_max)."""
    return read_declared(spark, source, S.AGE_BANDS_SCHEMA, fmt)


def table_in(folder: str, name: str) -> str:
    """Path of the Parquet table `name` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
