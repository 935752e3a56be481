"""Warehouse versions: a refresh that readers see whole or not at all.

Every refresh builds the eight tables in a folder of its own. Only when all are written does it append one
row to the table `published_versions`, as one file, so the new version appears in a single step. Readers
follow that table's newest row. A refresh that stops earlier leaves an unnamed folder that nobody reads,
and published versions are never written to again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S
from blotter.operators.lookups import row_counts
from blotter.plans.warehouse import Star, build_crime_warehouse, read_star, register_tables
from blotter.sinks.tables import table_exists, table_path

PUBLISHED = "published_versions"
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()), T.StructField("folder", T.StringType()),
    T.StructField("published_at", T.TimestampType())])


def publish_version(raw: DataFrame, bands: DataFrame, store: str, namespace: str | None = None,
                    on_table_written: Callable[[str], None] | None = None) -> int:
    """Build the warehouse of `raw` as the next version in `store`, publish it and return its number.

    With `namespace`, the tables are also registered in the catalog, as those of `namespace`_v<number>.
    Run one refresh of a store at a time.
    """
    spark = raw.sparkSession
    version = (published_versions(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"v{version}-{uuid.uuid4().hex[:12]}"
    build_crime_warehouse(raw, bands, f"{store.rstrip('/')}/{folder}", on_table_written=on_table_written)
    if namespace:
        register_tables(spark, f"{store.rstrip('/')}/{folder}", version_namespace(namespace, version))
    row = spark.createDataFrame([(version, folder)], "version int, folder string")
    (row.select("*", F.current_timestamp().alias("published_at")).coalesce(1)
     .write.mode("append").parquet(table_path(store, PUBLISHED)))
    return version


def published_versions(spark: SparkSession, store: str) -> DataFrame:
    """One row per published version: its number, folder and time."""
    if not table_exists(spark, store, PUBLISHED):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path(store, PUBLISHED))


def version_folder(spark: SparkSession, store: str, version: int | None = None) -> tuple[int, str]:
    """Number and folder of a published version, the newest unless one is named."""
    rows = published_versions(spark, store)
    row = (rows if version is None else rows.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    if row is None:
        raise ValueError(f"no version {'' if version is None else version} is published in {store}")
    return row.version, f"{store.rstrip('/')}/{row.folder}"


def read_version(spark: SparkSession, store: str, version: int | None = None) -> Star:
    """The eight tables of one published version, the newest unless one is named. What is read later
    from the returned tables is of the same version, whatever has been published since."""
    return read_star(spark, version_folder(spark, store, version)[1])


def version_namespace(namespace: str, version: int) -> str:
    return f"{namespace}_v{version}"


def use_version(spark: SparkSession, store: str, namespace: str, version: int | None = None) -> str:
    """Make a published version the session's current namespace and return that, so that SQL finds its
    tables by their plain names. They are registered first where the catalog lacks them."""
    version, folder = version_folder(spark, store, version)
    name = version_namespace(namespace, version)
    if not all(spark.catalog.tableExists(f"{name}.{table}") for table in S.STAR_SCHEMAS):
        register_tables(spark, folder, name)
    spark.catalog.setCurrentDatabase(name)
    return name


def version_sizes(spark: SparkSession, store: str) -> DataFrame:
    """One row per published version and table: its rows, and whether the version is the newest."""
    versions = [r.version for r in published_versions(spark, store).orderBy("version").collect()]
    rows = [(version, table, count, version == versions[-1]) for version in versions
            for table, count in row_counts(read_version(spark, store, version)).items()]
    return spark.createDataFrame(rows, "version int, table_name string, rows bigint, is_current boolean")
