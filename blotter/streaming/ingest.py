"""Raw history: one row per distinct record version (dr_no, ingested_at) over all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter import schemas as S
from blotter.operators.dedupe import distinct_versions
from blotter.operators.keys import absent_rows
from blotter.operators.lookups import BROADCAST_MAX_ROWS
from blotter.plans.fact import require_report_numbers
from blotter.sinks.tables import read_table, table_exists, write_batch
from blotter.sources.csv import read_csv_delivery
from blotter.sources.raw import check_schema
from blotter.streaming.sources import batch_name, checked, raw_stream

HISTORY = "raw_history"
REJECTED = "rejected_records"
VERSION = ["dr_no", "ingested_at"]


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All stored record versions."""
    return read_table(spark, target, HISTORY, schema=S.RAW_SCHEMA)


def append_versions(delivery: DataFrame, target: str, batch_id: str, table: str = HISTORY,
                    schema: T.StructType = S.RAW_SCHEMA) -> None:
    """Add the delivery's record versions that the history lacks, as load folder `batch_id`.

    `table` and `schema` name the history; it may hold fewer columns than the raw delivery.

    Exact repeats collapse to one row. The history is read only within the delivery's landing
    time range: the bounds are two literals, so the Parquet scan skips files and row groups
    outside them, and versions (which share their landing time) can only match inside it.
    """
    check_schema(delivery.schema, schema, "delivery")
    spark = delivery.sparkSession
    versions = distinct_versions(require_report_numbers(delivery), VERSION)
    lo, hi, rows = delivery.agg(F.min("ingested_at"), F.max("ingested_at"), F.count(F.lit(1))).first()
    new = versions
    if lo is not None and table_exists(spark, target, table):
        stored = (read_table(spark, target, table, exclude_batch=batch_id, schema=schema)
                  .where(F.col("ingested_at").between(F.lit(lo), F.lit(hi))).select(*VERSION))
        new = absent_rows(versions, stored, VERSION, small_incoming=rows <= BROADCAST_MAX_ROWS)
    write_batch(new.sortWithinPartitions("ingested_at"), target, table, batch_id, schema)


def ingest_deliveries(deliveries: dict[str, DataFrame], target: str) -> DataFrame:
    """Land several deliveries in order, each under its own load id; returns the history."""
    spark = None
    for batch_id, delivery in deliveries.items():
        spark = delivery.sparkSession
        append_versions(delivery, target, batch_id)
    return read_history(spark, target)


def ingest_csv_deliveries(spark: SparkSession, paths: dict[str, str], target: str) -> DataFrame:
    """Land CSV deliveries (load id -> folder of files) in the raw history; returns the history.
    Records that do not fit the declared types go to the table `rejected_records`."""
    deliveries = {}
    for batch_id, path in paths.items():
        deliveries[batch_id], rejected = read_csv_delivery(spark, path)
        write_batch(rejected, target, REJECTED, batch_id, rejected.schema)
    return ingest_deliveries(deliveries, target)


def start_raw_ingest(spark: SparkSession, paths: list[str], target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Stream report files into the raw history; restartable from `checkpoint`."""
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        append_versions(checked(batch), target, batch_name(epoch_id))

    writer = (raw_stream(spark, paths, max_files_per_trigger, max_bytes_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
