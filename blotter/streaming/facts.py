"""Continuous fact load: reports enter the star as they arrive.

A report counts through its earliest-ingested version. Files need not arrive in that order: when an
earlier version turns up later, its row is added and the outdated row is listed as replaced.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter import schemas as S
from blotter.functions import normalize_code, occurrence_date
from blotter.plans.dimensions import AREA_COLS, build_dim_age_group
from blotter.plans.fact import FACT_INPUT, age_lookup, age_lookup_value
from blotter.plans.warehouse import load_delivery, run_concurrently
from blotter.sinks.tables import (BATCH, REPLACED, REPLACED_SCHEMA, read_current, read_loads,
                                  read_table, replace_table, table_exists, write_batch)
from blotter.streaming.first_versions import (REPLACED_IN, ROCKSDB, STATE_STORE, TAKEN,
                                               mark_first_versions)
from blotter.streaming.sources import BATCH_NAMES, batch_name, checked, raw_stream

# Which raw version each fact row came from, with the natural keys it was resolved by.
ARRIVALS = "fact_arrivals"
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("occ_date", T.DateType()), T.StructField("area", T.IntegerType()),
    T.StructField("area_name", T.StringType()), T.StructField("rpt_dist_no", T.IntegerType()),
    T.StructField("crm_cd", T.IntegerType()), T.StructField("premis_cd", T.IntegerType()),
    T.StructField("weapon_used_cd", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("age_group_label", T.StringType()),
])


def init_star(spark: SparkSession, bands: DataFrame, target: str) -> None:
    """Create an empty star (with its age bands) at `target` unless one is there already."""
    for table, schema in [(ARRIVALS, ARRIVALS_SCHEMA), (REPLACED, REPLACED_SCHEMA)]:
        if not table_exists(spark, target, table):
            replace_table(spark.createDataFrame([], schema), target, table, schema)
    if table_exists(spark, target, "fact_crime"):
        return
    writes = {t: partial(replace_table, spark.createDataFrame([], S.STAR_SCHEMAS[t]), target, t)
              for t in S.DIMENSIONS[:-1]}
    writes["dim_age_group"] = partial(replace_table, build_dim_age_group(bands), target,
                                      "dim_age_group")
    run_concurrently(writes)
    # The fact goes last: its presence marks the star as initialised.
    replace_table(spark.createDataFrame([], S.FACT_CRIME), target, "fact_crime")


def arrivals(reports: DataFrame, dim_age_group: DataFrame) -> DataFrame:
    """Natural keys of the reports a load took (their earliest version): codes with -1 for NULL,
    normalised status with 'UNK' for NULL, and the victim's age band."""
    labels = (age_lookup(dim_age_group)
              .join(dim_age_group.select("age_group_key", "age_group_label"), "age_group_key")
              .select(F.col("value").alias("_age"), "age_group_label"))
    return (reports.withColumn("_age", age_lookup_value(F.col("vict_age")))
            .join(F.broadcast(labels), "_age", "left")
            .select("dr_no", "ingested_at", occurrence_date("date_occ").alias("occ_date"),
                    *AREA_COLS,
                    *[F.coalesce(F.col(c), F.lit(S.UNKNOWN_CODE)).alias(c)
                      for c in ["crm_cd", "premis_cd", "weapon_used_cd"]],
                    F.coalesce(normalize_code("status"), F.lit(S.UNKNOWN_STATUS)).alias("status"),
                    "age_group_label"))


def stored_versions(spark: SparkSession, target: str, batch_id: str) -> DataFrame:
    """(dr_no, ingested_at, batch) of the reports that other loads stored. Reports from batch loads have
    no recorded landing time; the epoch stands for it, so that no later arrival replaces them."""
    streamed = read_loads(spark, target, ARRIVALS, ARRIVALS_SCHEMA)
    loaded = (read_loads(spark, target, "fact_crime", S.FACT_CRIME)
              .where(~F.col(BATCH).rlike(BATCH_NAMES))
              .withColumn("ingested_at", F.timestamp_seconds(F.lit(0))))
    columns = ["dr_no", "ingested_at", BATCH]
    return streamed.select(columns).union(loaded.select(columns)).where(F.col(BATCH) != batch_id)


def load_arriving(batch: DataFrame, target: str, batch_id: str) -> None:
    """Load one micro-batch, recording where its new facts came from and which they replace. Reports that
    `mark_first_versions` has marked are taken as marked; others are compared with the stored ones."""
    spark = batch.sparkSession
    bands = read_table(spark, target, "dim_age_group")

    def record(reports: DataFrame) -> None:
        write_batch(arrivals(reports, bands), target, ARRIVALS, batch_id, ARRIVALS_SCHEMA)
        outdated = reports.where("replaced IS NOT NULL").select(
            "dr_no", F.col(f"replaced.{BATCH}").alias("replaced_in"))
        write_batch(outdated, target, REPLACED, batch_id, REPLACED_SCHEMA)

    if TAKEN in batch.columns:
        replaced = F.when(F.col(REPLACED_IN).isNotNull(), F.struct(F.col(REPLACED_IN).alias(BATCH))).alias("replaced")
        load_delivery(batch.drop(TAKEN, REPLACED_IN), target, batch_id, on_new_reports=record,
                      chosen=batch.where(TAKEN).select(*FACT_INPUT, replaced))
    else:
        load_delivery(batch, target, batch_id, on_new_reports=record,
                      versions=stored_versions(spark, target, batch_id))


def read_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """The version that each streamed fact row came from."""
    return read_current(spark, target, ARRIVALS, ARRIVALS_SCHEMA)


def start_fact_load(spark: SparkSession, paths: list[str], bands: DataFrame, target: str,
                    checkpoint: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, keyed_state: bool = False,
                    max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Stream report files into the star at `target`; restartable from `checkpoint`.

    By default each micro-batch looks its reports up in the stored history, which suits few large
    batches. With `keyed_state`, the stream remembers every report's earliest version instead: a batch then
    costs the same however long the history is, but more for each of its reports. Reports that batch loads
    stored before the first start are known to it; later batch loads into the same star are not. Keep to
    one way for the life of a checkpoint.
    """
    init_star(spark, bands, target)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            load_arriving(checked(batch), target, batch_name(epoch_id))
        finally:
            batch.unpersist()

    reports = raw_stream(spark, paths, max_files_per_trigger, max_bytes_per_trigger)
    if keyed_state:
        loaded = read_loads(spark, target, "fact_crime", S.FACT_CRIME).where(~F.col(BATCH).rlike(BATCH_NAMES))
        reports = mark_first_versions(reports, loaded.select("dr_no"))
    writer = (reports.writeStream.outputMode("update" if keyed_state else "append")
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    if not keyed_state:
        return writer.start()
    # A stream keeps the settings with which it starts.
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, store)
