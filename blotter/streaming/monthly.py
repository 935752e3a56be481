"""Monthly incident counts per division, kept up to date as reports arrive.

Each report counts once, through its earliest-ingested version, in its month of occurrence, however
late it lands. Every micro-batch records the versions it counted and writes the count changes they
bring; an earlier version that arrives after a later one takes that one's count back. The current
counts are the sum of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import occurrence_date
from blotter.operators.keys import new_or_earlier
from blotter.operators.lookups import BROADCAST_MAX_ROWS
from blotter.plans.fact import first_reports
from blotter.sinks.tables import (BATCH, read_loads, read_table, replace_table, table_exists,
                                  write_batch)
from blotter.streaming.sources import FILE, batch_name, checked, raw_stream

SEEN = "counted_reports"
CELL = ["division", "year", "month"]
_CELL_FIELDS = [T.StructField("division", T.StringType()), T.StructField("year", T.IntegerType()),
                T.StructField("month", T.IntegerType())]
NEEDED = ["dr_no", "ingested_at", "date_occ", "area", "area_name", "rpt_dist_no"]
# Reports that do not count have no cell.
SEEN_SCHEMA = T.StructType([T.StructField("dr_no", T.LongType()),
                            T.StructField("ingested_at", T.TimestampType()), *_CELL_FIELDS])
CHANGES = "monthly_changes"
CHANGES_SCHEMA = T.StructType([*_CELL_FIELDS, T.StructField("n", T.LongType())])


def init_counts(spark: SparkSession, target: str) -> None:
    if table_exists(spark, target, SEEN):
        return
    replace_table(spark.createDataFrame([], SEEN_SCHEMA), target, SEEN, SEEN_SCHEMA)
    replace_table(spark.createDataFrame([], CHANGES_SCHEMA), target, CHANGES, CHANGES_SCHEMA)


def count_arriving(batch: DataFrame, target: str, batch_id: str) -> None:
    """Record the batch's new (or newly earliest) versions and the count changes they bring.

    A report counts when its earliest version has a valid date and a complete area (code, name
    and district).
    """
    spark = batch.sparkSession
    seen = (read_loads(spark, target, SEEN, SEEN_SCHEMA).where(F.col(BATCH) != batch_id)
            .drop(BATCH))
    small = batch.count() <= BROADCAST_MAX_ROWS
    date = occurrence_date("date_occ")
    counts = (date.isNotNull() & F.col("area").isNotNull() & F.col("area_name").isNotNull()
              & F.col("rpt_dist_no").isNotNull())
    placed = first_reports(batch, NEEDED).select(
        "dr_no", "ingested_at", F.when(counts, F.col("area_name")).alias("division"),
        F.when(counts, F.year(date)).alias("year"), F.when(counts, F.month(date)).alias("month"))
    new = new_or_earlier(placed, seen, "dr_no", "ingested_at", small_incoming=small)
    write_batch(new, target, SEEN, batch_id, SEEN_SCHEMA)
    changes = (new.select(F.explode(F.array(
                   F.struct(*CELL, F.lit(1).alias("n")),
                   F.struct(*[F.col(f"replaced.{c}").alias(c) for c in CELL], F.lit(-1).alias("n"))))
                   .alias("change")).select("change.*")
               .where("division IS NOT NULL").groupBy(*CELL).agg(F.sum("n").alias("n")))
    write_batch(changes, target, CHANGES, batch_id, CHANGES_SCHEMA)


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    """(division, year, month, n) after every batch committed so far."""
    return (read_table(spark, target, CHANGES, schema=CHANGES_SCHEMA)
            .groupBy(*CELL).agg(F.sum("n").cast("bigint").alias("n")).where("n > 0"))


def start_monthly_counts(spark: SparkSession, paths: list[str], target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Stream report files into monthly count changes; restartable from `checkpoint`."""
    init_counts(spark, target)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select(*NEEDED, FILE).persist()
        try:
            count_arriving(checked(batch), target, batch_name(epoch_id))
        finally:
            batch.unpersist()

    writer = (raw_stream(spark, paths, max_files_per_trigger, max_bytes_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
