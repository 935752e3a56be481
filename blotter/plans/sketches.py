"""Distinct report counts for any division and period, answered from small stored sketches.

Each load stores one sketch per division and month of occurrence. Sketches of different loads merge without
counting a re-sent report twice, so no question needs the raw rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import occurrence_date
from blotter.sinks.tables import read_table, write_batch

SKETCHES = "report_sketches"
SKETCHES_SCHEMA = T.StructType([
    T.StructField("division", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("reports", T.BinaryType())])
# 2^13 registers: a standard error of about 1%, and at most a few kilobytes a sketch.
LOG_REGISTERS = 13


def store_sketches(delivery: DataFrame, target: str, load_id: str) -> None:
    """Sketch the report numbers of a raw delivery per division and month. Rows without a division or a valid
    date are left out. Running a load again replaces its sketches with equal ones."""
    date = occurrence_date("date_occ")
    rows = delivery.select(F.col("area_name").alias("division"), F.year(date).alias("year"),
                           F.month(date).alias("month"), "dr_no")
    sketches = (rows.where("division IS NOT NULL AND year IS NOT NULL").groupBy("division", "year", "month")
                .agg(F.hll_sketch_agg("dr_no", LOG_REGISTERS).alias("reports")))
    write_batch(sketches, target, SKETCHES, load_id, SKETCHES_SCHEMA)


def distinct_reports(spark: SparkSession, target: str, group_by: Sequence[str] = ("division", "year"),
                     where: str | None = None) -> DataFrame:
    """Estimated number of different reports per `group_by` (any of division, year and month) over all loads,
    for the divisions and months that `where` selects."""
    stored = read_table(spark, target, SKETCHES, schema=SKETCHES_SCHEMA)
    return ((stored.where(where) if where else stored).groupBy(*group_by)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("reports")).alias("approx_reports")))
