"""How cases develop: the status of each report over all its re-sent versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S
from blotter.functions import normalize_code
from blotter.operators.stats import share
from blotter.sinks.tables import read_table
from blotter.streaming.ingest import append_versions

STATUS_VERSIONS = "status_versions"
STATUS_VERSIONS_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("status", T.StringType())])


def _status() -> Column:
    return F.coalesce(normalize_code("status"), F.lit(S.UNKNOWN_STATUS))


def case_outcomes_by_offence(records: DataFrame) -> DataFrame:
    """Per offence code (-1 when missing) and case status: the reports whose newest version has them,
    and their share of the offence's reports."""
    newest = (records.groupBy("dr_no")
              .agg(F.max(F.struct("ingested_at", F.coalesce("crm_cd", F.lit(S.UNKNOWN_CODE))
                                  .alias("crm_cd"), _status().alias("status"))).alias("v")))
    counts = newest.groupBy("v.crm_cd", "v.status").agg(F.count(F.lit(1)).alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("crm_cd"))
    return counts.withColumn("share", share(F.col("reports"), total))


def load_statuses(delivery: DataFrame, target: str, load_id: str) -> None:
    """Add a raw delivery's statuses to the stored history.

    Every version is stored, not only the changes, so that deliveries may arrive in any order; versions
    that the history holds already add nothing.
    """
    statuses = delivery.select("dr_no", "ingested_at", _status().alias("status"))
    append_versions(statuses, target, load_id, STATUS_VERSIONS, STATUS_VERSIONS_SCHEMA)


def case_status_history(spark: SparkSession, target: str) -> DataFrame:
    """The periods of each report's status: when it began, when the next one did (NULL for the last)
    and whether it is the current one. Successive versions of equal status form one period."""
    by_report = Window.partitionBy("dr_no").orderBy("ingested_at")
    versions = read_table(spark, target, STATUS_VERSIONS, schema=STATUS_VERSIONS_SCHEMA)
    starts = (versions.withColumn("_before", F.lag("status").over(by_report))
              .where(~F.col("status").eqNullSafe(F.col("_before"))))
    return (starts.withColumn("valid_to", F.lead("ingested_at").over(by_report))
            .select("dr_no", "status", F.col("ingested_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
