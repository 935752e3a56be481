"""Re-sent reports: what each new version changed, and a fact that follows the newest one.

Insert-if-absent loads keep the first version of a report. Corrections are applied on top: a corrected
report gets a new fact row in a load folder of its own, and its outdated row is listed as replaced, so
nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S
from blotter.operators.dedupe import repeated_keys, with_keys
from blotter.plans.fact import FACT_INPUT, resolve_keys
from blotter.sinks.tables import (BATCH, REPLACED, REPLACED_SCHEMA, conform, read_loads, read_table,
                                  table_exists, write_batch)

CHANGES = "report_changes"
CHANGES_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("column_name", T.StringType()), T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType())])


def _versions(records: DataFrame) -> DataFrame:
    """Each version once: rows of one report that landed together are identical."""
    return records.dropDuplicates(["dr_no", "ingested_at"])


def _text(field: T.StructField, value: Column) -> Column:
    """A value as text; numbers with decimals never in scientific notation."""
    if isinstance(field.dataType, T.DoubleType):
        plain = value.cast("string").cast("decimal(38,18)").cast("string")
        return F.regexp_replace(plain, r"(\.\d+?)0+$", "$1")
    return value.cast("string")


def report_changes(records: DataFrame) -> DataFrame:
    """One row per version after a report's first and per column in which it differs from the version
    before. `records` are all raw rows of the reports, in any order; unchanged re-sends give no row."""
    fields = [f for f in S.RAW_SCHEMA.fields if f.name not in ("dr_no", "ingested_at")]
    in_time = Window.partitionBy("dr_no").orderBy("ingested_at")
    pairs = _versions(records).select(
        "dr_no", F.col("ingested_at").alias("changed_at"), F.struct(*[f.name for f in fields]).alias("new"),
        F.lag(F.struct(*[f.name for f in fields])).over(in_time).alias("old"))
    changes = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), _text(f, F.col(f"old.{f.name}")).alias("old_value"),
        _text(f, F.col(f"new.{f.name}")).alias("new_value")) for f in fields])
    differing = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.where("old IS NOT NULL").select("dr_no", "changed_at", F.inline(differing))


def apply_corrections(records: DataFrame, target: str, load_id: str) -> None:
    """Store the changes of `records` (all raw rows of the reports so far, already loaded into the warehouse
    at `target`) and bring the fact up to their newest versions.

    Facts of reports without a newer version stay as they are, and applying the same records again, under
    this id or another, changes nothing. Compares only reports that were re-sent with the stored fact.
    """
    spark = records.sparkSession
    # Only reports with several rows can have changed; all others are neither shuffled nor compared.
    sent_again = repeated_keys(records, ["dr_no"])
    if sent_again is not None:
        records = with_keys(records, ["dr_no"], sent_again)
    write_batch(report_changes(records), target, CHANGES, load_id, CHANGES_SCHEMA)

    others = [c for c in FACT_INPUT if c not in ("dr_no", "ingested_at")]
    newest = (_versions(records.select(*FACT_INPUT)).groupBy("dr_no")
              .agg(F.max(F.struct("ingested_at", *others)).alias("v"), F.count(F.lit(1)).alias("versions"))
              .where("versions > 1").select("dr_no", "v.*"))
    dims = {t: read_table(spark, target, t) for t in S.DIMENSIONS}
    rows = conform(resolve_keys(newest, dims), S.FACT_CRIME)

    stored = read_loads(spark, target, "fact_crime", S.FACT_CRIME).where(F.col(BATCH) != load_id)
    if table_exists(spark, target, REPLACED):
        gone = read_loads(spark, target, REPLACED, REPLACED_SCHEMA).where(F.col(BATCH) != load_id)
        stored = stored.join(gone.select("dr_no", F.col("replaced_in").alias(BATCH)), ["dr_no", BATCH], "left_anti")
    if sent_again is not None:
        stored = with_keys(stored, ["dr_no"], sent_again)
    values = [c for c in S.FACT_CRIME.fieldNames() if c != "dr_no"]
    outdated = rows.join(stored.select("dr_no", F.struct(*values).alias("old"), BATCH), "dr_no").where(
        ~F.struct(*values).eqNullSafe(F.col("old"))).persist()
    try:
        write_batch(outdated.select(*rows.columns), target, "fact_crime", load_id)
        write_batch(outdated.select("dr_no", F.col(BATCH).alias("replaced_in")), target, REPLACED, load_id,
                    REPLACED_SCHEMA)
    finally:
        outdated.unpersist()
