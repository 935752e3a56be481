"""Building and loading the incident warehouse.

`build_crime_warehouse` is the full refresh: it computes the seven dimensions from all raw rows,
writes them, reads them back, and then computes and writes the fact against the stored
dimensions, so the fact's keys always point at what was written. Each table is overwritten
whole, and every table is computed from the raw input alone, so re-running after a stop at any
point (some tables new, some old, one half written) ends with the same eight tables as one
uninterrupted run.

`load_delivery` adds a later delivery insert-if-absent: new dimension members and new reports
only, each table's additions written as one load folder (see `blotter.sinks.tables`).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S
from blotter.plans.dimensions import (build_dimensions, grow_dimension, many_members,
                                      member_profile, members_from_profile)
from blotter.operators.keys import insert_if_absent, new_or_earlier
from blotter.operators.lookups import BROADCAST_MAX_ROWS
from blotter.plans.fact import (FACT_INPUT, build_fact, first_reports, require_report_numbers,
                                resolve_keys)
from blotter.session import shared_dir
from blotter.sinks.tables import (BATCH, FULL_BATCH, REPLACED, REPLACED_SCHEMA, read_batch,
                                  read_current, read_table, replace_table, table_exists,
                                  table_path, write_batch)
from blotter.sources.raw import check_schema

Star = dict[str, DataFrame]
# What each load id brought, and whether its load was completed.
LOADS = "loads"
LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("checksum", T.LongType()), T.StructField("finished", T.BooleanType())])
GROWING = ["dim_date", "dim_area", "dim_crime", "dim_premis", "dim_weapon", "dim_status"]


def run_concurrently(writes: dict[str, Callable[[], None]],
                     on_done: Callable[[str], None] | None = None) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all of them.

    Dimension writes are small, independent jobs; submitting them together lets the scheduler
    overlap them instead of leaving most of the cluster idle between jobs. The first failure is
    raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {pool.submit(fn): name for name, fn in writes.items()}
        for fut in as_completed(futures):
            fut.result()
            if on_done:
                on_done(futures[fut])


def read_star(spark: SparkSession, target: str) -> Star:
    """The eight stored tables of a warehouse."""
    return {**{t: read_table(spark, target, t) for t in S.DIMENSIONS},
            "fact_crime": read_current(spark, target, "fact_crime", S.FACT_CRIME)}


def register_tables(spark: SparkSession, target: str, namespace: str) -> None:
    """Create `namespace` if missing (located at the warehouse folder, so the catalog writes nothing
    elsewhere) and replace the eight tables in it, and no other, by those stored at `target`.

    They are external tables: dropping one leaves its files. A table reads all load folders; after a
    load, REFRESH TABLE makes a session see the new one. The fact of a warehouse that a stream loads is
    a view instead, which leaves out the rows that the stream replaced; register again once the stream
    has begun.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{target}'")
    for table, schema in S.STAR_SCHEMAS.items():
        name, path = f"{namespace}.{table}", table_path(target, table)
        if spark.catalog.tableExists(name):
            kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {name}")
        if table == "fact_crime" and table_exists(spark, target, REPLACED):
            columns = ", ".join(f"t.`{c}`" for c in schema.fieldNames())
            spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM parquet.`{path}` AS t "
                      f"LEFT ANTI JOIN parquet.`{table_path(target, REPLACED)}` AS r "
                      f"ON t.dr_no = r.dr_no AND t.{BATCH} = r.replaced_in")
        else:
            spark.catalog.createTable(name, path, "parquet", schema, recursiveFileLookup="true")


def build_crime_warehouse(raw: DataFrame, bands: DataFrame, target: str,
                          namespace: str | None = None,
                          on_table_written: Callable[[str], None] | None = None) -> Star:
    """Full refresh of the eight tables under `target`; returns them as stored.

    The seven dimensions are written first (as concurrent jobs), then the fact. `on_table_written` is called with each table
    name once its write has committed (for progress reporting). With `namespace`, the tables are
    also registered in the session catalog. Raw reports without a report number are rejected before
    anything is replaced.
    """
    check_schema(raw.schema, S.RAW_SCHEMA, "raw reports")
    spark = raw.sparkSession
    if not raw.where("dr_no IS NULL").isEmpty():
        raise ValueError("raw reports: NULL dr_no")
    dims = build_dimensions(raw, bands)
    run_concurrently({t: partial(replace_table, dims[t], target, t) for t in S.DIMENSIONS},
                     on_table_written)
    stored = {t: read_table(spark, target, t) for t in S.DIMENSIONS}
    replace_table(build_fact(raw, stored), target, "fact_crime")
    replace_table(spark.createDataFrame([], LOADS_SCHEMA), target, LOADS, LOADS_SCHEMA)
    if table_exists(spark, target, REPLACED):
        replace_table(spark.createDataFrame([], REPLACED_SCHEMA), target, REPLACED, REPLACED_SCHEMA)
    if on_table_written:
        on_table_written("fact_crime")
    if namespace:
        register_tables(spark, target, namespace)
    return read_star(spark, target)


def load_delivery(delivery: DataFrame, target: str, batch_id: str,
                  on_table_written: Callable[[str], None] | None = None,
                  on_new_reports: Callable[[DataFrame], None] | None = None,
                  versions: DataFrame | None = None, chosen: DataFrame | None = None) -> Star:
    """Insert-if-absent load of a later delivery into the warehouse at `target`.

    Dimensions grow from all delivered rows (re-sent ones included): a natural key already present
    keeps its row, key and text; new ones get their dominant text over the delivery and keys after
    the largest. Then each report number not yet in the fact gets one row from its
    earliest-landed delivered version, resolved against the grown dimensions. Existing rows never
    change. Everything the load adds goes to the `batch=<batch_id>` folders. A load that was stopped
    is completed by running it again, before any other load; a completed one is left as it is, since
    later loads build on its keys. An id that stood for another delivery is rejected, and the same
    delivery under a new id adds nothing. `on_table_written` is called with each table name once its load folder is
    written; `on_new_reports` gets the reports the load took (their earliest raw version, the
    fact's input columns) after the fact is written, kept in storage for the call.

    With `versions` (dr_no, ingested_at and more of the stored reports), a report that landed before its
    stored version is taken too; `on_new_reports` then finds the outdated row in column `replaced`. With
    `chosen` (the fact's input columns), the caller has decided which reports to take, and no stored
    report is looked up.
    """
    check_schema(delivery.schema, S.RAW_SCHEMA, "delivery")
    spark = delivery.sparkSession
    shared_dir(spark)  # large deliveries are numbered through checkpoints
    # A sum, since repeated rows would cancel each other out of an exclusive or.
    hashes = F.xxhash64(*delivery.columns).cast("decimal(38,0)")
    record = delivery.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashes) % F.lit(2**62), F.lit(0)).cast("long")).first()
    if _finished(spark, target, batch_id, tuple(record)):
        return read_star(spark, target)
    _record_load(spark, target, batch_id, tuple(record), finished=False)

    # The profile is small and read by six concurrent jobs; it is kept for the call only (loads
    # may run once per micro-batch, so nothing is left behind), and an executor lost meanwhile
    # just recomputes its part.
    profile = member_profile(delivery).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distributed = many_members(profile)
        candidates = members_from_profile(profile)

        def grow(table: str) -> None:
            existing = read_table(spark, target, table, exclude_batch=batch_id)
            write_batch(grow_dimension(table, existing, candidates[table], distributed), target,
                        table, batch_id)

        run_concurrently({t: partial(grow, t) for t in GROWING}, on_table_written)
    finally:
        profile.unpersist()
    dims = {t: read_table(spark, target, t) for t in S.DIMENSIONS}
    small = record[0] <= BROADCAST_MAX_ROWS  # bounds the delivery's report numbers
    if chosen is not None:
        reports = chosen
    elif versions is None:
        known = read_table(spark, target, "fact_crime", exclude_batch=batch_id)
        reports = insert_if_absent(known, require_report_numbers(delivery.select(*FACT_INPUT)),
                                   ["dr_no"], ["ingested_at"], small_incoming=small)
    else:
        reports = new_or_earlier(first_reports(delivery, FACT_INPUT), versions, "dr_no",
                                 "ingested_at", small_incoming=small)
    if on_new_reports:
        reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(resolve_keys(reports, dims), target, "fact_crime", batch_id)
        if on_table_written:
            on_table_written("fact_crime")
        if on_new_reports:
            on_new_reports(reports)
    finally:
        if on_new_reports:
            reports.unpersist()
    _record_load(spark, target, batch_id, tuple(record), finished=True)
    return read_star(spark, target)


def _finished(spark: SparkSession, target: str, batch_id: str, record: tuple) -> bool:
    """Whether this very load was completed before; raises where it must not run."""
    if batch_id == FULL_BATCH:
        raise ValueError(f"load id {FULL_BATCH!r} stands for the full refresh")
    if not table_exists(spark, target, LOADS):
        return False
    known = {r.load_id: r for r in read_table(spark, target, LOADS, schema=LOADS_SCHEMA)
             .where((F.col("load_id") == batch_id) | ~F.col("finished")).collect()}
    mine = known.pop(batch_id, None)
    if mine and (mine.rows, mine.checksum) != record:
        raise ValueError(f"load id {batch_id!r} stands for another delivery")
    if known and not (mine and mine.finished):
        raise ValueError(f"complete the stopped load {min(known)!r} first")
    return bool(mine and mine.finished)


def _record_load(spark: SparkSession, target: str, batch_id: str, record: tuple,
                 finished: bool) -> None:
    row = spark.createDataFrame([(batch_id, *record, finished)], LOADS_SCHEMA)
    write_batch(row.coalesce(1), target, LOADS, batch_id, LOADS_SCHEMA)


def added_by_load(spark: SparkSession, target: str, batch_id: str) -> Star:
    """The rows one load added to each table."""
    return {t: read_batch(spark, target, t, batch_id) for t in S.STAR_SCHEMAS}
