"""Warehouse tables stored as Parquet folders.

Each table lives in `<target>/<table>/` and is split into load folders `batch=<id>`. A full
refresh overwrites the whole table folder with one `batch=full`; every later load writes its own
`batch=<id>` folder in overwrite mode. Re-running a load with the same id therefore rewrites the
same folder from the same inputs, which makes loads idempotent and safe to restart after a stop:
a half-written folder is replaced, never appended to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas as S

BATCH = "batch"
FULL_BATCH = "full"
# Facts that a stream took from a later version before an earlier one arrived: the report and the
# load folder of the outdated row. Load folders are never rewritten for it; readers leave the row out.
REPLACED = "replaced_reports"
REPLACED_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("replaced_in", T.StringType())])


def table_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, target: str, table: str) -> bool:
    """Whether the table folder holds any load yet."""
    try:
        spark.read.schema("x int").parquet(table_path(target, table))
        return True
    except AnalysisException:
        return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast `df` to the declared column names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _writer(df: DataFrame, table: str):
    if table == "fact_crime":
        return clustered_fact_writer(df)
    # Dimensions are small: one file each. Tables with a row per report keep their partitions.
    return (df.coalesce(1) if table in S.DIMENSIONS else df).write


def clustered_fact_writer(fact: DataFrame):
    """Writer that lays the fact out for key filters.

    Rows are range-partitioned and sorted on (date_key, dr_no), so each file and row group covers
    a narrow date_key range and Parquet min/max statistics skip the rest; dr_no in the range key
    splits a very busy day over several files. The six other keys get Parquet bloom filters, so
    an equality filter on any of them skips row groups that do not hold the value.
    """
    laid_out = (fact.repartitionByRange(F.col("date_key"), F.col("dr_no"))
                .sortWithinPartitions("date_key", "dr_no"))
    w = laid_out.write
    for key in S.FACT_KEYS[1:]:
        w = w.option(f"parquet.bloom.filter.enabled#{key}", "true")
    return w


def curve_fact_writer(fact: DataFrame, keys: tuple[str, str] = ("date_key", "area_key"),
                      bits: int = 6, files: int | None = None):
    """Writer that lays the fact out so that range filters on either of two keys skip files.

    Each key is cut into 2^bits ranges with about as many rows each, and rows are sorted by where a Hilbert
    curve passes their two ranges. Any stretch of that curve, and so every file, stays close together in both
    keys. A hot pair of ranges is split by date and report number. Choose this layout where filters on the area
    alone are common; a filter on the date alone reads more files than with `clustered_fact_writer`.
    """
    cuts = [n / 2 ** bits for n in range(1, 2 ** bits)]
    borders = fact.agg(*[F.percentile_approx(k, cuts, 10_000).alias(k) for k in keys]).first()

    def part(key: str) -> Column:
        inner = F.array(*[F.lit(b) for b in borders[key] or []]).cast("array<int>")
        return F.when(F.col(key).isNull(), 0).otherwise(F.size(F.filter(inner, lambda b: b < F.col(key))))

    order = ["_place", "date_key", "dr_no"]
    placed = fact.withColumn("_place", _on_hilbert_curve(*map(part, keys), bits))
    laid_out = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return laid_out.sortWithinPartitions(*order).drop("_place").write


def _on_hilbert_curve(x: Column, y: Column, bits: int) -> Column:
    """How far along the curve that fills a square of side 2^bits the cell (x, y) lies."""

    def enter(at: Column, side: Column) -> Column:
        """Pick the quarter of the square, then turn it so that the curve enters it at the corner."""
        right, up = (F.when(at[c].bitwiseAND(side) > 0, 1).otherwise(0) for c in ("x", "y"))
        passed = at["passed"] + side * side * F.when(right == 1, 3 - up).otherwise(up)
        last = F.lit(2 ** bits - 1)
        flipped = (up == 0) & (right == 1)
        turned = [F.when(flipped, last - at[c]).otherwise(at[c]) for c in ("x", "y")]
        return F.struct(F.when(up == 0, turned[1]).otherwise(turned[0]).alias("x"),
                        F.when(up == 0, turned[0]).otherwise(turned[1]).alias("y"), passed.alias("passed"))

    sides = F.array(*[F.lit(2 ** bit) for bit in reversed(range(bits))])
    start = F.struct(x.alias("x"), y.alias("y"), F.lit(0).alias("passed"))
    return F.aggregate(sides, start, enter, lambda at: at["passed"])


def replace_table(df: DataFrame, target: str, table: str,
                  schema: T.StructType | None = None) -> None:
    """Full refresh: replace the whole table folder with a single `batch=full` load."""
    out = conform(df, schema or S.STAR_SCHEMAS[table]).withColumn(BATCH, F.lit(FULL_BATCH))
    # Static: earlier load folders go too, whatever the session's partition overwrite mode is.
    (_writer(out, table).mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(BATCH).parquet(table_path(target, table)))


def write_batch(df: DataFrame, target: str, table: str, batch_id: str,
                schema: T.StructType | None = None) -> None:
    """Write (or rewrite) one load folder of a table."""
    out = conform(df, schema or S.STAR_SCHEMAS[table])
    path = f"{table_path(target, table)}/{BATCH}={batch_id}"
    _writer(out, table).mode("overwrite").parquet(path)


def read_table(spark: SparkSession, target: str, table: str,
               exclude_batch: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema, optionally without one load folder."""
    schema = schema or S.STAR_SCHEMAS[table]
    df = read_loads(spark, target, table, schema)
    if exclude_batch is not None:
        df = df.where(F.col(BATCH) != F.lit(exclude_batch))
    return df.select(*schema.fieldNames())


def read_loads(spark: SparkSession, target: str, table: str, schema: T.StructType) -> DataFrame:
    """A stored table's rows with the id of the load that wrote them."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType(), True)])
    return spark.read.schema(full).parquet(table_path(target, table))


def read_current(spark: SparkSession, target: str, table: str, schema: T.StructType) -> DataFrame:
    """A table with a row per report, without the rows that an earlier version replaced."""
    if not table_exists(spark, target, REPLACED):
        return read_table(spark, target, table, schema=schema)
    rows = read_loads(spark, target, table, schema)
    gone = read_table(spark, target, REPLACED, schema=REPLACED_SCHEMA).withColumnRenamed(
        "replaced_in", BATCH)
    return rows.join(gone, ["dr_no", BATCH], "left_anti").select(*schema.fieldNames())


def read_batch(spark: SparkSession, target: str, table: str, batch_id: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Rows one load added to a table."""
    schema = schema or S.STAR_SCHEMAS[table]
    return (read_loads(spark, target, table, schema)
            .where(F.col(BATCH) == F.lit(batch_id)).select(*schema.fieldNames()))
