"""Load checks on a built warehouse.

Each check is a small aggregation: one pass over the fact (or one column of it), with the
dimensions joined only after the fact has been reduced. Totals from another table come in as
scalar subqueries, so no check needs a cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.plans.dimensions import CODED
from blotter.plans.warehouse import Star, build_crime_warehouse

NULL_COUNT_NAMES = {"date_key": "date_null", "area_key": "area_null", "crime_key": "crime_null",
                    "premis_key": "premis_null", "weapon_key": "weapon_null",
                    "status_key": "status_null", "age_group_key": "age_group_null"}


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def unknown_member_key(star: Star, table: str) -> Column:
    """Key of the dimension member with the unknown natural code, as a scalar subquery."""
    if table == "dim_age_group":
        code_col, code = "age_group_label", S.UNKNOWN_LABEL
    else:
        code_col, code = CODED[table].code, CODED[table].unknown_code
    key = S.SURROGATE_KEY[table]
    return star[table].where(F.col(code_col) == F.lit(code)).select(F.max(key)).scalar()


def reconcile_row_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """raw_rows, fact_rows and their difference (the raw rows beyond each dr_no's first)."""
    return (fact.agg(F.count(F.lit(1)).alias("fact_rows"))
            .select(_count(raw).alias("raw_rows"), "fact_rows")
            .select("raw_rows", "fact_rows",
                    (F.col("raw_rows") - F.col("fact_rows")).alias("difference")))


def audit_null_keys(fact: DataFrame) -> DataFrame:
    """One row: per foreign key, the fact rows where it is NULL (one pass over the fact)."""
    return fact.agg(*[F.count_if(F.col(k).isNull()).cast("bigint").alias(n)
                      for k, n in NULL_COUNT_NAMES.items()])


def validate_warehouse_load(raw: DataFrame, star: Star) -> DataFrame:
    """Row counts, NULL keys and facts on the unknown age group, in one pass over the fact."""
    fact = star["fact_crime"]
    unknown_age = unknown_member_key(star, "dim_age_group")
    one_pass = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(k).isNull()).cast("bigint").alias(n)
          for k, n in NULL_COUNT_NAMES.items()],
        F.count_if(F.col("age_group_key") == unknown_age).cast("bigint")
        .alias("rows_mapped_to_unknown_age"))
    return (one_pass.withColumn("raw_rows", _count(raw))
            .select("raw_rows", "fact_rows",
                    (F.col("raw_rows") - F.col("fact_rows")).alias("row_difference"),
                    *NULL_COUNT_NAMES.values(), "rows_mapped_to_unknown_age"))


UNKNOWN_MEMBERS = [("dim_crime", "crime_key", str(S.UNKNOWN_CODE)),
                   ("dim_premis", "premis_key", str(S.UNKNOWN_CODE)),
                   ("dim_weapon", "weapon_key", str(S.UNKNOWN_CODE)),
                   ("dim_status", "status_key", S.UNKNOWN_STATUS),
                   ("dim_age_group", "age_group_key", S.UNKNOWN_LABEL)]


def count_unknown_members(star: Star) -> DataFrame:
    """Per dimension with an unknown member: its natural code and the facts pointing at it."""
    fact = star["fact_crime"]
    counts = fact.agg(*[F.count_if(F.col(key) == unknown_member_key(star, table))
                        .cast("bigint").alias(table) for table, key, _ in UNKNOWN_MEMBERS])
    rows = ", ".join(f"'{t}', '{c}', `{t}`" for t, _, c in UNKNOWN_MEMBERS)
    return counts.selectExpr(f"stack({len(UNKNOWN_MEMBERS)}, {rows}) "
                             "as (dimension, unknown_code, rows)")


def check_referential_integrity(star: Star) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key matches no row of its dimension.

    The fact is reduced to (key column, value, rows) in one pass, so only distinct key values
    meet the dimensions' keys.
    """
    fact = star["fact_crime"]
    stacked = ", ".join(f"'{k}', `{k}`" for k in S.FACT_KEYS)
    values = (fact.selectExpr(f"stack({len(S.FACT_KEYS)}, {stacked}) as (key_column, value)")
              .where(F.col("value").isNotNull())
              .groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("n")))
    dim_keys = reduce(DataFrame.unionByName, [
        star[S.KEY_DIMENSION[k]].select(F.lit(k).alias("key_column"), F.col(k).alias("value"))
        for k in S.FACT_KEYS])
    orphans = (values.join(dim_keys, ["key_column", "value"], "left_anti")
               .groupBy("key_column").agg(F.sum("n").alias("orphans")))
    spark = fact.sparkSession
    keys = spark.createDataFrame([(k, S.KEY_DIMENSION[k]) for k in S.FACT_KEYS],
                                 "key_column string, dimension string")
    return (keys.join(orphans, "key_column", "left")
            .select("key_column", "dimension",
                    F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphan_rows")))


def declared_keys() -> list[tuple[str, list[str]]]:
    """(table, key columns): every table's primary key, then the dimensions' natural keys."""
    keys = [(t, [S.SURROGATE_KEY[t]]) for t in S.STAR_SCHEMAS]
    return keys + [(t, S.NATURAL_KEY[t]) for t in S.DIMENSIONS]


def key_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: distinct key values held by more than one row (values with a NULL part never
    count) and rows with a NULL in the key."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_value = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("_has_null", any_null))
    return per_value.agg(
        F.count_if(~F.col("_has_null") & (F.col("n") > 1)).cast("bigint").alias("duplicate_values"),
        F.coalesce(F.sum(F.when(F.col("_has_null"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_rows"))


def check_unique_keys(star: Star) -> DataFrame:
    """Per declared key of the eight tables: repeated values and NULLs."""
    parts = [key_violations(star[t], cols).select(F.lit(t).alias("table_name"),
                                                  F.lit(",".join(cols)).alias("key_columns"),
                                                  "duplicate_values", "null_rows")
             for t, cols in declared_keys()]
    return reduce(DataFrame.unionByName, parts)


LOAD_CHECKS = "_load_checks"


def full_refresh(raw: DataFrame, bands: DataFrame, target: str,
                 namespace: str | None = None) -> tuple[Star, DataFrame]:
    """Full refresh followed by the load checks, which are stored beside the tables in
    `<target>/_load_checks` (one row per refresh, overwritten by the next) and returned."""
    star = build_crime_warehouse(raw, bands, target, namespace=namespace)
    path = f"{target.rstrip('/')}/{LOAD_CHECKS}"
    validate_warehouse_load(raw, star).coalesce(1).write.mode("overwrite").parquet(path)
    return star, raw.sparkSession.read.parquet(path)
