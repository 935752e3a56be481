"""Codes that a report lacks although its description names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.plans.fact import first_reports, resolve_keys
from blotter.plans.warehouse import Star
from blotter.sinks.tables import clustered_fact_writer, conform

# Attribute, its dimension, code and description columns.
ATTRIBUTES = [("offence", "dim_crime", "crm_cd", "crm_cd_desc"), ("premises", "dim_premis", "premis_cd", "premis_desc"),
              ("weapon", "dim_weapon", "weapon_used_cd", "weapon_desc")]


def _plain(text: Column) -> Column:
    return F.trim(F.upper(text))


def recover_missing_codes(raw: DataFrame, star: Star) -> DataFrame:
    """One row per report and attribute that has a description but no code: the code of the dimension member
    whose text the description starts with, as whole words; NULL if there is none, or if several codes
    share the longest such text. Case and surrounding spaces don't matter.

    Each different description is cut after every word and looked up by equality, so nothing is compared with
    all members.
    """
    given = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(code).alias("code"),
                               F.col(text).alias("description")) for name, _, code, text in ATTRIBUTES])
    columns = [c for _, _, *pair in ATTRIBUTES for c in pair]
    missing = (first_reports(raw, ["dr_no", "ingested_at", *columns]).select("dr_no", F.inline(given))
               .where(F.col("code").isNull() & (F.trim("description") != "")).drop("code"))
    members = reduce(DataFrame.unionByName, [
        star[table].where(F.col(code) != S.UNKNOWN_CODE)
        .select(F.lit(name).alias("attribute"), F.col(code).alias("code"), _plain(F.col(text)).alias("start"))
        for name, table, code, text in ATTRIBUTES]).where("start <> ''")
    # A text that several codes share stands for none of them.
    texts = members.groupBy("attribute", "start").agg(
        F.when(F.count_distinct("code") == 1, F.min("code")).alias("code"))

    text = F.col("text")
    ends = F.filter(F.sequence(F.lit(1), F.length(text)),
                    lambda n: ~F.substr(text, n + 1, F.lit(1)).rlike(r"[\p{L}\p{N}]"))
    starts = F.explode(F.transform(ends, lambda n: F.left(text, n))).alias("start")
    known = (missing.select("attribute", "description").distinct().withColumn("text", _plain(F.col("description")))
             .select("attribute", "description", starts).join(texts, ["attribute", "start"])
             .groupBy("attribute", "description").agg(F.max_by("code", F.length("start")).alias("code")))
    return missing.join(known, ["attribute", "description"], "left").select("dr_no", "attribute", "description", "code")


def write_recovered_fact(raw: DataFrame, star: Star, recovered: DataFrame, path: str) -> None:
    """Write the fact of `raw` with recovered codes in place of missing ones. Reports without one keep the
    unknown member."""
    codes = recovered.where("code IS NOT NULL").groupBy("dr_no").agg(*[
        F.max(F.when(F.col("attribute") == name, F.col("code"))).alias(f"_{code}") for name, _, code, _ in ATTRIBUTES])
    reports = first_reports(raw).join(codes, "dr_no", "left").withColumns(
        {code: F.coalesce(code, f"_{code}") for _, _, code, _ in ATTRIBUTES})
    fact = resolve_keys(reports, {t: star[t] for t in S.DIMENSIONS})
    clustered_fact_writer(conform(fact, S.FACT_CRIME)).parquet(path)
