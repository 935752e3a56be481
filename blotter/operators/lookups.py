"""Dimension lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; larger ones are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (for stored tables, footer reads only)."""
    parts = [df.select(F.lit(name).alias("t"), F.count(F.lit(1)).alias("n"))
             for name, df in tables.items()]
    return {r.t: r.n for r in reduce(DataFrame.unionByName, parts).collect()}


def broadcast_if_small(dim: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `dim` for broadcast when its known row count is at most `max_rows`; larger tables are
    left to a shuffle join."""
    return F.broadcast(dim) if rows <= max_rows else dim


def band_lookup(bands: DataFrame, key: str, lo: str, hi: str, lowest: int,
                highest: int) -> DataFrame:
    """Expand integer bands into one (value, key) row per value in [lowest, highest].

    This turns a range join into an equi-join against at most highest-lowest+1 rows, which
    Spark runs as a broadcast hash join; values in a gap between bands have no row.
    """
    lo_c = F.greatest(F.col(lo), F.lit(lowest))
    hi_c = F.least(F.col(hi), F.lit(highest))
    return (bands.where(lo_c <= hi_c)
            .select(F.explode(F.sequence(lo_c, hi_c)).alias("value"), F.col(key)))
