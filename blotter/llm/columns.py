"""Columns of tables whose names and types the caller chooses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(rows: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `rows` has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def order_of(rows: DataFrame, columns: list[str], within: str = "") -> list[Column]:
    """Columns to sort by so that only equal rows tie. Types without an order (maps) are sorted by their
    text. `within` names the struct that holds the columns."""
    found = []
    for name in columns:
        column = F.col(f"{within}.`{name}`" if within else f"`{name}`")
        plain = not any(kind in rows.schema[name].dataType.simpleString() for kind in ("map<", "variant"))
        found.append(column if plain else F.to_json(F.struct(column)))
    return found
