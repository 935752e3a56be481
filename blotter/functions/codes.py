"""Code normalisation and the 0/1 flags used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_code(col: Column | str) -> Column:
    """Upper-case a code and strip leading and trailing space characters ('  ' becomes '')."""
    return F.trim(F.upper(_c(col)))


def weapon_flag_description(desc: Column | str) -> Column:
    """1 when a weapon description names a weapon, else 0.

    0 for NULL, the empty string, or text whose first seven characters read UNKNOWN in any case;
    so 'Unknown blunt object' and the unknown member give 0, while ' ' and 'GUN, UNKNOWN TYPE' give 1.
    """
    d = _c(desc)
    unknown = d.isNull() | (d == F.lit("")) | (F.upper(F.left(d, F.lit(7))) == F.lit("UNKNOWN"))
    return F.when(unknown, F.lit(0)).otherwise(F.lit(1))


def weapon_flag_code(code: Column | str, unknown: int = -1) -> Column:
    """1 when a weapon code is present and is not the unknown member's code, else 0."""
    c = _c(code)
    return F.when(c.isNotNull() & (c != F.lit(unknown)), F.lit(1)).otherwise(F.lit(0))


def is_weekend(day_of_week: Column | str) -> Column:
    """True for Sunday (0) and Saturday (6)."""
    return _c(day_of_week).isin(0, 6)
