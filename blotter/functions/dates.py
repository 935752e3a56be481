"""Occurrence-date parsing.

A raw date value is the date text, optionally followed by a space and a time that is ignored.
The text is a date when it reads month/day/year with a 1- or 2-digit month, a 1- or 2-digit day
and a 4-digit year forming a real calendar date; anything else is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a date text: 1-2 digit month, 1-2 digit day, 4-digit year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def date_text(col: Column | str) -> Column:
    """The part of the value before the first space (the whole value if there is none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(" "), F.lit(1))


def occurrence_date(col: Column | str, strict: bool = False) -> Column:
    """Parse a raw occurrence-date value into a DATE; NULL when missing or not a valid date.

    Spark's lenient `M/d/yyyy` parser also accepts 3-digit months and longer years, so the text's
    shape is checked first; the parser then rejects impossible calendar dates such as 02/30.
    With `strict`, a present value that is no valid date fails the job instead.
    """
    text = date_text(col)
    parsed = F.when(F.regexp_like(text, F.lit(DATE_TEXT_PATTERN)),
                    F.try_to_date(text, "M/d/yyyy"))
    if not strict:
        return parsed
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a valid date: "), text))
                  .cast("date")).otherwise(parsed)


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, month, day and day of week (Sunday 0 to Saturday 6) of a DATE column."""
    d = F.col(col) if isinstance(col, str) else col
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d) - 1,
    }
