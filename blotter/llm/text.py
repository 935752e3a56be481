"""What the text operators share: which characters separate words, and how texts are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space. Python's bytes.split() separates words at the same six characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def normal_text(text_col: str) -> Column:
    """The text with every run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), SPACES, " ")


def word_count(text_col: str) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
