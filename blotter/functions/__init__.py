"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from blotter.functions.codes import (is_weekend, normalize_code, weapon_flag_code,
                                     weapon_flag_description)
from blotter.functions.dates import date_parts, date_text, occurrence_date

__all__ = ["date_parts", "date_text", "is_weekend", "normalize_code", "occurrence_date",
           "weapon_flag_code", "weapon_flag_description"]
