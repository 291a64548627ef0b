"""Id expressions: 32-bit range and integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bunkhouse.schema import INT_MAX, INT_MIN

# Integer text: optional surrounding white space, an optional sign, decimal digits.
INT_TEXT = r"^\s*([+-]?[0-9]+)\s*\z"


def fits_int(value: Column) -> Column:
    """True when an integer value lies within signed 32 bits."""
    return value.between(INT_MIN, INT_MAX)


def int_from_text(text: Column) -> Column:
    """32-bit integer written by the text, or NULL when it is not one."""
    return F.when(text.rlike(INT_TEXT), F.regexp_extract(text, INT_TEXT, 1).try_cast("int"))
