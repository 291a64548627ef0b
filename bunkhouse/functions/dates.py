"""Date column expressions: strict birthday text and completed years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birthday text as the loader accepts it: year-month-dayThour:minute:second.fraction.
# Fields may lack leading zeros, the year has 1 to 4 digits, the fraction 1 to 6,
# and nothing (no zone, no white space) may precede or follow.
BIRTHDAY_TEXT = (
    r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"\.[0-9]{1,6}\z"
)

# Day on which reports and ages are evaluated unless the caller gives another.
DEFAULT_AS_OF = dt.date(2025, 2, 28)


def parse_birthday(text: Column) -> Column:
    """Date part of a valid birthday text, else NULL.

    One regular-expression match checks the shape; the fields are then taken
    from a single split on the separators, and the date is built only from a
    real calendar day with a time inside the day.
    """
    parts = F.split(text, r"[-T:.]")
    year, month, day, hour, minute, second = (
        F.try_element_at(parts, F.lit(i)).try_cast("int") for i in range(1, 7)
    )
    in_range = (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(BIRTHDAY_TEXT) & in_range, midnight.cast("date"))


def birthday_is_valid(text: Column) -> Column:
    """True when the text is a valid birthday; NULL text is not valid."""
    return parse_birthday(text).isNotNull()


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def _forward_years(start: Column, end: Column) -> Column:
    # A year completes once the month and day of the start are reached, so a
    # February 29 start completes on March 1 in common years.
    return (
        F.year(end)
        - F.year(start)
        - F.when(_month_day(end) < _month_day(start), 1).otherwise(0)
    )


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from start to end, truncated toward zero (negative if end < start)."""
    return F.when(start <= end, _forward_years(start, end)).otherwise(
        -_forward_years(end, start)
    )


def age_on(birthday: Column, as_of: dt.date | Column | None = None) -> Column:
    """Age in completed years on as_of (default 2025-02-28)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return completed_years(birthday, day).cast("int")
