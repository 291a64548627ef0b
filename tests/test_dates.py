"""Birthday text rules and completed years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bunkhouse.functions.dates import age_on, birthday_is_valid, completed_years, parse_birthday

D = dt.date

BIRTHDAYS = [
    ("2004-1-7T1:2:3.4", D(2004, 1, 7)),
    ("2000-02-29T00:00:00.000000", D(2000, 2, 29)),
    ("2001-01-01T23:59:59.999999", D(2001, 1, 1)),
    ("1-01-01T00:00:00.0", D(1, 1, 1)),
    ("2003-02-29T00:00:00.000000", None),
    ("2001-01-01T00:00:00", None),
    ("2001-01-01T00:00:00.1234567", None),
    ("2001-01-01T00:00:00.000000Z", None),
    ("2001-01-01T00:00:00.000000+01:00", None),
    ("2001-01-01 00:00:00.000000", None),
    ("2001-01-01", None),
    ("2001-01-01T24:00:00.000000", None),
    ("2001-01-01T00:60:00.000000", None),
    ("2001-01-01T00:00:60.000000", None),
    ("2001-13-01T00:00:00.0", None),
    ("0000-01-01T00:00:00.000000", None),
    ("n/a", None),
    ("", None),
    (" 2001-01-01T00:00:00.0", None),
    ("2001-01-01T00:00:00.0 ", None),
    ("2001-01-01T00:00:00.0\n", None),
    ("２００１-01-01T00:00:00.0", None),
    ("12345-01-01T00:00:00.0", None),
    (None, None),
]


def test_parse_birthday(spark):
    df = spark.createDataFrame(BIRTHDAYS, "text string, want date")
    rows = df.select(
        "text",
        "want",
        parse_birthday(F.col("text")).alias("got"),
        birthday_is_valid(F.col("text")).alias("valid"),
    ).collect()
    for r in rows:
        assert r["got"] == r["want"], r["text"]
        assert r["valid"] is (r["want"] is not None), r["text"]


@pytest.mark.parametrize(
    "start, end, years",
    [
        (D(2000, 2, 29), D(2025, 2, 28), 24),
        (D(2000, 2, 29), D(2025, 3, 1), 25),
        (D(2000, 2, 29), D(2024, 2, 29), 24),
        (D(2000, 2, 29), D(2024, 2, 28), 23),
        (D(2000, 3, 1), D(2001, 2, 28), 0),
        (D(2025, 3, 1), D(2025, 2, 28), 0),
        (D(2026, 2, 28), D(2025, 2, 28), -1),
        (D(2026, 3, 1), D(2025, 2, 28), -1),
        (D(1995, 12, 31), D(1996, 1, 1), 0),
        (None, D(2025, 2, 28), None),
    ],
)
def test_completed_years(spark, start, end, years):
    df = spark.createDataFrame([(start, end)], "a date, b date")
    assert df.select(completed_years(F.col("a"), F.col("b")).alias("y")).first()["y"] == years


def test_age_on_default_day(spark):
    df = spark.createDataFrame([(D(2000, 2, 29),), (D(2000, 2, 28),)], "b date")
    ages = [r["age"] for r in df.select(age_on(F.col("b")).alias("age")).collect()]
    assert ages == [24, 25]
