"""Table-rule checks on small inputs with repeats, NULLs and limit breaks."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from bunkhouse.session import settings
from bunkhouse.sources.feeds import join_rooms_students

LONG = "x" * 256
EXACT = "y" * 255


@pytest.fixture(scope="module")
def feeds(spark):
    rooms = spark.createDataFrame(
        [
            (1, "Cedar 1"),
            (1, "Cedar 1"),
            (2, "Oak"),
            (2, "Pine"),
            (None, "Lost"),
            (3, None),
            (4, LONG),
            (5, EXACT + "   "),
            (2**31, "Big"),
        ],
        "id bigint, name string",
    )
    students = spark.createDataFrame(
        [
            (10, "a", 1, "2000-01-01T00:00:00.0", "M"),
            (10, "a", 1, "2000-01-01T00:00:00.0", "M"),
            (11, None, 2, None, "MF"),
            (None, "c", 77, None, "F "),
            (12, "", None, None, ""),
            (13, " " + EXACT, -1, None, " M"),
            (-(2**31) - 1, "e", 2**31, None, None),
        ],
        "id bigint, name string, room bigint, birthday string, sex string",
    )
    return rooms, students


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def plan_of(spark):
    """The physical plan of a query whose tables are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda df: df._jdf.queryExecution().executedPlan().toString()


def test_students_are_not_sorted_to_join_their_rooms(feeds, plan_of):
    assert "SortMergeJoin" not in plan_of(join_rooms_students(*feeds))
