"""Each query agrees with its plain-SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from bunkhouse import jobs
from bunkhouse.operators import check_sql, report_sql
from bunkhouse.plans import batch_sql, roster_sql

CASES = {
    "room_student_counts": (jobs.room_student_counts, report_sql.ROOM_STUDENT_COUNTS_SQL),
    "youngest_rooms": (jobs.youngest_rooms, report_sql.YOUNGEST_ROOMS_SQL),
    "widest_age_gap_rooms": (jobs.widest_age_gap_rooms, report_sql.WIDEST_AGE_GAP_ROOMS_SQL),
    "mixed_sex_rooms": (jobs.mixed_sex_rooms, report_sql.MIXED_SEX_ROOMS_SQL),
    "avg_age_per_room": (jobs.avg_age_per_room, report_sql.AVG_AGE_PER_ROOM_SQL),
    "birthday_range_per_room": (jobs.birthday_range_per_room, report_sql.BIRTHDAY_RANGE_PER_ROOM_SQL),
    "distinct_sex_per_room": (jobs.distinct_sex_per_room, report_sql.DISTINCT_SEX_PER_ROOM_SQL),
    "all_reports": (jobs.all_reports, report_sql.ALL_REPORTS_SQL),
    "join_rooms_students": (jobs.join_rooms_students, report_sql.JOIN_ROOMS_STUDENTS_SQL),
    "room_name_groups": (jobs.room_name_groups, report_sql.ROOM_NAME_GROUPS_SQL),
    "table_row_counts": (jobs.table_row_counts, report_sql.TABLE_ROW_COUNTS_SQL),
    "conform_columns": (jobs.conform_columns, report_sql.CONFORM_COLUMNS_SQL),
    "parse_birthday": (jobs.parse_birthday, report_sql.PARSE_BIRTHDAY_SQL),
    "student_ages": (jobs.student_ages, report_sql.STUDENT_AGES_SQL),
    "cluster_by_room": (jobs.cluster_by_room, report_sql.CONFORM_COLUMNS_SQL),
    "cluster_by_birthday": (jobs.cluster_by_birthday, report_sql.CONFORM_COLUMNS_SQL),
    "check_primary_key": (jobs.check_primary_key, check_sql.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (jobs.check_foreign_key, check_sql.CHECK_FOREIGN_KEY_SQL),
    "check_not_null": (jobs.check_not_null, check_sql.CHECK_NOT_NULL_SQL),
    "check_column_limits": (jobs.check_column_limits, check_sql.CHECK_COLUMN_LIMITS_SQL),
    "constraint_violations": (jobs.constraint_violations, check_sql.CONSTRAINT_VIOLATIONS_SQL),
    "violation_summary": (jobs.violation_summary, check_sql.VIOLATION_SUMMARY_SQL),
    "append_student_batches": (jobs.append_student_batches, batch_sql.APPEND_STUDENT_BATCHES_SQL),
    "batch_outcomes": (jobs.batch_outcomes, batch_sql.BATCH_OUTCOMES_SQL),
    "stream_student_batches": (jobs.stream_student_batches, batch_sql.STREAM_STUDENT_BATCHES_SQL),
    "quarantine_reasons": (jobs.quarantine_reasons, batch_sql.QUARANTINE_REASONS_SQL),
    "merge_student_batches": (jobs.merge_student_batches, batch_sql.MERGE_STUDENT_BATCHES_SQL),
    "live_room_reports": (jobs.live_room_reports, batch_sql.LIVE_ROOM_REPORTS_SQL),
    "room_occupancy_history": (jobs.room_occupancy_history, batch_sql.ROOM_OCCUPANCY_HISTORY_SQL),
    "publish_clean_roster": (jobs.publish_clean_roster, roster_sql.CLEAN_ROSTER_SQL),
    "student_history": (jobs.student_history, roster_sql.STUDENT_HISTORY_SQL),
    "sync_roster_database": (jobs.sync_roster_database, roster_sql.SYNCED_ROSTER_SQL),
    "room_counts_after_appends": (
        jobs.room_counts_after_appends,
        batch_sql.ROOM_COUNTS_AFTER_APPENDS_SQL,
    ),
}

# Ordered reports: the SQL's ORDER BY is part of the answer.
ORDERED = {"room_student_counts", "youngest_rooms", "widest_age_gap_rooms", "room_counts_after_appends"}

TABLES = ("room_feed", "student_feed", "student_batches", "roster_files")


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
    want = [tuple(_norm(x) for x in r) for r in _duck(folder).sql(sql).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert collections.Counter(got) == collections.Counter(want)
