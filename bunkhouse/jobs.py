"""Runnable jobs: each takes a session and the folder holding the roster tables.

A job reads the Parquet tables ``room_feed``, ``student_feed``,
``student_batches`` or ``roster_files`` from ``data_dir`` and returns a lazy
DataFrame; jobs that store tables write under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.functions.dates import DEFAULT_AS_OF, age_on
from bunkhouse.operators import checks, reports
from bunkhouse.plans import appends, batches, history, layouts, loads, refresh, roster
from bunkhouse.schema import STUDENT_FIELDS
from bunkhouse.session import ensure_checkpoint_dir, run_dir
from bunkhouse.sources import feeds, files, jdbc, landing
from bunkhouse.streaming import deliveries, room_reports


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.room_feed(spark, data_dir), feeds.student_feed(spark, data_dir)


def feed_measures(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rooms, students = _feeds(spark, data_dir)
    return reports.room_measures(rooms, feeds.conform_students(students), as_of)


def shared_measures(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The per-room-name measures computed once, for jobs that derive several reports.

    One row per room-name group, so the checkpoint is bounded by the rooms table;
    every report then reads it instead of joining and aggregating the students again.
    """
    ensure_checkpoint_dir(spark)
    return feed_measures(spark, data_dir, as_of).checkpoint()


# Reports over the raw feeds.

def room_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_student_counts(feed_measures(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.youngest_rooms(feed_measures(spark, data_dir, as_of))


def widest_age_gap_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.widest_age_gap_rooms(feed_measures(spark, data_dir))


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mixed_sex_rooms(feed_measures(spark, data_dir))


def avg_age_per_room(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.avg_age_per_room(feed_measures(spark, data_dir, as_of))


def birthday_range_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.birthday_range_per_room(feed_measures(spark, data_dir))


def distinct_sex_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_sex_per_room(feed_measures(spark, data_dir))


def all_reports(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.all_reports(shared_measures(spark, data_dir, as_of))


# Checks over the raw feeds.

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_key(*_feeds(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(*_feeds(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(*_feeds(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_column_limits(*_feeds(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.constraint_violations(*_feeds(spark, data_dir))


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.violation_summary(checks.constraint_violations(*_feeds(spark, data_dir)))


# Landing files.

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.spread_files(feeds.roster_files(spark, data_dir))


def read_rooms_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_rooms(_landing(spark, data_dir), "json").select(
        "load_id", "file_id", "id", "name"
    )


def read_students_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_students(_landing(spark, data_dir), "json")


def read_rooms_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_rooms(_landing(spark, data_dir), "xml").select(
        "load_id", "file_id", "id", "name"
    )


def read_students_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_students(_landing(spark, data_dir), "xml")


def reject_malformed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.rejected_files(_landing(spark, data_dir))


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.cast_xml_ids(_landing(spark, data_dir))


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_outcomes(loads.parse_landing(_landing(spark, data_dir)))


def load_dataset(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """One load's students joined to its rooms; by default the latest accepted load."""
    landed = _landing(spark, data_dir)
    parsed = loads.parse_landing(landed if load_id is None else landed.where(F.col("load_id") == load_id))
    if load_id is None:
        load_id = loads.latest_accepted_load(loads.load_outcomes(parsed))
    if load_id is None:
        return loads.load_dataset(parsed, -1).limit(0)
    return loads.load_dataset(parsed, load_id)


def load_file_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files made a load fail, and why."""
    return loads.file_reasons(_landing(spark, data_dir))


def salvage_refused_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sound rooms and students of loads that one or more bad records kept out."""
    return loads.salvage(_landing(spark, data_dir), run_dir(spark, "salvage"))


def load_listed_files(listing: DataFrame, refused_path: str) -> DataFrame:
    """Rooms and students of the loads in ``listing`` (``load_id, kind, path``).

    Refused loads give no row; their faulty files are written to ``refused_path``,
    a row per reason.  Only refused loads are read a second time, to find the reasons.
    """
    parsed = loads.parse_landing(files.read_listed(listing))
    refused = loads.load_outcomes(parsed).where("NOT accepted").select("load_id").checkpoint()
    faults = loads.file_reasons(files.read_listed(listing.join(refused, "load_id", "left_semi")))
    faults.select("load_id", "path", "reason").write.parquet(refused_path)
    return loads.accepted_rows(parsed)


def load_files(spark: SparkSession, rooms: Sequence[str], students: Sequence[str]) -> DataFrame:
    """Rooms and students of one load, given the paths of its JSON or XML files."""
    return load_listed_files(files.listing_of(spark, rooms, students), run_dir(spark, "refused_files"))


# Column expressions over the student feed.

def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.conform_students(feeds.student_feed(spark, data_dir))


def parse_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.birthday_validity(feeds.student_feed(spark, data_dir))


def student_ages(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    students = feeds.conform_students(feeds.student_feed(spark, data_dir))
    return students.select("id", "birthday", age_on(F.col("birthday"), as_of).alias("age"))


def join_rooms_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.join_rooms_students(*_feeds(spark, data_dir))


def room_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_name_groups(feeds.room_feed(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_row_counts(*_feeds(spark, data_dir))


def format_report_lines(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, lines_path: str | None = None
) -> DataFrame:
    """Printed report lines; also written as text under ``lines_path`` (default: a run folder)."""
    lines = reports.report_lines(shared_measures(spark, data_dir, as_of))
    path = lines_path or run_dir(spark, "report_lines")
    written = reports.write_lines(lines, path)
    return written


# Stored tables (written under the shared folder of the session).

def refresh_from_landing(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Full refresh into ``store_root`` (default: a fresh run folder); rerunning on the
    same root publishes the same tables."""
    root = store_root or run_dir(spark, "refresh")
    return refresh.refresh_from_landing(
        spark,
        _landing(spark, data_dir),
        f"{root}/tables",
        lines_path=f"{root}/report_lines/{uuid.uuid4().hex}",
    )


def validate_and_publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms, students = _feeds(spark, data_dir)
    return refresh.validate_and_publish_feeds(spark, rooms, students, run_dir(spark, "feeds"))


def publish_clean_roster(spark: SparkSession, data_dir: str, database: str = roster.DATABASE) -> DataFrame:
    """Publish the valid rows of both feeds as ``database.rooms`` and ``database.students``."""
    folder = run_dir(spark, "roster")
    tables = roster.NamedTables(spark, database)
    tables.publish(*roster.clean_roster(*_feeds(spark, data_dir), f"{folder}/judged"), f"{folder}/tables")
    return roster.stacked(tables.rooms(), tables.students())


def find_students(
    spark: SparkSession,
    room_id: int = 2,
    born_from: dt.date = dt.date(1998, 3, 1),
    born_to: dt.date = dt.date(1998, 3, 31),
    database: str = roster.DATABASE,
) -> DataFrame:
    """Look up students by room and by birthday in the published tables."""
    return roster.NamedTables(spark, database).find_students(room_id, born_from, born_to)


def append_rows(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    root = store_root or run_dir(spark, "append")
    return refresh.append_accepted_loads(spark, _landing(spark, data_dir), root)


def clear_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.clear_tables(spark, _landing(spark, data_dir), run_dir(spark, "clear"))


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.atomic_batch_load(spark, _landing(spark, data_dir), run_dir(spark, "atomic"))


def write_jdbc(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Validate the latest accepted load and write it over JDBC, rooms first.

    Without ``url`` the tables go to an in-process Derby database private to
    this run (no server).
    """
    return refresh.write_latest_to_jdbc(spark, _landing(spark, data_dir), url or _own_database())


def _own_database() -> str:
    """A new in-process Derby database.  Only this process sees it, so it serves local sessions alone."""
    return f"jdbc:derby:memory:roster_{uuid.uuid4().hex[:12]};create=true"


def sync_roster_database(
    spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Keep the database at ``url`` (default: one of this process) current with both feeds and all batches."""
    database = jdbc.RosterDatabase(spark, url or _own_database(), properties)
    arrived = feeds.student_batches(spark, data_dir)
    return refresh.sync_database(*_feeds(spark, data_dir), arrived, database, run_dir(spark, "sync"))


def cluster_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms, students = _feeds(spark, data_dir)
    names = layouts.cluster_by_room(
        spark, rooms, feeds.conform_students(students), run_dir(spark, "by_room")
    )
    return spark.table(names[1])


def cluster_by_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    students = feeds.conform_students(feeds.student_feed(spark, data_dir))
    return layouts.cluster_by_birthday(students, run_dir(spark, "by_birthday"))


# Student batches.

def _apply_batches(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return appends.apply_batches(
        spark,
        feeds.student_batches(spark, data_dir),
        feeds.student_feed(spark, data_dir),
        feeds.room_feed(spark, data_dir),
        root,
    )


def append_student_batches(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Apply batches under ``store_root`` (default: a fresh run folder); a rerun on the
    same root skips applied batches."""
    return _apply_batches(spark, data_dir, store_root or run_dir(spark, "batches"))


def _batch_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms, students = _feeds(spark, data_dir)
    return batches.batch_statuses(feeds.student_batches(spark, data_dir), students, rooms)


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_outcomes(_batch_statuses(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What senders have to fix: rows per batch and broken rule."""
    return batches.quarantine_reasons(_batch_statuses(spark, data_dir))


def room_occupancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each room name fills over the delivery period."""
    rooms, students = _feeds(spark, data_dir)
    return batches.occupancy_history(students, _batch_statuses(spark, data_dir), rooms)


def merge_student_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student roster brought up to date with all valid batch rows."""
    rooms, students = _feeds(spark, data_dir)
    return appends.merge_batches(
        spark,
        feeds.student_batches(spark, data_dir),
        feeds.conform_students(students),
        rooms,
        run_dir(spark, "merge"),
    )


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each student's record, from the clean roster through all batches."""
    rooms, students = roster.clean_roster(*_feeds(spark, data_dir), f"{run_dir(spark, 'history')}/judged")
    return history.student_versions(students, batches.judged_rows(feeds.student_batches(spark, data_dir), rooms))


def stream_student_batches(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Run the delivery stream under ``store_root`` (default: a fresh run folder); a
    restart on the same root resumes from its checkpoint."""
    results = deliveries.apply_delivery_stream(
        spark,
        f"{data_dir.rstrip('/')}/student_batches.parquet",
        feeds.student_feed(spark, data_dir),
        feeds.room_feed(spark, data_dir),
        store_root or run_dir(spark, "stream"),
    )
    return results.appended()


def live_room_reports(
    spark: SparkSession, data_dir: str, store_root: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The four reports after the last student batch, published anew after each one.

    A restart on the same ``store_root`` (default: a fresh run folder) goes on behind
    the last applied batch.
    """
    rooms, students = _feeds(spark, data_dir)
    root = store_root or run_dir(spark, "live_reports")
    live = room_reports.LiveReports(spark, root, feeds.conform_students(students), rooms, as_of)
    room_reports.keep_reports(live, f"{data_dir.rstrip('/')}/student_batches.parquet")
    return live.reports()


def room_counts_after_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms, students = _feeds(spark, data_dir)
    statuses = batches.batch_statuses(feeds.student_batches(spark, data_dir), students, rooms)
    appended = statuses.where(F.col("status") == "appended").select(*STUDENT_FIELDS)
    all_students = students.select(*STUDENT_FIELDS).unionByName(appended)
    measures = reports.room_measures(rooms, feeds.conform_students(all_students))
    return reports.room_student_counts(measures)
