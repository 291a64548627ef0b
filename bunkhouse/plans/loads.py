"""Whole-load validation of landing files.

A load is one rooms file and one or more students files.  It is accepted when
every file is readable and its records keep the table rules: ids unique among
the load's rooms and among its students, names present and at most 255
characters, every student's room present and among the load's rooms, and sex
NULL or one character once trailing spaces are removed.  All loads are judged
in one distributed job: each rule is an aggregate per load, and the rule on
rooms compares distinct ``(load_id, room)`` pairs, never a hot room key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.functions.text import trimmed_length
from bunkhouse.schema import NAME_MAX_CHARS, SEX_MAX_CHARS, STUDENT_FIELDS
from bunkhouse.session import ensure_checkpoint_dir, settings
from bunkhouse.sources import landing


#: Files go to Python by their size, as thousands of bodies at once would fill the memory.
BY_SIZE = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class Landing:
    """Landing files parsed once: every file's ``reason`` and the typed records."""

    status: DataFrame
    rooms: DataFrame
    students: DataFrame


def parse_landing(roster_files: DataFrame) -> Landing:
    """Parse every landing file once and keep the result as a reliable checkpoint.

    The load rules read the parsed files in several branches (file status,
    per-load counts, key checks); the checkpoint in the shared folder lets them
    all read one parse, and it cuts the lineage back to the raw text.
    """
    ensure_checkpoint_dir(roster_files.sparkSession)
    with settings(roster_files.sparkSession, BY_SIZE):
        parsed = landing.parse_files(roster_files).checkpoint()
    rooms, students = (landing.records(landing.landing_of(parsed, kind)) for kind in ("rooms", "students"))
    return Landing(
        parsed.select(*landing.FILE_COLUMNS, "reason"), rooms.select("load_id", "file_id", "id", "name"), students
    )


def _name_ok(name: Column) -> Column:
    return name.isNotNull() & (trimmed_length(name) <= NAME_MAX_CHARS)


def record_flags(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per load: ``bad_records`` (any broken rule) and the record counts."""
    room_rows = rooms.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.sum(F.when(F.col("id").isNull() | ~_name_ok(F.col("name")), 1).otherwise(0)).alias("_r_bad"),
    )
    student_rows = students.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum(
            F.when(
                F.col("id").isNull()
                | ~_name_ok(F.col("name"))
                | F.col("room_id").isNull()
                | (trimmed_length(F.col("sex")) > SEX_MAX_CHARS),
                1,
            ).otherwise(0)
        ).alias("_s_bad"),
    )

    def repeated(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("id").isNotNull())
            .groupBy("load_id", "id")
            .count()
            .where(F.col("count") > 1)
            .select("load_id")
            .distinct()
        )

    known = rooms.where(F.col("id").isNotNull()).select("load_id", F.col("id").alias("room_id")).distinct()
    wanted = students.where(F.col("room_id").isNotNull()).select("load_id", "room_id").distinct()
    orphaned = wanted.join(known, ["load_id", "room_id"], "left_anti").select("load_id").distinct()
    broken = (
        repeated(rooms)
        .unionByName(repeated(students))
        .unionByName(orphaned)
        .distinct()
        .withColumn("_keys_bad", F.lit(True))
    )
    return (
        room_rows.join(student_rows, "load_id", "full")
        .join(broken, "load_id", "left")
        .select(
            "load_id",
            F.coalesce("rooms", F.lit(0)).alias("rooms"),
            F.coalesce("students", F.lit(0)).alias("students"),
            (
                (F.coalesce("_r_bad", F.lit(0)) > 0)
                | (F.coalesce("_s_bad", F.lit(0)) > 0)
                | F.coalesce("_keys_bad", F.lit(False))
            ).alias("bad_records"),
        )
    )


def load_outcomes(parsed: Landing) -> DataFrame:
    """One row per load: ``load_id, format, accepted, rooms, students, received_at``.

    ``rooms`` and ``students`` are the record counts when accepted, else NULL;
    ``received_at`` is the latest arrival among the load's files.
    """
    per_file = parsed.status.groupBy("load_id").agg(
        F.min("format").alias("format"),
        F.max("received_at").alias("received_at"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("_unreadable"),
    )
    flags = record_flags(parsed.rooms, parsed.students)
    joined = per_file.join(flags, "load_id", "left")
    accepted = (
        (F.col("_unreadable") == 0)
        & ~F.coalesce(F.col("bad_records"), F.lit(False))
    )
    return joined.select(
        "load_id",
        "format",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce("rooms", F.lit(0))).cast("long").alias("rooms"),
        F.when(accepted, F.coalesce("students", F.lit(0))).cast("long").alias("students"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def fully_readable_loads(parsed: Landing) -> DataFrame:
    """``load_id`` of every load whose files the readers all accept."""
    return (
        parsed.status.groupBy("load_id")
        .agg(F.max(F.col("reason").isNotNull()).alias("_unreadable"))
        .where(~F.col("_unreadable"))
        .select("load_id")
    )


def arrival_order() -> list[Column]:
    """Loads are applied by their latest file arrival, then load_id."""
    return [F.col("received_at"), F.col("load_id")]


def latest_accepted_load(outcomes: DataFrame) -> int | None:
    """load_id of the last accepted load in arrival order, or None."""
    row = (
        outcomes.where("accepted")
        .orderBy(F.desc("received_at"), F.desc("load_id"))
        .select("load_id")
        .limit(1)
        .collect()
    )
    return row[0]["load_id"] if row else None


def load_tables(parsed: Landing, load_ids: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rooms and students of the given loads, in stored table shape plus load_id."""
    rooms, students = parsed.rooms, parsed.students
    if load_ids is not None:
        rooms = rooms.where(F.col("load_id").isin(load_ids))
        students = students.where(F.col("load_id").isin(load_ids))
    return (
        rooms.select("load_id", "id", "name"),
        students.select("load_id", "id", "name", "room_id", "birthday", "sex"),
    )


def load_dataset(parsed: Landing, load_id: int) -> DataFrame:
    """One load's students joined to its rooms, the same whatever the file format.

    Empty when any file of the load is unreadable.  Columns: ``student_id,
    student_name, room_id, room_name, birthday, sex``.
    """
    unreadable = parsed.status.where(
        (F.col("load_id") == load_id) & F.col("reason").isNotNull()
    ).select("load_id")
    rooms, students = load_tables(parsed, [load_id])
    students = students.join(unreadable, "load_id", "left_anti")
    r = rooms.select(F.col("id").alias("_rid"), F.col("name").alias("room_name"))
    return students.join(r, students.room_id == r._rid, "inner").select(
        F.col("id").alias("student_id"),
        F.col("name").alias("student_name"),
        "room_id",
        "room_name",
        "birthday",
        "sex",
    )


def accepted_rows(parsed: Landing) -> DataFrame:
    """Rooms and students of every accepted load in one table shape.

    Columns: ``load_id, table_name, id, name, room_id, birthday, sex``; the last
    three are NULL for rooms.
    """
    rooms, students = load_tables(parsed)
    rows = students.withColumn("table_name", F.lit("students")).unionByName(
        rooms.withColumn("table_name", F.lit("rooms")), allowMissingColumns=True
    )
    accepted = load_outcomes(parsed).where("accepted").select("load_id")
    # One id per load; joined by shuffle, a large load would go to a single task.
    return rows.join(F.broadcast(accepted), "load_id", "left_semi").select(
        "load_id", "table_name", "id", "name", "room_id", "birthday", "sex"
    )


def _record_rules() -> dict[str, Callable[[Column], Column]]:
    """What may be wrong with a typed record on its own, each rule by its reason."""

    def lacks(t: Column, field: str) -> Column:
        return landing.required(field) & ~t[f"p_{field}"]

    def unusable(t: Column, field: str, value: str) -> Column:
        return landing.required(field) & t[f"p_{field}"] & t[value].isNull()

    return {
        "missing_field": lambda t: reduce(or_, [lacks(t, f) for f in STUDENT_FIELDS]),
        "invalid_id": lambda t: unusable(t, "id", "id_value") | unusable(t, "room", "room_value"),
        "invalid_birthday": lambda t: unusable(t, "birthday", "birthday_value"),
        "missing_name": lambda t: unusable(t, "name", "name"),
        "long_name": lambda t: trimmed_length(t["name"]) > NAME_MAX_CHARS,
        "long_sex": lambda t: trimmed_length(t["sex"]) > SEX_MAX_CHARS,
    }


def _reasons(broken: dict[str, Column]) -> Column:
    """The reasons whose rule is broken; NULL breaks none."""
    return F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in broken.items()]))


def _file_faults() -> Column:
    """All reasons that a file gives on its own; an unusable text is the only one."""

    def some(rule: Callable[[Column], Column]) -> Column:
        return F.exists("_t", lambda t: F.coalesce(rule(t), F.lit(False)))

    broken = {reason: some(rule) for reason, rule in _record_rules().items()}
    return F.when(F.col("_file_reason").isNotNull(), F.array(F.lit("malformed"))).otherwise(_reasons(broken))


def file_reasons(roster_files: DataFrame) -> DataFrame:
    """Every faulty file of every refused load, one row per reason, in arrival order.

    A large file may come as several rows of one ``file_id``.
    Repeated ids and unknown rooms concern a load as a whole, so they are
    judged only where all its files could be read with all fields and ids.
    """
    ensure_checkpoint_dir(roster_files.sparkSession)
    keys = F.transform("_t", lambda t: F.struct(t["id_value"].alias("id"), t["room_value"].alias("room")))
    files = landing.typed_files(roster_files).select(
        "load_id", "file_id", "kind", "path", "received_at", _file_faults().alias("faults"), keys.alias("keys")
    )
    with settings(roster_files.sparkSession, BY_SIZE):
        files = files.checkpoint()
    blocking = F.array(*[F.lit(reason) for reason in ("malformed", "missing_field", "invalid_id")])
    unread = files.where(F.arrays_overlap("faults", blocking)).select("load_id").distinct()
    rows = files.join(unread, "load_id", "left_anti").select("load_id", "file_id", "kind", F.explode("keys").alias("k"))
    held = rows.groupBy("load_id", "kind", "k.id", "file_id").count()
    several = held.groupBy("load_id", "kind", "id").agg(F.sum("count").alias("n")).where("n > 1")
    repeated = held.join(several, ["load_id", "kind", "id"], "left_semi")
    known = held.where("kind = 'rooms'").select("load_id", F.col("id").alias("room"))
    wanted = rows.where("kind = 'students'").select("load_id", "file_id", "k.room").distinct()
    unknown = wanted.join(known, ["load_id", "room"], "left_anti")
    reasons = (
        files.select("file_id", F.explode("faults").alias("reason"))
        .unionByName(repeated.select("file_id", F.lit("repeated_id").alias("reason")))
        .unionByName(unknown.select("file_id", F.lit("unknown_room").alias("reason")))
        .distinct()
    )
    arrived = files.groupBy("load_id").agg(F.max("received_at").alias("_arrived"))
    return (
        files.select("load_id", "file_id", "path", "received_at")
        .distinct()
        .join(reasons, "file_id")
        .join(arrived, "load_id")
        .orderBy("_arrived", "load_id", "received_at", "file_id", "reason")
        .select("load_id", "file_id", "path", F.col("received_at").cast("timestamp").alias("received_at"), "reason")
    )


def salvage(roster_files: DataFrame, root: str) -> DataFrame:
    """Sound rooms and students of the loads that :func:`file_reasons` lists, in the shape of :func:`accepted_rows`.

    A record is sound when nothing is wrong with it on its own, no other record of
    its table in the load has its id, and, for a student, its room is a sound
    room of the load.  A faulty record counts as having its id.  A malformed file has no records.

    Written under ``root`` are ``salvaged``, the rows returned; ``quarantine``,
    every record left out with its reasons; and ``malformed``, the unusable files.
    """
    spark = roster_files.sparkSession
    refused = file_reasons(roster_files).select("load_id").distinct()
    judged = lambda t: F.struct(
        t["id_value"].alias("id"), t["name"].alias("name"), t["room_value"].alias("room_id"),
        t["birthday_value"].alias("birthday"), t["sex"].alias("sex"),
        _reasons({reason: rule(t) for reason, rule in _record_rules().items()}).alias("reasons"),
    )
    files = landing.typed_files(roster_files.join(refused, "load_id", "left_semi")).select(
        "load_id", "file_id", "path", F.col("kind").alias("table_name"),
        F.when(F.col("_file_reason").isNull(), F.transform("_t", judged)).alias("records"),
    )
    with settings(spark, BY_SIZE):
        files = files.checkpoint()
    files.where("records is null").select("load_id", "file_id", "path").write.parquet(f"{root}/malformed")
    rows = files.where("records is not null").select("load_id", "file_id", "table_name", F.inline("records"))
    shared = rows.groupBy("load_id", "table_name", "id").count().where("count > 1").withColumnRenamed("count", "same_id")
    alone = rows.join(shared, ["load_id", "table_name", "id"], "left").withColumn(
        "reasons", F.concat("reasons", _reasons({"repeated_id": F.col("same_id").isNotNull()}))
    )
    rooms = alone.where("table_name = 'rooms' and size(reasons) = 0")
    rooms = rooms.select("load_id", F.col("id").alias("room_id"), F.lit(True).alias("is_sound"))
    homeless = (F.col("table_name") == "students") & F.col("room_id").isNotNull() & F.col("is_sound").isNull()
    decided = alone.join(rooms, ["load_id", "room_id"], "left").select(
        "load_id", "file_id", "table_name", "id", "name", "room_id", "birthday", "sex",
        F.concat("reasons", _reasons({"unknown_room": homeless})).alias("reasons"),
    )
    decided = decided.checkpoint()
    decided.where("size(reasons) > 0").write.parquet(f"{root}/quarantine")
    decided.where("size(reasons) = 0").drop("file_id", "reasons").write.parquet(f"{root}/salvaged")
    return spark.read.parquet(f"{root}/salvaged")
