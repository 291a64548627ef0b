"""Physical layouts of the stored tables for the joins and scans that read them.

``cluster_by_room`` buckets students on ``room_id`` (sorted by room and sex)
and rooms on ``id`` into the same number of buckets, so a room join between
the two tables, a per-room aggregate and the per-room sex test plan without an
exchange.  ``cluster_by_birthday`` range-partitions students on the birth date
so each file covers a disjoint, sorted date range and Parquet min/max
statistics let a date filter skip whole files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Number of writer tasks a single room's students may be spread over.
WRITER_SALTS = 16


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_by_room(
    spark: SparkSession,
    rooms: DataFrame,
    students: DataFrame,
    root: str,
    buckets: int | None = None,
) -> tuple[str, str]:
    """Write rooms bucketed on id and students bucketed on room_id, sorted by (room_id, sex).

    Both are catalog tables over folders under ``root``; returns their names.
    The bucket of a row depends on its room only, but any task may write a file
    into any bucket, so the students are spread over the writers by bucket and a
    salt: a room holding a large share of all students is written by several
    tasks, and a bucket has at most WRITER_SALTS files.  Readers still find each
    room in one bucket, so the join and per-room tests need no exchange.
    """
    n = _buckets(spark, buckets)
    suffix = uuid.uuid4().hex[:12]
    names = (f"rooms_by_id_{suffix}", f"students_by_room_{suffix}")
    (
        rooms.repartition(n, "id")
        .write.bucketBy(n, "id")
        .sortBy("id")
        .option("path", f"{root.rstrip('/')}/rooms_by_id")
        .saveAsTable(names[0])
    )
    salt = F.pmod(F.xxhash64(*students.columns), F.lit(WRITER_SALTS))
    (
        students.repartition(n, F.pmod(F.hash("room_id"), F.lit(n)), salt)
        .write.bucketBy(n, "room_id")
        .sortBy("room_id", "sex")
        .option("path", f"{root.rstrip('/')}/students_by_room")
        .saveAsTable(names[1])
    )
    return names


def cluster_by_birthday(
    students: DataFrame, path: str, files: int | None = None
) -> DataFrame:
    """Write students as files of disjoint, sorted birthday ranges; return the table read back.

    The ranges are cut between whole dates, so no date lies in two files; NULL
    birthdays come first.
    """
    spark = students.sparkSession
    n = _buckets(spark, files)
    (
        students.repartitionByRange(n, F.col("birthday").asc_nulls_first())
        .sortWithinPartitions(F.col("birthday").asc_nulls_first(), F.col("id"))
        .write.parquet(path)
    )
    return spark.read.parquet(path)
