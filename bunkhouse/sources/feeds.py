"""Roster feed tables as delivered, and their conversion to table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.functions.dates import birthday_is_valid, parse_birthday


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, read lazily (columns are pruned at scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def room_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_feed")


def student_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_feed")


def student_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_batches")


def roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_files")


def conform_students(students: DataFrame) -> DataFrame:
    """Raw student records in table shape: id, name, room_id, birthday (date), sex.

    The room field is renamed room_id and the birthday text becomes its date when
    valid, else NULL.  Nothing is dropped or deduplicated.
    """
    return students.select(
        "id",
        "name",
        F.col("room").alias("room_id"),
        parse_birthday(F.col("birthday")).alias("birthday"),
        "sex",
    )


def birthday_validity(students: DataFrame) -> DataFrame:
    """Each record's birthday text, whether it is valid and its date."""
    text = F.col("birthday")
    return students.select(
        "id",
        text.alias("birthday_text"),
        birthday_is_valid(text).alias("valid"),
        parse_birthday(text).alias("birthday"),
    )


def join_rooms_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every student row paired with each room row whose id equals its room.

    Inner equi-join: NULL or unknown rooms and empty rooms give no row, and
    repeated rows on either side multiply.  A task holds only its rooms and
    lets the students pass, unsorted; AQE splits skewed partitions (a room
    holding a large share of students).
    """
    r = rooms.select(F.col("id").alias("_room_key"), F.col("name").alias("room_name"))
    s = students.select(
        F.col("id").alias("student_id"),
        F.col("name").alias("student_name"),
        F.col("room").alias("room_id"),
        F.col("birthday").alias("birthday_text"),
        "sex",
    )
    return s.join(r.hint("shuffle_hash"), s.room_id == r._room_key, "inner").select(
        "student_id", "student_name", "room_id", "room_name", "birthday_text", "sex"
    )
