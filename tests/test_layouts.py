"""Stored layouts: bucketed room joins need no exchange; birthday files hold disjoint ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from bunkhouse.plans import layouts
from bunkhouse.sources import feeds


def _students(spark, n=400):
    rows = [
        (i, f"s{i}", i % 7, f"{1990 + i % 13}-0{1 + i % 9}-1{i % 9}T00:00:00.0" if i % 11 else None, "MF"[i % 2])
        for i in range(n)
    ]
    raw = spark.createDataFrame(rows, "id bigint, name string, room bigint, birthday string, sex string")
    return feeds.conform_students(raw)


def test_bucketed_join_and_room_aggregate_have_no_exchange(spark, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rooms = spark.createDataFrame([(i, f"r{i}") for i in range(7)], "id bigint, name string")
        r_name, s_name = layouts.cluster_by_room(spark, rooms, _students(spark), scratch, buckets=4)
        s, r = spark.table(s_name).alias("s"), spark.table(r_name).alias("r")
        joined = s.join(r, F.col("s.room_id") == F.col("r.id"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        per_room = spark.table(s_name).groupBy("room_id").agg(F.count_distinct("sex"))
        assert "Exchange" not in per_room._jdf.queryExecution().executedPlan().toString()
        assert spark.table(s_name).count() == 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_birthday_files_hold_disjoint_sorted_ranges(spark, scratch):
    students = _students(spark)
    back = layouts.cluster_by_birthday(students, f"{scratch}/by_birthday", files=4)
    assert back.count() == 400
    ranges = (
        back.where(F.col("birthday").isNotNull())
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("birthday").alias("lo"), F.max("birthday").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"]


def test_a_bucket_has_few_files_and_a_hot_room_several_writers(spark, scratch):
    rooms = spark.range(50).select("id", F.lit("r").alias("name"))
    students = spark.range(20000).select(
        F.col("id").cast("int").alias("id"), F.lit("n").alias("name"),
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).cast("int").alias("room_id"),
        F.lit(None).cast("date").alias("birthday"), F.lit("F").alias("sex"),
    )
    _, name = layouts.cluster_by_room(spark, rooms, students, scratch, buckets=32)
    files = spark.table(name).select("room_id", F.input_file_name().alias("f")).distinct()
    bucket = F.regexp_extract("f", r"_(\d{5})", 1)
    assert files.groupBy(bucket).agg(F.count_distinct("f").alias("n")).agg(F.max("n")).first()[0] <= layouts.WRITER_SALTS
    assert files.where("room_id = 1").count() > 1
