"""Files read by path, and the reasons that refuse a load's files."""

from __future__ import annotations

import datetime as dt

from bunkhouse import jobs
from bunkhouse.plans import loads
from bunkhouse.sources import landing

DAY = "2001-05-05T00:00:00.0"
ROOMS = '[{"id": 1, "name": " Caf\\u00e9 & Co "}]'
ROOMS_XML = "<rooms><room><id>1</id><name> Café &amp; Co </name></room></rooms>"


def student(number, room=1, name="Ann", birthday=DAY, sex='"F"'):
    return f'{{"id": {number}, "name": "{name}", "room": {room}, "birthday": "{birthday}", "sex": {sex}}}'


def test_same_rows_from_json_and_xml_in_any_split(spark, tmp_path):
    texts = {
        "rooms.json": ROOMS,
        "rooms.xml": ROOMS_XML,
        "both.json": f"[{student(7)}, {student(8, sex='null')}]",
        "first.json": f"[{student(7)}]",
        "second.xml": "<students><student><id>8</id><name>Ann</name><room>1</room>"
        f"<birthday>{DAY}</birthday><sex/></student></students>",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    at = {name: str(tmp_path / name) for name in texts}
    day = dt.date(2001, 5, 5)
    want = {
        (0, "rooms", 1, " Café & Co ", None, None, None),
        (0, "students", 7, "Ann", 1, day, "F"),
        (0, "students", 8, "Ann", 1, day, None),
    }
    for rooms, students in ((["rooms.json"], ["both.json"]), (["rooms.xml"], ["first.json", "second.xml"])):
        rows = jobs.load_files(spark, [at[n] for n in rooms], [at[n] for n in students]).collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == want


def test_a_missing_file_refuses_its_own_load_and_is_named(spark, tmp_path, scratch):
    (tmp_path / "rooms.json").write_text(ROOMS, encoding="utf-8")
    (tmp_path / "rooms.txt").write_text(ROOMS, encoding="utf-8")
    names = [(1, "rooms.json"), (2, "rooms.json"), (2, "gone.json"), (3, "rooms.txt")]
    listing = spark.createDataFrame([(n, "rooms", str(tmp_path / p)) for n, p in names], "load_id long, kind string, path string")
    rows = jobs.load_listed_files(listing, f"{scratch}/refused").collect()
    assert [(r["load_id"], r["id"]) for r in rows] == [(1, 1)]
    refused = spark.read.parquet(f"{scratch}/refused").collect()
    assert {(r["load_id"], r["path"].rsplit("/")[-1]) for r in refused} == {(2, "gone.json"), (3, "rooms.txt")}


def test_every_reason_of_a_refused_load(spark):
    bad = {
        1: f"[{student(1)}, {student(2)}]",
        2: "[1, 2]",
        3: '[{"id": 1, "name": null, "room": "x", "birthday": null}]',
        4: f"[{student(1, name='n' * 256, sex='"MF"')}, {student(1, room=9)}]",
        5: f"[{student(4)}",
        6: "[]",
    }
    at = dt.datetime(2024, 10, 1)
    rows = []
    for load, body in bad.items():
        rows.append((10 * load, load, "rooms", "json", f"r{load}.json", at - dt.timedelta(days=load), ROOMS))
        rows.append((10 * load + 1, load, "students", "json", f"s{load}.json", at - dt.timedelta(days=load), body))
    rows.append((42, 4, "students", "json", "t4.json", at, f"[{student(1)}]"))
    files = spark.createDataFrame(
        rows, "file_id long, load_id long, kind string, format string, path string, received_at timestamp, body string"
    )
    got = [(r["file_id"], r["reason"]) for r in loads.file_reasons(files).collect()]
    assert got == [
        (51, "malformed"),
        *[(31, r) for r in ("invalid_birthday", "invalid_id", "missing_field", "missing_name")],
        (21, "malformed"),
        *[(41, r) for r in ("long_name", "long_sex", "repeated_id", "unknown_room")],
        (42, "repeated_id"),
    ]


def test_landing_files_are_scanned_once(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.001/roster_files.parquet")
    plan = landing.rejected_files(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Filter isnotnull(coalesce" not in plan
