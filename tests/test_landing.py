"""Landing-file readers: made-up JSON and XML files with valid oddities and flaws.

Every file body below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bunkhouse.plans import loads
from bunkhouse.sources import landing

T0 = dt.datetime(2024, 9, 1)
SCHEMA = (
    "file_id bigint, load_id bigint, kind string, format string, path string, "
    "received_at timestamp, body string"
)

GOOD_ROOMS_JSON = '[{"id": 1, "name": "Cedar 1"}, {"id": "2", "name": "\\u00c9lise Hall", "wing": "N"}]'
GOOD_STUDENTS_JSON = """[
  {"id": 10, "name": "Ann", "room": 1, "birthday": "2000-02-29T00:00:00.000000", "sex": "F"},
  {"id": "11", "name": "Bo", "room": "2", "birthday": "2004-1-7T1:2:3.4", "sex": null}
]"""
GOOD_ROOMS_XML = (
    "<rooms><room><id> 3 </id><name> Pine &amp; Co</name></room>"
    "<room><id>+4</id><name></name></room></rooms>"
)
GOOD_STUDENTS_XML = (
    "<students><student><id>20</id><name>Cy</name><room>3</room>"
    "<birthday>1999-12-31T23:59:59.999999</birthday><sex></sex></student></students>"
)

BAD = {
    "truncated": ("students", "json", '[{"id": 1, "name": "A", "room": 1, "birthday": "2000-01-01T00:00:00.0", "sex": "F"'),
    "single_quotes": ("rooms", "json", "[{'id': 1, 'name': 'A'}]"),
    "missing_key": ("rooms", "json", '[{"id": 1}]'),
    "key_case": ("rooms", "json", '[{"ID": 1, "name": "A"}]'),
    "not_array": ("rooms", "json", '{"id": 1, "name": "A"}'),
    "non_integer": ("rooms", "json", '[{"id": "7.5", "name": "A"}]'),
    "too_big": ("rooms", "json", '[{"id": 2147483648, "name": "A"}]'),
    "bad_birthday": ("students", "json", '[{"id": 1, "name": "A", "room": 1, "birthday": "2001-02-29T00:00:00.0", "sex": "F"}]'),
    "null_birthday": ("students", "json", '[{"id": 1, "name": "A", "room": 1, "birthday": null, "sex": "F"}]'),
    "mismatched": ("rooms", "xml", "<rooms><room><id>1</id><name>A</nam></room></rooms>"),
    "missing_element": ("students", "xml", "<students><student><id>1</id><name>A</name><room>1</room><birthday>2000-01-01T00:00:00.0</birthday></student></students>"),
    "xml_not_integer": ("rooms", "xml", "<rooms><room><id>1_0</id><name>A</name></room></rooms>"),
}


def _files(spark, rows):
    return spark.createDataFrame(
        [(i, load, kind, fmt, f"/landing/{i}.{fmt}", T0 + dt.timedelta(hours=i), body)
         for i, (load, kind, fmt, body) in enumerate(rows, start=1)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (1, "rooms", "json", GOOD_ROOMS_JSON),
        (1, "students", "json", GOOD_STUDENTS_JSON),
        (1, "students", "json", "[]"),
        (2, "rooms", "xml", GOOD_ROOMS_XML),
        (2, "students", "xml", GOOD_STUDENTS_XML),
        (2, "students", "xml", "<students></students>"),
    ]
    rows += [(100 + i, kind, fmt, body) for i, (kind, fmt, body) in enumerate(BAD.values())]
    return _files(spark, rows)


def test_json_rooms_keep_text_and_accept_quoted_ids(files):
    got = sorted(tuple(r) for r in landing.read_rooms(files, "json").select("id", "name").collect())
    assert got == [(1, "Cedar 1"), (2, "Élise Hall")]


def test_json_students(files):
    got = sorted(tuple(r) for r in landing.read_students(files, "json").drop("load_id", "file_id").collect())
    assert got == [
        (10, "Ann", 1, dt.date(2000, 2, 29), "F"),
        (11, "Bo", 2, dt.date(2004, 1, 7), None),
    ]


def test_xml_rooms_keep_spaces_decode_entities_and_null_empty(files):
    got = sorted(tuple(r) for r in landing.read_rooms(files, "xml").select("id", "name").collect())
    assert got == [(3, " Pine & Co"), (4, None)]


def test_xml_students(files):
    got = [tuple(r) for r in landing.read_students(files, "xml").drop("load_id", "file_id").collect()]
    assert got == [(20, "Cy", 3, dt.date(1999, 12, 31), None)]


def test_every_flawed_file_is_refused_and_only_those(files):
    rejected = landing.rejected_files(files).collect()
    assert {r["load_id"] for r in rejected} == {100 + i for i in range(len(BAD))}
    assert all(r["reason"] for r in rejected)
    reasons = {r["load_id"]: r["reason"] for r in rejected}
    assert reasons[100] == "json_syntax"
    assert reasons[101] == "json_syntax"
    assert reasons[102] == "missing_name"
    assert reasons[109] == "xml_syntax"


def test_refused_files_give_no_rows(files):
    loads_seen = {r["load_id"] for r in landing.read_students(files).collect()}
    loads_seen |= {r["load_id"] for r in landing.read_rooms(files).collect()}
    assert loads_seen == {1, 2}


def test_cast_ids(files):
    got = {(r["id_text"], r["value"]) for r in landing.cast_xml_ids(files).collect()}
    assert (" 3 ", 3) in got and ("+4", 4) in got and ("1_0", None) in got
    assert all(r[0] != "1" or r[1] == 1 for r in got)


def test_load_outcomes(spark):
    rows = [
        (1, "rooms", "json", GOOD_ROOMS_JSON),
        (1, "students", "json", GOOD_STUDENTS_JSON),
        (2, "rooms", "xml", "<rooms><room><id> 3 </id><name>Pine</name></room></rooms>"),
        (2, "students", "xml", GOOD_STUDENTS_XML),
        # An empty name element reads as NULL, and a NULL name is refused.
        (8, "rooms", "xml", GOOD_ROOMS_XML),
        # A student in a room of another load is refused.
        (3, "rooms", "json", '[{"id": 5, "name": "A"}]'),
        (3, "students", "json", '[{"id": 30, "name": "Z", "room": 1, "birthday": "2000-01-01T00:00:00.0", "sex": "M"}]'),
        # A repeated room id is refused.
        (4, "rooms", "json", '[{"id": 6, "name": "A"}, {"id": 6, "name": "B"}]'),
        # Sex of two letters is refused; a trailing space is not counted.
        (5, "rooms", "json", '[{"id": 7, "name": "A"}]'),
        (5, "students", "json", '[{"id": 31, "name": "Z", "room": 7, "birthday": "2000-01-01T00:00:00.0", "sex": "MF"}]'),
        (6, "rooms", "json", '[{"id": 8, "name": "A"}]'),
        (6, "students", "json", '[{"id": 32, "name": "Z", "room": 8, "birthday": "2000-01-01T00:00:00.0", "sex": "M  "}]'),
        # A null name is refused.
        (7, "rooms", "json", '[{"id": 9, "name": null}]'),
    ]
    out = {r["load_id"]: r for r in loads.load_outcomes(loads.parse_landing(_files(spark, rows))).collect()}
    assert {k: v["accepted"] for k, v in out.items()} == {
        1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False, 8: False,
    }
    assert (out[1]["rooms"], out[1]["students"]) == (2, 2)
    assert out[3]["rooms"] is None
    assert out[6]["received_at"] == T0 + dt.timedelta(hours=12)


def _as_json(records):
    import json

    return json.dumps([{"id": i, "name": n, "room": r, "birthday": b, "sex": s} for i, n, r, b, s in records])


def _as_xml(records):
    from xml.sax.saxutils import escape

    def el(tag, v):
        return f"<{tag}>{escape(str(v)) if v is not None else ''}</{tag}>"

    items = "".join(
        "<student>" + el("id", i) + el("name", n) + el("room", r) + el("birthday", b) + el("sex", s) + "</student>"
        for i, n, r, b, s in records
    )
    return f"<students>{items}</students>"


names = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")), min_size=1, max_size=12).filter(
    lambda t: t.strip() == t
)
records = st.lists(
    st.tuples(
        st.integers(-(2**31), 2**31 - 1),
        names,
        st.integers(1, 50),
        st.dates(dt.date(1900, 1, 1), dt.date(2020, 12, 31)).map(lambda d: f"{d.isoformat()}T00:00:00.0"),
        st.sampled_from(["M", "F", "x"]),
    ),
    min_size=1,
    max_size=6,
)


@settings(max_examples=8, deadline=None)
@given(records)
def test_json_and_xml_give_the_same_rows(spark, recs):
    files = _files(spark, [(1, "students", "json", _as_json(recs)), (2, "students", "xml", _as_xml(recs))])
    rows = landing.read_students(files).collect()
    by_load = {1: [], 2: []}
    for r in rows:
        by_load[r["load_id"]].append(tuple(r)[2:])
    assert sorted(by_load[1]) == sorted(by_load[2])
    assert len(by_load[1]) == len(recs)


@pytest.mark.parametrize(
    ("fmt", "body"),
    [
        ("json", '[{"id": 1, "name": "a"}] junk'),
        ("json", '[{"id": 1, "name": "a"}][{"id": 2, "name": "b"}]'),
        ("json", '{"id": 1, "name": "a"}'),
        ("xml", "<rooms><room><id></id><name>a</name></room></rooms>"),
        ("xml", "<rooms><room><id/><name>a</name></room></rooms>"),
        ("xml", "<rooms><room><id>1</id><name>a</name></room></rooms><x>"),
        ("xml", "<rooms><room><id>1</id><name>a</name></room><hall><id>2</id></hall></rooms>"),
        ("xml", "<rooms><id>1</id><name>a</name></rooms>"),
        ("json", '[{"id": null, "name": "a"}]'),
        ("xml", "<rooms><room><ID>1</ID><name>a</name></room></rooms>"),
    ],
)
def test_files_with_more_or_other_than_records_are_refused(spark, fmt, body):
    files = spark.createDataFrame([(1, 1, "rooms", fmt, "p", T0, body)], SCHEMA)
    assert landing.rejected_files(files).count() == 1
    assert landing.read_rooms(files).count() == 0


def test_comments_and_declarations_around_the_root_are_accepted(spark):
    body = '<?xml version="1.0"?>\n<!-- a -->\n<rooms><room><id>1</id><name>a</name></room></rooms>\n<!-- b -->\n'
    files = spark.createDataFrame([(1, 1, "rooms", "xml", "p", T0, body)], SCHEMA)
    assert landing.read_rooms(files).count() == 1


def test_xml_records_are_the_children_of_the_root_whatever_their_names(spark):
    body = (
        "<halls><hall><id>1</id><name><![CDATA[</room> & co]]></name></hall>"
        "<room><id>2</id><name>b<!-- c --></name></room></halls>"
    )
    files = spark.createDataFrame([(1, 1, "rooms", "xml", "p", T0, body)], SCHEMA)
    assert {(r["id"], r["name"]) for r in landing.read_rooms(files).collect()} == {(1, "</room> & co"), (2, "b")}
    assert landing.rejected_files(files).count() == 0
    assert {r["id_text"] for r in landing.cast_xml_ids(files).collect()} == {"1", "2"}


def test_refused_files_are_those_with_reasons_of_their_own(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.1/roster_files.parquet")
    of_whole_loads = ("missing_name", "long_name", "long_sex", "repeated_id", "unknown_room")
    named = loads.file_reasons(files).where(~F.col("reason").isin(*of_whole_loads)).select("file_id").distinct()
    refused = landing.rejected_files(files).select("file_id")
    assert refused.count() > 0
    assert refused.exceptAll(named).count() == 0 and named.exceptAll(refused).count() == 0


def test_sound_records_of_refused_loads_are_salvaged(spark, scratch):
    born = "2000-02-29T00:00:00.000000"
    student = lambda i, room, **more: {"id": i, "name": f"S{i}", "room": room, "birthday": born, "sex": "F", **more}
    rooms = [{"id": 1, "name": "A"}, {"id": 2, "name": None}, {"id": 3, "name": "C"}, {"id": 3, "name": "D"}, {"id": 4}]
    students = [
        student(10, 1), student(11, 2), student(12, 9), student(13, 1, birthday="2001-02-29T00:00:00.0"),
        student(14, 1, sex="MF"), student("x", 1), student(15, 1), student(1, 1, sex=None), student(16, 3),
    ]
    files = _files(
        spark,
        [
            (1, "rooms", "json", json.dumps(rooms)),
            (1, "students", "json", json.dumps(students)),
            (1, "students", "json", json.dumps([student(15, 1, name="")])),
            (1, "students", "json", "[{"),
            # The same ids in other loads: one refused for a repeated id alone, one accepted.
            (2, "rooms", "xml", "<r><room><id>1</id><name>B</name></room></r>"),
            (2, "students", "xml", GOOD_STUDENTS_XML.replace("<room>3<", "<room>1<")),
            (2, "students", "xml", GOOD_STUDENTS_XML.replace("<room>3<", "<room>1<")),
            (3, "rooms", "json", GOOD_ROOMS_JSON.replace("2", "20")),
        ],
    )
    found = loads.salvage(files, scratch)
    day = dt.date(2000, 2, 29)
    assert sorted(map(tuple, found.collect())) == [
        (1, "rooms", 1, "A", None, None, None),
        (1, "students", 1, "S1", 1, day, None),
        (1, "students", 10, "S10", 1, day, "F"),
        (2, "rooms", 1, "B", None, None, None),
    ]
    left_out = spark.read.parquet(f"{scratch}/quarantine").where("load_id = 1")
    assert sorted((r["table_name"], r["id"] or 0, *r["reasons"]) for r in left_out.collect()) == [
        ("rooms", 2, "missing_name"), ("rooms", 3, "repeated_id"), ("rooms", 3, "repeated_id"), ("rooms", 4, "missing_field"),
        ("students", 0, "invalid_id"), ("students", 11, "unknown_room"), ("students", 12, "unknown_room"),
        ("students", 13, "invalid_birthday"), ("students", 14, "long_sex"), ("students", 15, "repeated_id"),
        ("students", 15, "repeated_id"), ("students", 16, "unknown_room"),
    ]
    assert [r["file_id"] for r in spark.read.parquet(f"{scratch}/malformed").collect()] == [4]


def test_records_of_many_xml_files_are_not_held_as_objects():
    import tracemalloc

    import pyarrow as pa

    body = "<rooms>" + "<room><id>1</id><name>Cedar</name></room>" * 100 + "</rooms>"
    read = landing._xml_elements().func
    bodies = pa.array([body] * 300)
    tracemalloc.start()
    found = read(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 300 and len(found[299]) == 100
    assert peak < 2_000_000


def test_files_go_to_python_by_their_size(spark, monkeypatch):
    sizes = []
    parse = type(spark.range(0)).checkpoint

    def checkpoint(df, *args):
        sizes.append(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        return parse(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint)
    loads.parse_landing(spark.createDataFrame([(1, 1, "rooms", "xml", "a.xml", T0, GOOD_ROOMS_XML)], SCHEMA))
    assert sizes == ["8m"]
