"""Readers for raw landing files: one row per file, the whole file text in ``body``.

JSON files hold one top-level array of objects; XML files hold a root element
whose children are records with one sub-element per field.  Parsing runs
on whole columns (``try_parse_json`` into VARIANT, an Arrow function for XML, whose
records may have any name), and the checks on the records of a file run as higher-order functions over that file's array, so
deciding whether a file is readable needs no shuffle.  A file is parsed in one
task, which bounds the work per task by the size of one file.

A file is readable when it parses, has the expected shape, every record holds
every field (keys in exact lower case), ids and rooms are integers within 32
signed bits and, for students, every birthday is valid text.  An unreadable
file gives no records and one ``reason`` code; other files are unaffected.

The parse is a chain of projections, each computed once per record: raw
fields with presence flags, typed values, the record's first failing rule,
then the file's reason and its records.  An unreadable file carries NULL
records, which the record reader drops after the explode, so no filter
evaluates the rules again.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.functions.dates import parse_birthday
from bunkhouse.functions.ids import INT_TEXT, int_from_text
from bunkhouse.schema import ROOM_FIELDS, STUDENT_FIELDS

FILE_COLUMNS = ("file_id", "load_id", "kind", "format", "path", "received_at")
BODY_END = "end of body"


def required(field: str) -> Column:
    """Whether records of the file's kind hold ``field``."""
    return F.lit(True) if field in ROOM_FIELDS else F.col("kind") == "students"


def _typed(raw: Column) -> Column:
    """A raw record (flags ``p_<field>`` and texts) with ``id_value``, ``room_value``
    and ``birthday_value`` added, each NULL where its text does not convert."""
    parts = [raw["is_record"].alias("is_record")]
    parts += [raw[f"p_{f}"].alias(f"p_{f}") for f in STUDENT_FIELDS]
    parts += [raw[f].alias(f) for f in STUDENT_FIELDS]
    parts.append(int_from_text(raw["id"]).alias("id_value"))
    parts.append(int_from_text(raw["room"]).alias("room_value"))
    parts.append(parse_birthday(raw["birthday"]).alias("birthday_value"))
    return F.struct(*parts)


def _int_reason(field: str, text: Column, value: Column) -> Column:
    """Reason code when a required id is missing or its text is no 32-bit integer."""
    is_text = F.coalesce(text.rlike(INT_TEXT), F.lit(False))
    return F.when(required(field) & ~is_text, F.lit(f"{field}_not_integer")).when(
        required(field) & value.isNull(), F.lit(f"{field}_out_of_range")
    )


def _record_reason(t: Column) -> Column:
    """First failing rule of one typed record, or NULL when it is readable."""
    return F.coalesce(
        *[F.when(required(f) & ~t[f"p_{f}"], F.lit(f"missing_{f}")) for f in STUDENT_FIELDS],
        _int_reason("id", t["id"], t["id_value"]),
        _int_reason("room", t["room"], t["room_value"]),
        F.when(required("birthday") & t["birthday_value"].isNull(), F.lit("invalid_birthday")),
    )


def _record(t: Column) -> Column:
    return F.struct(
        t["id_value"].alias("id"),
        t["name"].alias("name"),
        t["room_value"].alias("room_id"),
        t["birthday_value"].alias("birthday"),
        t["sex"].alias("sex"),
    )


def _json_record(e: Column) -> Column:
    """A key is present when it exists in exact lower case, even with a JSON null
    value; ids may be numbers or numeric text."""
    found = {f: F.variant_get(e, f"$.{f}", "variant").isNotNull() for f in STUDENT_FIELDS}
    is_object = found["id"] | F.try_variant_get(e, "$", "map<string, variant>").isNotNull()
    texts = [F.when(required(f), F.variant_get(e, f"$.{f}", "string")).alias(f) for f in STUDENT_FIELDS]
    return F.struct(is_object.alias("is_record"), *[c.alias(f"p_{f}") for f, c in found.items()], *texts)


def _xml_record(e: Column) -> Column:
    """A missing element is a refusal, and so is an empty id or room; any other empty
    element is read as NULL."""
    present = [e[f].isNotNull().alias(f"p_{f}") for f in STUDENT_FIELDS]
    texts = [(e[f] if f in ("id", "room") else F.nullif(e[f], F.lit(""))).alias(f) for f in STUDENT_FIELDS]
    return F.struct(F.lit(True).alias("is_record"), *present, *texts)


def _xml_elements() -> Callable[[Column], Column]:
    """Reads each XML text as the texts of its records' fields, NULL if it isn't well-formed.

    Records are the children of the root, whatever their names.  A field without
    an element is NULL, an empty element an empty text.
    """
    fields = STUDENT_FIELDS

    @F.arrow_udf(f"array<struct<{', '.join(f'{f}: string' for f in fields)}>>")
    def elements(bodies: pa.Array) -> pa.Array:
        from xml.etree import ElementTree

        def records(body: str | None) -> list[dict[str, str]] | None:
            if body is None:
                return None
            try:
                root = ElementTree.fromstring(body)
            except (ElementTree.ParseError, ValueError):
                return None
            return [{e: found.text or "" for e in fields if (found := child.find(e)) is not None} for child in root]

        # File by file, as the records of many files take much more room as Python objects.
        kind = pa.list_(pa.struct([(f, pa.string()) for f in fields]))
        return pa.concat_arrays([pa.array([], kind), *(pa.array([records(body.as_py())], kind) for body in bodies)])

    return elements


def _xml_items() -> Column:
    """The records of an XML file as texts, NULL for other files and malformed ones."""
    return _xml_elements()(F.when(F.col("format") == "xml", F.col("body")))


def typed_files(roster_files: DataFrame) -> DataFrame:
    """Every file in one scan: file columns, ``_file_reason`` when its text as a
    whole is unusable, and its records ``_t`` as texts, presence flags and values."""
    # The JSON parser stops after the first value and ignores what follows.  Inside
    # an outer array with a closing mark, a body of one whole value gives exactly
    # two elements, so anything after that value shows.
    is_json = F.col("format") == "json"
    whole = F.concat(F.lit("["), F.when(is_json, F.col("body")), F.lit(f', "{BODY_END}"]'))
    docs = roster_files.select(
        *FILE_COLUMNS,
        "body",
        F.try_variant_get(F.try_parse_json(whole), "$", "array<variant>").alias("_json"),
        _xml_items().alias("_xml_items"),
    )
    items = docs.select(
        *FILE_COLUMNS,
        F.when(is_json, F.when(F.coalesce(F.size("_json") != 2, F.lit(True)), F.lit("json_syntax")))
        .when(F.col("format") == "xml", F.when(F.col("_xml_items").isNull(), F.lit("xml_syntax")))
        .otherwise(F.lit("unknown_format"))
        .alias("_syntax"),
        F.try_variant_get(F.get("_json", F.lit(0)), "$", "array<variant>").alias("_json_items"),
        "_xml_items",
    )
    raw = items.select(
        *FILE_COLUMNS,
        F.coalesce("_syntax", F.when(is_json & F.col("_json_items").isNull(), F.lit("not_an_array"))).alias("_syntax"),
        F.when(is_json, F.transform(F.coalesce("_json_items", F.array()), _json_record))
        .otherwise(F.transform(F.coalesce("_xml_items", F.array()), _xml_record))
        .alias("_raw"),
    )
    typed = raw.select(*FILE_COLUMNS, "_syntax", F.transform("_raw", _typed).alias("_t"))
    no_object = F.when(F.exists("_t", lambda t: ~t["is_record"]), F.lit("not_an_object"))
    return typed.select(*FILE_COLUMNS, F.coalesce("_syntax", no_object).alias("_file_reason"), "_t")


def parse_files(roster_files: DataFrame) -> DataFrame:
    """Every file in one scan: file columns, ``reason`` and typed ``records``."""
    broken = F.filter(F.transform("_t", _record_reason), lambda r: r.isNotNull())
    reasons = typed_files(roster_files).select(*FILE_COLUMNS, "_file_reason", "_t", broken.alias("_reasons"))
    decided = reasons.select(
        *FILE_COLUMNS,
        "_t",
        F.coalesce(F.col("_file_reason"), F.try_element_at("_reasons", F.lit(1))).alias("reason"),
    )
    return decided.select(
        *FILE_COLUMNS,
        "reason",
        F.when(F.col("reason").isNull(), F.transform("_t", _record)).alias("records"),
    )


def spread_files(roster_files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread landing files over at least the cluster's parallelism.

    Parsing is per file, so a landing table stored in few large row groups would
    parse in few tasks; hashing on file_id spreads whole files across tasks.
    Inputs already split finer are left as they are.
    """
    want = partitions or roster_files.sparkSession.sparkContext.defaultParallelism
    if roster_files.rdd.getNumPartitions() >= want:
        return roster_files
    return roster_files.repartition(want, "file_id")


def landing_of(roster_files: DataFrame, kind: str, fmt: str | None = None) -> DataFrame:
    files = roster_files.where(F.col("kind") == kind)
    return files if fmt is None else files.where(F.col("format") == fmt)


def records(parsed: DataFrame) -> DataFrame:
    """One row per record of each readable file: ``load_id, file_id`` and the fields."""
    # explode_outer with a filter above it: a plain explode makes the optimizer
    # infer a size(records) > 0 filter and push it below the parse, which would
    # evaluate every rule again.  A record struct is never NULL, so the filter
    # drops exactly the files without records.
    return (
        parsed.select("load_id", "file_id", F.explode_outer("records").alias("r"))
        .where(F.col("r").isNotNull())
        .select("load_id", "file_id", "r.*")
    )


def read_rooms(roster_files: DataFrame, fmt: str | None = None) -> DataFrame:
    """Typed room rows ``load_id, file_id, id, name`` of every readable rooms file."""
    rooms = records(parse_files(landing_of(roster_files, "rooms", fmt)))
    return rooms.select("load_id", "file_id", *ROOM_FIELDS)


def read_students(roster_files: DataFrame, fmt: str | None = None) -> DataFrame:
    """Typed student rows ``load_id, file_id, id, name, room_id, birthday, sex``."""
    return records(parse_files(landing_of(roster_files, "students", fmt)))


def rejected_files(roster_files: DataFrame) -> DataFrame:
    """Every landing file the readers refuse, with a short reason code."""
    # As in ``records``: a filter right above the parse would be pushed below it
    # and parse every file once more, in the few tasks that scan the table.
    judged = parse_files(roster_files).select(
        "file_id", "load_id", "path", "kind", "format", F.explode_outer(F.array("reason")).alias("reason")
    )
    return judged.where(F.col("reason").isNotNull())


def cast_xml_ids(roster_files: DataFrame) -> DataFrame:
    """Id texts of well-formed XML files and the 32-bit integers they write.

    One row per ``id`` element (and per ``room`` element of students files):
    ``file_id, field, id_text`` as in the file and ``value`` (NULL when the text,
    trimmed of surrounding white space, is not a signed decimal within 32 bits).
    """
    docs = roster_files.where(F.col("format") == "xml").select("file_id", "kind", _xml_items().alias("items"))
    items = docs.select("file_id", "kind", F.explode("items").alias("e"))
    texts = [
        F.struct(F.lit(f).alias("field"), F.when(required(f), F.col("e")[f]).alias("id_text")) for f in ("id", "room")
    ]
    return (
        items.select("file_id", F.explode(F.array(*texts)).alias("p"))
        .where(F.col("p.id_text").isNotNull())
        .select("file_id", "p.field", "p.id_text", int_from_text(F.col("p.id_text")).alias("value"))
    )
