"""Table declarations shared by readers, checks and stores.

Each stored table is declared once: its Spark schema, its key, its required
columns and its text limits.  Readers cast to these types, checks enforce the
rules and stores create tables with these columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column limits of the stored tables: names fit VARCHAR(255), sex fits CHAR(1),
# ids fit a signed 32-bit INTEGER.
NAME_MAX_CHARS = 255
SEX_MAX_CHARS = 1
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    max_chars: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


ROOMS = TableSpec(
    name="rooms",
    schema=T.StructType(
        [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
    ),
    key="id",
    required=("id", "name"),
    max_chars={"name": NAME_MAX_CHARS},
)

STUDENTS = TableSpec(
    name="students",
    schema=T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("room_id", T.IntegerType()),
            T.StructField("birthday", T.DateType()),
            T.StructField("sex", T.StringType()),
        ]
    ),
    key="id",
    required=("id", "name", "room_id"),
    max_chars={"name": NAME_MAX_CHARS, "sex": SEX_MAX_CHARS},
)

# Input field names of a landing record, in table order (the room of a student
# arrives as "room" and is stored as "room_id").
ROOM_FIELDS = ("id", "name")
STUDENT_FIELDS = ("id", "name", "room", "birthday", "sex")

# Result column of the per-violation checks.
VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "id")
