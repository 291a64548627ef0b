"""The clean roster and what is looked up in it, written as plain SQL (DuckDB dialect).

The statements state the results independently of the Spark plans in ``roster``
and ``history``: tests run them with DuckDB over ``room_feed``, ``student_feed``
and ``student_batches`` and compare results.
"""

from bunkhouse.operators.report_sql import BIRTHDAY_DATE_SQL

INT_RANGE_SQL = "BETWEEN -2147483648 AND 2147483647"

# Distinct feed rows that keep every table rule.
CLEAN_TABLES_SQL = f"""good_rooms AS (
  SELECT id, name FROM (SELECT DISTINCT id, name FROM room_feed)
  QUALIFY count(*) OVER (PARTITION BY id) = 1 AND id {INT_RANGE_SQL} AND length(rtrim(name, ' ')) <= 255
),
good_students AS (
  SELECT id, name, room, {BIRTHDAY_DATE_SQL} AS birthday, sex
  FROM (SELECT DISTINCT id, name, room, birthday, sex FROM student_feed) fed
  QUALIFY count(*) OVER (PARTITION BY id) = 1 AND id {INT_RANGE_SQL} AND length(rtrim(name, ' ')) <= 255
    AND room IN (SELECT id FROM good_rooms) AND (sex IS NULL OR length(rtrim(sex, ' ')) <= 1)
    AND (fed.birthday IS NULL OR ({BIRTHDAY_DATE_SQL}) IS NOT NULL)
)"""

CLEAN_ROSTER_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT 'rooms' AS table_name, CAST(id AS INTEGER) AS id, name, CAST(NULL AS INTEGER) AS room_id,
       CAST(NULL AS DATE) AS birthday, CAST(NULL AS VARCHAR) AS sex FROM good_rooms
UNION ALL
SELECT 'students', CAST(id AS INTEGER), name, CAST(room AS INTEGER), birthday, sex FROM good_students"""

FIND_STUDENTS_SQL = f"""WITH {CLEAN_TABLES_SQL},
named AS (SELECT s.*, r.name AS room_name FROM good_students s JOIN good_rooms r ON r.id = s.room)
SELECT 'room' AS lookup, CAST(id AS INTEGER) AS id, name, CAST(room AS INTEGER) AS room_id, room_name, birthday, sex
FROM named WHERE room = 2
UNION ALL
SELECT 'birthday', CAST(id AS INTEGER), name, CAST(room AS INTEGER), room_name, birthday, sex
FROM named WHERE birthday BETWEEN DATE '1998-03-01' AND DATE '1998-03-31'"""

LARGE_FILE_ROWS_SQL = f"SELECT * FROM ({CLEAN_ROSTER_SQL}) WHERE table_name = 'rooms' OR birthday IS NOT NULL"

# Valid rows of every batch; a batch holds at most one per student.
VALID_BATCH_ROWS_SQL = f"""valid_rows AS (
  SELECT batch_id, id, name, room, {BIRTHDAY_DATE_SQL} AS birthday, sex
  FROM (SELECT DISTINCT batch_id, received_at, id, name, room, birthday, sex FROM student_batches)
  QUALIFY count(*) OVER (PARTITION BY batch_id, id) = 1 AND id {INT_RANGE_SQL} AND length(rtrim(name, ' ')) <= 255
    AND room IN (SELECT id FROM good_rooms) AND (sex IS NULL OR length(rtrim(sex, ' ')) <= 1)
    AND ({BIRTHDAY_DATE_SQL}) IS NOT NULL
)"""

STUDENT_HISTORY_SQL = f"""WITH {CLEAN_TABLES_SQL}, {VALID_BATCH_ROWS_SQL},
records AS (
  SELECT NULL AS batch_id, * FROM good_students UNION ALL SELECT * FROM valid_rows
),
versions AS (
  SELECT * FROM records WINDOW held AS (PARTITION BY id ORDER BY batch_id NULLS FIRST)
  QUALIFY row_number() OVER held = 1
    OR (name, room, birthday, sex) IS DISTINCT FROM lag((name, room, birthday, sex)) OVER held
)
SELECT CAST(id AS INTEGER) AS id, name, CAST(room AS INTEGER) AS room_id, birthday, sex, batch_id AS from_batch,
       lead(batch_id) OVER (PARTITION BY id ORDER BY batch_id NULLS FIRST) AS to_batch
FROM versions"""

# The database after the last batch: text columns keep their declared lengths.
SYNCED_ROSTER_SQL = f"""WITH {CLEAN_TABLES_SQL}, {VALID_BATCH_ROWS_SQL},
records AS (
  SELECT NULL AS batch_id, * FROM good_students UNION ALL SELECT * FROM valid_rows
),
latest AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST) = 1
)
SELECT 'rooms' AS table_name, CAST(id AS INTEGER) AS id, left(name, 255) AS name, CAST(NULL AS INTEGER) AS room_id,
       CAST(NULL AS DATE) AS birthday, CAST(NULL AS VARCHAR) AS sex FROM good_rooms
UNION ALL
SELECT 'students', CAST(id AS INTEGER), left(name, 255), CAST(room AS INTEGER), birthday, rtrim(sex, ' ') FROM latest"""
