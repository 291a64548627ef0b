"""The table-rule checks written as plain SQL (DuckDB dialect) over the raw feeds.

Each statement states what the matching check in ``checks`` returns; tests
run them with DuckDB over the same tables and compare results.  Lengths count
code points after removing trailing spaces; ids must fit signed 32 bits.
"""

CHECK_PRIMARY_KEY_SQL = """SELECT 'rooms' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
       id, count(*) AS occurrences
FROM room_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'students', 'primary_key', 'id', id, count(*)
FROM student_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = """SELECT 'students' AS table_name, 'foreign_key' AS rule,
       'room_id' AS column_name, s.id, s.room AS room_id
FROM student_feed s
WHERE s.room IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room_feed r WHERE r.id = s.room)"""

CHECK_NOT_NULL_SQL = """SELECT 'rooms' AS table_name, 'not_null' AS rule, 'id' AS column_name, id
FROM room_feed WHERE id IS NULL
UNION ALL SELECT 'rooms', 'not_null', 'name', id FROM room_feed WHERE name IS NULL
UNION ALL SELECT 'students', 'not_null', 'id', id FROM student_feed WHERE id IS NULL
UNION ALL SELECT 'students', 'not_null', 'name', id FROM student_feed WHERE name IS NULL
UNION ALL SELECT 'students', 'not_null', 'room_id', id FROM student_feed WHERE room IS NULL"""

CHECK_COLUMN_LIMITS_SQL = """SELECT 'rooms' AS table_name, 'column_limit' AS rule, 'name' AS column_name, id
FROM room_feed WHERE length(rtrim(name)) > 255
UNION ALL SELECT 'rooms', 'column_limit', 'id', id FROM room_feed
  WHERE id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'students', 'column_limit', 'name', id FROM student_feed
  WHERE length(rtrim(name)) > 255
UNION ALL SELECT 'students', 'column_limit', 'id', id FROM student_feed
  WHERE id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'students', 'column_limit', 'sex', id FROM student_feed
  WHERE length(rtrim(sex)) > 1
UNION ALL SELECT 'students', 'column_limit', 'room_id', id FROM student_feed
  WHERE room NOT BETWEEN -2147483648 AND 2147483647"""

CONSTRAINT_VIOLATIONS_SQL = f"""SELECT table_name, rule, column_name, id FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL SELECT table_name, rule, column_name, id FROM ({CHECK_FOREIGN_KEY_SQL})
UNION ALL SELECT * FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT * FROM ({CHECK_COLUMN_LIMITS_SQL})"""

VIOLATION_SUMMARY_SQL = f"""SELECT table_name, rule, column_name, count(*) AS violations
FROM ({CONSTRAINT_VIOLATIONS_SQL}) GROUP BY table_name, rule, column_name"""
