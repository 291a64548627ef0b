"""The room reports written as plain SQL (DuckDB dialect) over the raw feeds.

These statements state what each report returns, independently of the Spark
plan in ``reports``: tests run them with DuckDB over the same tables and
compare results.  ``room_feed`` and ``student_feed`` are the table names.
Names compare as ``lower(strip_accents(name))``, which agrees with the
case- and accent-blind collation on roster names; ages and rounding use the
same day (2025-02-28) and rules as the Spark reports.
"""

# Date of valid birthday text (year-month-dayThour:minute:second.fraction,
# 1 to 6 fraction digits, real date, hour 0-23, year 1 or later), else NULL.
BIRTHDAY_DATE_SQL = r"""CASE WHEN regexp_full_match(birthday,
    '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.[0-9]{1,6}')
  AND CAST(regexp_extract(birthday, '^([0-9]+)-', 1) AS INTEGER) >= 1
  AND CAST(regexp_extract(birthday, 'T([0-9]+):', 1) AS INTEGER) < 24
  AND CAST(regexp_extract(birthday, 'T[0-9]+:([0-9]+):', 1) AS INTEGER) < 60
  AND CAST(regexp_extract(birthday, ':([0-9]+)\.', 1) AS INTEGER) < 60
THEN try(make_date(
  CAST(regexp_extract(birthday, '^([0-9]+)-', 1) AS INTEGER),
  CAST(regexp_extract(birthday, '^[0-9]+-([0-9]+)-', 1) AS INTEGER),
  CAST(regexp_extract(birthday, '^[0-9]+-[0-9]+-([0-9]+)T', 1) AS INTEGER)))
END"""

AS_OF_SQL = "DATE '2025-02-28'"

# Every student row joined to every room row with its id (inner), with the
# group key, the birthday date, the age on the report day and the sex code.
JOINED_SQL = f"""joined AS (
  SELECT r.name AS room_name, lower(strip_accents(r.name)) AS name_key,
         s.id AS student_id, s.birthday,
         CAST(date_part('year', age({AS_OF_SQL}, s.birthday)) AS BIGINT) AS age,
         lower(strip_accents(rtrim(s.sex))) AS code
  FROM (SELECT id, room, sex, {BIRTHDAY_DATE_SQL} AS birthday FROM student_feed) s
  JOIN room_feed r ON s.room = r.id
)"""

# One row per room-name group: every measure the reports need.  The average is
# rounded half away from zero to 4 places with integer arithmetic.
MEASURES_SQL = f"""WITH {JOINED_SQL},
sums AS (
  SELECT min(room_name) AS room_name, count(student_id) AS student_count,
         sum(age) AS age_sum, count(age) AS age_n,
         min(birthday) AS earliest, max(birthday) AS latest,
         count(DISTINCT code) AS sex_codes
  FROM joined GROUP BY name_key
),
measures AS (
  SELECT room_name, student_count,
         CASE WHEN age_n > 0 THEN CAST(
           CAST(sign(age_sum) * ((abs(age_sum) * 20000 + age_n) // (2 * age_n)) AS DECIMAL(18, 0))
           / 10000 AS DECIMAL(18, 4)) END AS average_age,
         earliest, latest,
         CAST(date_part('year', age(latest, earliest)) AS BIGINT) AS age_difference,
         sex_codes
  FROM sums
)"""

ROOM_STUDENT_COUNTS_SQL = f"""{MEASURES_SQL}
SELECT room_name, student_count FROM measures
ORDER BY student_count DESC, room_name ASC NULLS FIRST"""

YOUNGEST_ROOMS_SQL = f"""{MEASURES_SQL}
SELECT room_name, average_age FROM measures
ORDER BY average_age ASC NULLS FIRST, room_name ASC NULLS FIRST LIMIT 5"""

WIDEST_AGE_GAP_ROOMS_SQL = f"""{MEASURES_SQL}
SELECT room_name, age_difference FROM measures
ORDER BY age_difference DESC NULLS LAST, room_name ASC NULLS FIRST LIMIT 5"""

MIXED_SEX_ROOMS_SQL = f"""{MEASURES_SQL}
SELECT room_name FROM measures WHERE sex_codes > 1"""

AVG_AGE_PER_ROOM_SQL = f"""{MEASURES_SQL}
SELECT room_name, average_age FROM measures"""

BIRTHDAY_RANGE_PER_ROOM_SQL = f"""{MEASURES_SQL}
SELECT room_name, earliest, latest, age_difference FROM measures"""

DISTINCT_SEX_PER_ROOM_SQL = f"""{MEASURES_SQL}
SELECT room_name, sex_codes FROM measures"""

ALL_REPORTS_SQL = f"""{MEASURES_SQL},
counts AS (
  SELECT 'room_student_counts' AS report,
         CAST(row_number() OVER (ORDER BY student_count DESC, room_name ASC NULLS FIRST) AS INTEGER)
           AS position, room_name, CAST(student_count AS DOUBLE) AS value
  FROM measures
),
youngest AS (
  SELECT 'youngest_rooms' AS report,
         CAST(row_number() OVER (ORDER BY average_age ASC NULLS FIRST, room_name ASC NULLS FIRST)
           AS INTEGER) AS position, room_name, CAST(average_age AS DOUBLE) AS value
  FROM measures
),
widest AS (
  SELECT 'widest_age_gap_rooms' AS report,
         CAST(row_number() OVER (ORDER BY age_difference DESC NULLS LAST, room_name ASC NULLS FIRST)
           AS INTEGER) AS position, room_name, CAST(age_difference AS DOUBLE) AS value
  FROM measures
)
SELECT * FROM counts
UNION ALL SELECT * FROM youngest WHERE position <= 5
UNION ALL SELECT * FROM widest WHERE position <= 5
UNION ALL SELECT 'mixed_sex_rooms', CAST(NULL AS INTEGER), room_name, CAST(NULL AS DOUBLE)
  FROM measures WHERE sex_codes > 1"""

JOIN_ROOMS_STUDENTS_SQL = """SELECT s.id AS student_id, s.name AS student_name, s.room AS room_id,
       r.name AS room_name, s.birthday AS birthday_text, s.sex
FROM student_feed s JOIN room_feed r ON s.room = r.id"""

ROOM_NAME_GROUPS_SQL = """SELECT min(name) AS room_name, count(DISTINCT name) AS spellings,
       count(DISTINCT id) AS rooms
FROM room_feed GROUP BY lower(strip_accents(name))"""

TABLE_ROW_COUNTS_SQL = """SELECT 'rooms' AS table_name, count(*) AS rows FROM room_feed
UNION ALL SELECT 'students', count(*) FROM student_feed"""

# Student rows in table shape, with the birthday as its date.
CONFORM_COLUMNS_SQL = f"""SELECT id, name, room AS room_id, {BIRTHDAY_DATE_SQL} AS birthday, sex
FROM student_feed"""

PARSE_BIRTHDAY_SQL = f"""SELECT id, birthday AS birthday_text,
       coalesce(({BIRTHDAY_DATE_SQL}) IS NOT NULL, false) AS valid,
       {BIRTHDAY_DATE_SQL} AS birthday
FROM student_feed"""

STUDENT_AGES_SQL = f"""SELECT id, birthday,
       CAST(date_part('year', age({AS_OF_SQL}, birthday)) AS INTEGER) AS age
FROM ({CONFORM_COLUMNS_SQL})"""
