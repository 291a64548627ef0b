"""Student batch appends written as plain SQL (DuckDB dialect).

The statements state which distinct batch rows are appended, independently of
the Spark plan in ``batches``: a row is eligible when it is valid on its own,
its id occurs once among its batch's distinct rows and is not a stored
student; the earliest batch holding an eligible row of an id appends it.
Tests run them with DuckDB over ``student_batches``, ``student_feed`` and
``room_feed`` and compare results.
"""

from bunkhouse.operators.report_sql import ALL_REPORTS_SQL, BIRTHDAY_DATE_SQL, ROOM_STUDENT_COUNTS_SQL

BATCH_STATUSES_SQL = f"""WITH rows AS (
  SELECT batch_id, received_at, id, name, room, birthday, sex, count(*) AS copies
  FROM student_batches GROUP BY ALL
),
checked AS (
  SELECT *,
    id IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647
    AND count(*) OVER (PARTITION BY batch_id, id) = 1
    AND name IS NOT NULL AND length(rtrim(name)) <= 255
    AND room IS NOT NULL AND EXISTS (SELECT 1 FROM room_feed r WHERE r.id = rows.room)
    AND ({BIRTHDAY_DATE_SQL}) IS NOT NULL
    AND (sex IS NULL OR length(rtrim(sex)) <= 1)
    AND NOT EXISTS (SELECT 1 FROM student_feed f WHERE f.id = rows.id) AS eligible
  FROM rows
),
ranked AS (
  SELECT *, eligible AND batch_id = min(CASE WHEN eligible THEN batch_id END)
    OVER (PARTITION BY id) AS appended
  FROM checked
)
SELECT batch_id, id, CAST(received_at AS TIMESTAMPTZ) AS received_at, name, room, birthday, sex,
       copies, CASE WHEN coalesce(appended, false) THEN 'appended' ELSE 'quarantined' END AS status
FROM ranked"""

APPEND_STUDENT_BATCHES_SQL = f"""SELECT batch_id, id, received_at, status FROM ({BATCH_STATUSES_SQL})"""

BATCH_OUTCOMES_SQL = f"""SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE status = 'appended') AS appended,
       count(*) FILTER (WHERE status = 'quarantined') AS quarantined,
       max(copies) AS deliveries
FROM ({BATCH_STATUSES_SQL}) GROUP BY batch_id"""

STREAM_STUDENT_BATCHES_SQL = f"""SELECT batch_id, CAST(id AS INTEGER) AS id, name,
       CAST(room AS INTEGER) AS room_id, {BIRTHDAY_DATE_SQL} AS birthday, sex
FROM ({BATCH_STATUSES_SQL}) WHERE status = 'appended'"""

# Headcounts over the original students plus the appended batch rows: the
# headcount statement with the student table widened by the appended rows.
ROOM_COUNTS_AFTER_APPENDS_SQL = (
    f"""WITH student_feed AS (
  SELECT id, name, room, birthday, sex FROM student_feed
  UNION ALL
  SELECT id, name, room, birthday, sex FROM ({BATCH_STATUSES_SQL}) WHERE status = 'appended'
), """
    + ROOM_STUDENT_COUNTS_SQL.removeprefix("WITH ")
)

# Each distinct batch row with every rule it breaks, one row per rule; the ids
# stored earlier are those of the feed and of rows appended from lower batches.
QUARANTINE_REASONS_SQL = f"""WITH judged AS ({BATCH_STATUSES_SQL}),
numbered AS (SELECT *, count(*) OVER (PARTITION BY batch_id, id) AS same_id FROM judged),
broken AS (
  SELECT batch_id, 'id_missing' AS reason FROM numbered WHERE id IS NULL
  UNION ALL SELECT batch_id, 'id_range' FROM numbered WHERE id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT batch_id, 'id_repeated' FROM numbered WHERE id IS NOT NULL AND same_id > 1
  UNION ALL SELECT batch_id, 'id_stored' FROM numbered n WHERE id IN (SELECT id FROM student_feed WHERE id IS NOT NULL)
    OR EXISTS (SELECT 1 FROM judged j WHERE j.id = n.id AND j.batch_id < n.batch_id AND j.status = 'appended')
  UNION ALL SELECT batch_id, 'name_missing' FROM numbered WHERE name IS NULL
  UNION ALL SELECT batch_id, 'name_long' FROM numbered WHERE length(rtrim(name, ' ')) > 255
  UNION ALL SELECT batch_id, 'room_missing' FROM numbered WHERE room IS NULL
  UNION ALL SELECT batch_id, 'room_unknown' FROM numbered
    WHERE room IS NOT NULL AND room NOT IN (SELECT id FROM room_feed WHERE id IS NOT NULL)
  UNION ALL SELECT batch_id, 'room_range' FROM numbered WHERE room NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT batch_id, 'birthday_invalid' FROM numbered WHERE ({BIRTHDAY_DATE_SQL}) IS NULL
  UNION ALL SELECT batch_id, 'sex_long' FROM numbered WHERE length(rtrim(sex, ' ')) > 1
)
SELECT batch_id, reason, count(*) AS rows FROM broken GROUP BY ALL"""

# The valid row of the highest batch stands for its id; other ids keep their stored rows.
MERGE_STUDENT_BATCHES_SQL = f"""WITH rows AS (
  SELECT DISTINCT batch_id, received_at, id, name, room, birthday, sex FROM student_batches
),
valid AS (
  SELECT *, {BIRTHDAY_DATE_SQL} AS day FROM rows
  QUALIFY count(*) OVER (PARTITION BY batch_id, id) = 1
    AND id BETWEEN -2147483648 AND 2147483647 AND room BETWEEN -2147483648 AND 2147483647
    AND length(rtrim(name, ' ')) <= 255 AND (sex IS NULL OR length(rtrim(sex, ' ')) <= 1)
    AND day IS NOT NULL AND room IN (SELECT id FROM room_feed WHERE id IS NOT NULL)
)
SELECT id, name, room AS room_id, day AS birthday, sex, batch_id FROM valid
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id)
UNION ALL
SELECT id, name, room, {BIRTHDAY_DATE_SQL}, sex, NULL FROM student_feed
WHERE id IS NULL OR id NOT IN (SELECT id FROM valid)"""

# The reports' statement over the merged students, their dates written as birthday text again.
LIVE_ROOM_REPORTS_SQL = (
    f"""WITH student_feed AS (
  SELECT id, name, room_id AS room, strftime(birthday, '%Y-%m-%dT00:00:00.0') AS birthday, sex
  FROM ({MERGE_STUDENT_BATCHES_SQL})
), """
    + ALL_REPORTS_SQL.removeprefix("WITH ")
)

ROOM_OCCUPANCY_HISTORY_SQL = f"""WITH joined AS (
  SELECT s.batch_id, s.id, r.name, lower(strip_accents(r.name)) AS grp
  FROM (
    SELECT NULL AS batch_id, id, room FROM student_feed
    UNION ALL SELECT batch_id, id, room FROM ({BATCH_STATUSES_SQL}) WHERE status = 'appended'
  ) s JOIN room_feed r ON r.id = s.room
),
steps AS (SELECT batch_id, grp, min(name) AS name, count(id) AS added FROM joined GROUP BY ALL)
SELECT batch_id, min(name) OVER (PARTITION BY grp) AS room_name, added,
       CAST(sum(added) OVER (PARTITION BY grp ORDER BY batch_id NULLS FIRST) AS BIGINT) AS student_count
FROM steps"""
