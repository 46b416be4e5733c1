"""DuckDB statements of what the daily-feed and enrollment jobs return (see ``summary_sql``)."""

from __future__ import annotations

from rollbook.plans.summary_sql import CURRENT_ENROLLMENT_CTE, RECONCILED_CTES

_CORRECTED = """corrected AS (
    SELECT person_id, student_number, calendar_id, school, day_no, attendance_date, absence,
           loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY person_id, calendar_id, day_no
            ORDER BY loaded_at DESC, absence DESC NULLS LAST, student_number DESC NULLS LAST,
                     school DESC, attendance_date DESC) AS rn
        FROM daily_attendance
    ) t WHERE rn = 1
)"""

DAILY_FEED_INGEST = "SELECT * FROM daily_attendance"
DAILY_CORRECTED_FEED = f"WITH {_CORRECTED} SELECT * FROM corrected"
DAILY_SNAPSHOT_AS_OF = (
    "SELECT * FROM daily_attendance WHERE loaded_at <= TIMESTAMP '2024-10-31 10:15:00'"
)

DAILY_DUPLICATE_RECORDS = """
SELECT person_id, calendar_id, day_no, count(*) AS rows,
       count(DISTINCT absence) AS distinct_absences,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM daily_attendance GROUP BY person_id, calendar_id, day_no HAVING count(*) > 1"""

STUDENT_ABSENCE_TOTALS = """
SELECT person_id, calendar_id, school, count(*) AS rows,
       CAST(sum(absence) AS DECIMAL(19,4)) AS absent_total, max(day_no) AS last_day,
       CASE WHEN sum(absence) IS NULL OR max(day_no) = 0 THEN NULL
            ELSE 1 - CAST(sum(absence) AS DOUBLE) / max(day_no) END AS attendance_rate
FROM daily_attendance GROUP BY person_id, calendar_id, school"""

SCHOOL_ATTENDANCE_RATES = """
SELECT school, count(DISTINCT person_id) AS students, count(*) AS day_rows,
       CAST(sum(absence) AS DECIMAL(19,4)) AS absent_total,
       1 - CAST(sum(absence) AS DOUBLE) / count(*) AS attendance_rate
FROM daily_attendance GROUP BY school"""

CHRONIC_ABSENCE_CANDIDATES = f"""WITH {_CORRECTED},
pairs AS (
    SELECT person_id, calendar_id, arg_max(school, day_no) AS school, count(*) AS days,
           CAST(sum(coalesce(absence, 0)) AS DECIMAL(19,4)) AS absent_total
    FROM corrected GROUP BY person_id, calendar_id
)
SELECT person_id, calendar_id, school, days, absent_total,
       CAST(absent_total AS DOUBLE) / days AS absence_share
FROM pairs WHERE CAST(absent_total AS DOUBLE) / days >= 0.10"""

CALENDAR_DAY_PROFILE = """
SELECT calendar_id, school, max(day_no) AS max_day, count(DISTINCT day_no) AS distinct_days,
       min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       count(DISTINCT person_id) AS students, count(*) AS rows
FROM daily_attendance GROUP BY calendar_id, school"""

DAILY_WITHOUT_ENROLLMENT = """
SELECT person_id, calendar_id, count(*) AS rows, min(attendance_date) AS first_date,
       max(attendance_date) AS last_date
FROM daily_attendance x
WHERE NOT EXISTS (SELECT 1 FROM enrollment e
                  WHERE e.person_id = x.person_id AND e.calendar_id = x.calendar_id)
GROUP BY person_id, calendar_id"""

ENROLLMENT_WITHOUT_DAILY = f"""WITH {CURRENT_ENROLLMENT_CTE}
SELECT * FROM current_enr c
WHERE c.service_type IN ('P', 'S')
  AND NOT EXISTS (SELECT 1 FROM daily_attendance x
                  WHERE x.person_id = c.person_id AND x.calendar_id = c.calendar_id)"""

HIDDEN_OPEN_ENROLLMENTS = f"""WITH {CURRENT_ENROLLMENT_CTE},
g AS (
    SELECT person_id, calendar_id, service_type,
           max(start_date) FILTER (WHERE end_date IS NULL) AS open_start,
           max(start_date) AS latest_start
    FROM enrollment GROUP BY person_id, calendar_id, service_type
)
SELECT g.person_id, g.calendar_id, g.service_type, g.open_start, g.latest_start,
       (SELECT max(e.end_date) FROM enrollment e
        WHERE e.person_id = g.person_id AND e.calendar_id = g.calendar_id
          AND e.service_type = g.service_type AND e.start_date = g.latest_start) AS latest_end
FROM g
WHERE g.open_start IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_enr c
                  WHERE c.person_id = g.person_id AND c.calendar_id = g.calendar_id
                    AND c.service_type = g.service_type)"""

TIED_CURRENT_ENROLLMENTS = f"""WITH {CURRENT_ENROLLMENT_CTE}
SELECT person_id, calendar_id, service_type, count(*) AS current_rows,
       max(start_date) AS start_date, min(enrollment_id) AS min_enrollment_id,
       max(enrollment_id) AS max_enrollment_id
FROM current_enr GROUP BY person_id, calendar_id, service_type HAVING count(*) > 1"""

SUMMARY_DAILY_DISCREPANCY = f"""WITH {RECONCILED_CTES}, {CURRENT_ENROLLMENT_CTE},
students AS (
    SELECT student_number, max(primary_absent_days) AS summary_absent_days FROM reconciled
    WHERE student_number IS NOT NULL AND primary_absent_days IS NOT NULL
    GROUP BY student_number
),
d AS (
    SELECT x.* FROM daily_attendance x
    WHERE EXISTS (SELECT 1 FROM current_enr e WHERE e.service_type = 'P'
                  AND e.person_id = x.person_id AND e.calendar_id = x.calendar_id)
)
SELECT s.student_number, d.person_id, s.summary_absent_days,
       CAST(coalesce(sum(d.absence), 0) AS DECIMAL(19,4)) AS daily_absent_days,
       CAST(coalesce(sum(d.absence), 0) - s.summary_absent_days AS DECIMAL(20,4)) AS difference
FROM students s JOIN d ON rtrim(d.student_number) = rtrim(s.student_number)
GROUP BY s.student_number, d.person_id, s.summary_absent_days"""

IDENTITY_PERSON_MISMATCH = """
SELECT p.person_id, p.student_number, p.current_identity_id, i.person_id AS identity_person_id
FROM person p JOIN person_identity i ON i.identity_id = p.current_identity_id
WHERE i.person_id <> p.person_id"""

ORPHAN_SUMMARY_STUDENTS = f"""WITH {RECONCILED_CTES},
nums AS (
    SELECT student_number, count(*) AS summary_rows FROM reconciled
    WHERE student_number IS NOT NULL GROUP BY student_number
)
SELECT n.student_number,
       CASE WHEN NOT EXISTS (SELECT 1 FROM person p
                             WHERE rtrim(p.student_number) = rtrim(n.student_number))
            THEN 'no person' ELSE 'no current identity' END AS reason,
       n.summary_rows
FROM nums n
WHERE NOT EXISTS (SELECT 1 FROM person p JOIN person_identity i ON i.identity_id = p.current_identity_id
                  WHERE rtrim(p.student_number) = rtrim(n.student_number))"""

SUMMARY_BLOCK_PROFILE = """
SELECT primary_school IS NOT NULL AS has_primary_school,
       primary_school_id IS NOT NULL AS has_primary_id,
       secondary_school_id IS NOT NULL AS has_secondary_id,
       count(*) AS summary_rows, count(DISTINCT student_number) AS students,
       count(*) FILTER (WHERE student_number IS NULL) AS null_numbers
FROM attendance_summary GROUP BY 1, 2, 3"""


def _gap(block: str, gate: str, service: str) -> str:
    return f"""SELECT DISTINCT r.student_number, '{block}' AS block,
       CASE WHEN EXISTS (SELECT 1 FROM daily_attendance x
                         WHERE rtrim(x.student_number) = rtrim(r.student_number))
            THEN 'no current enrollment' ELSE 'no daily rows' END AS reason
FROM reconciled r
WHERE r.student_number IS NOT NULL AND {gate}
  AND NOT EXISTS (SELECT 1 FROM daily_attendance x
                  JOIN current_enr e ON e.person_id = x.person_id AND e.calendar_id = x.calendar_id
                  WHERE e.service_type = '{service}'
                    AND rtrim(x.student_number) = rtrim(r.student_number))"""


BACKFILL_GAPS = (
    f"WITH {RECONCILED_CTES}, {CURRENT_ENROLLMENT_CTE}\n"
    + _gap("primary", "r.primary_school IS NULL", "P")
    + "\nUNION ALL\n"
    + _gap("secondary", "r.secondary_school_id IS NULL", "S")
)

DAILY_ABSENCE_STREAM_TOTALS = """
SELECT person_id, calendar_id, school, count(*) AS rows,
       CAST(sum(absence) AS DECIMAL(19,4)) AS absent_total, max(day_no) AS last_day
FROM daily_attendance GROUP BY person_id, calendar_id, school"""

SCHOOL_DAY_ABSENCE_STREAM = """
SELECT school, attendance_date, count(*) AS rows,
       count(*) FILTER (WHERE absence > 0) AS absent_rows,
       CAST(coalesce(sum(absence), 0) AS DECIMAL(19,4)) AS absent_total
FROM daily_attendance GROUP BY school, attendance_date"""


ABSENCE_STREAKS = f"""
WITH {_CORRECTED},
marked AS (
    SELECT person_id, calendar_id, day_no, coalesce(
               lag(day_no) OVER (PARTITION BY person_id, calendar_id ORDER BY day_no) = day_no - 1, FALSE
           ) AS follows
    FROM corrected WHERE absence >= 1
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT follows) OVER (
        PARTITION BY person_id, calendar_id ORDER BY day_no) AS streak
    FROM marked
),
dates AS (
    SELECT person_id, calendar_id, day_no, max(attendance_date) AS date FROM daily_attendance GROUP BY ALL
)
SELECT person_id, calendar_id, CAST(min(day_no) AS INTEGER) AS first_day, count(*) AS days,
       min_by(date, day_no) AS first_date, max_by(date, day_no) AS last_date
FROM numbered JOIN dates USING (person_id, calendar_id, day_no)
GROUP BY person_id, calendar_id, streak"""

ENROLLMENT_CALENDAR_OVERLAP = """
WITH enrolled AS (
    SELECT *, max(start_date) OVER (PARTITION BY person_id, calendar_id, service_type) AS newest
    FROM (FROM enrollment UNION ALL FROM evening_enrollment)
),
records AS (
    SELECT d.*, t.service_type
    FROM (FROM daily_attendance UNION ALL FROM evening_attendance) d, (VALUES ('P'), ('S')) t(service_type)
    WHERE student_number IS NOT NULL AND (person_id, calendar_id, t.service_type) IN (
        SELECT (person_id, calendar_id, service_type) FROM enrolled WHERE start_date = newest AND end_date IS NULL)
),
calendars AS (
    SELECT service_type, person_id, student_number, school, calendar_id, sum(absence) AS absent, max(day_no) AS days
    FROM records GROUP BY ALL
)
SELECT service_type, person_id, student_number, school, count(*) AS calendars,
       CAST(sum(absent) AS DECIMAL(19,4)) AS absent_total, max(days) AS pooled_days,
       CAST(sum(days) AS BIGINT) AS scheduled_days
FROM calendars GROUP BY ALL HAVING count(*) > 1"""

LETTER_SUMMARY_REBUILD = f"""
WITH {_CORRECTED},
figures AS (
    SELECT person_id, calendar_id, CAST(sum(coalesce(absence, 0)) AS DECIMAL(19,4)) AS absent, max(day_no) AS days,
           CASE WHEN max(day_no) <> 0 THEN 1 - CAST(sum(coalesce(absence, 0)) AS DOUBLE) / max(day_no) END AS rate,
           max(school) AS school
    FROM corrected GROUP BY person_id, calendar_id
),
enrolled AS (
    SELECT *, max(start_date) OVER (PARTITION BY person_id, calendar_id, service_type) AS newest FROM enrollment
),
calendars AS (
    SELECT DISTINCT person_id, calendar_id, service_type, start_date FROM enrolled
    WHERE start_date = newest AND end_date IS NULL AND service_type IN ('P', 'S')
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, service_type) AS n, row_number() OVER (
               PARTITION BY person_id, service_type
               ORDER BY CASE service_type WHEN 'P' THEN start_date END DESC,
                        CASE service_type WHEN 'P' THEN calendar_id END, rate NULLS FIRST, calendar_id DESC) AS place
    FROM calendars JOIN figures USING (person_id, calendar_id)
),
firsts AS (
    SELECT * FROM ranked WHERE service_type = 'P' AND place = 1
    UNION ALL
    SELECT * FROM ranked WHERE service_type = 'S' AND n > 1 AND place = n
       AND person_id NOT IN (SELECT person_id FROM ranked WHERE service_type = 'P')
)
SELECT k.person_id, p.student_number,
       CASE a.service_type WHEN 'S' THEN 'Central' ELSE a.school END AS primary_school, a.rate AS primary_rate,
       a.absent AS primary_absent_days, a.days AS primary_scheduled_days,
       CASE WHEN b.n > 1 THEN 'Central' ELSE b.school END AS secondary_school, b.rate AS secondary_rate,
       b.absent AS secondary_absent_days, b.days AS secondary_scheduled_days
FROM (SELECT DISTINCT person_id FROM ranked) k
LEFT JOIN person p USING (person_id)
LEFT JOIN firsts a ON a.person_id = k.person_id
LEFT JOIN ranked b ON b.person_id = k.person_id AND b.service_type = 'S' AND b.place = 1"""
