"""DuckDB statements of what the jobs over the days of a student return."""

from __future__ import annotations


def _days(feed: str, loaded: str = "true") -> str:
    """The current row of each day of ``feed``."""
    return f"""SELECT DISTINCT ON (person_id, calendar_id, day_no) *, coalesce(absence, 0) AS absent FROM {feed} WHERE {loaded}
    ORDER BY person_id, calendar_id, day_no, loaded_at DESC, absence DESC NULLS LAST, attendance_date DESC, school DESC"""


_BOTH = "(FROM daily_attendance UNION ALL FROM evening_attendance)"

ABSENCE_BY_ENROLLMENT = f"""
WITH days AS ({_days(_BOTH)}),
spans AS (SELECT * FROM (FROM enrollment UNION ALL FROM evening_enrollment) WHERE service_type IN ('P', 'S')),
placed AS (
    SELECT d.*, (
        SELECT arg_min(e.enrollment_id, {{'latest': -epoch(e.start_date), 'id': e.enrollment_id}}) FROM spans e
        WHERE e.person_id = d.person_id AND e.calendar_id = d.calendar_id
          AND d.attendance_date BETWEEN e.start_date AND coalesce(e.end_date, DATE '9999-12-31')
    ) AS enrollment_id
    FROM days d
)
SELECT person_id, calendar_id, enrollment_id, count(*) AS days, sum(absent)::DECIMAL(19, 4) AS absent_total,
       min(attendance_date) AS first_date, max(attendance_date) AS last_date
FROM placed GROUP BY ALL"""

ABSENCE_TOTALS_UPDATE = f"""
WITH now AS ({_days('daily_attendance', "loaded_at <= TIMESTAMP '2024-10-31 10:15:00'")}),
before AS ({_days('daily_attendance', "loaded_at <= TIMESTAMP '2024-10-30 10:15:00'")})
SELECT n.person_id, n.calendar_id, count(*) AS days, sum(n.absent)::DECIMAL(19, 4) AS absent_total, max(n.day_no) AS last_day,
       count(*) FILTER (b.day_no IS NULL) AS days_added,
       count(*) FILTER (b.day_no IS NOT NULL AND b.absence IS DISTINCT FROM n.absence) AS days_corrected
FROM now n LEFT JOIN before b USING (person_id, calendar_id, day_no)
GROUP BY n.person_id, n.calendar_id"""

#: Threshold 0.10, 20 days. Each day is compared with all earlier ones of the same student.
ABSENCE_THRESHOLD_CROSSINGS = f"""
WITH days AS ({_days('daily_attendance')}),
shares AS (
    SELECT d.person_id, d.calendar_id, d.day_no, count(*) AS n, sum(e.absent) AS total,
           count(*) FILTER (e.day_no > d.day_no - 20) AS recent_n, sum(e.absent) FILTER (e.day_no > d.day_no - 20) AS recent
    FROM days d JOIN days e ON e.person_id = d.person_id AND e.calendar_id = d.calendar_id AND e.day_no <= d.day_no
    GROUP BY ALL
),
firsts AS (
    SELECT DISTINCT ON (person_id, calendar_id) * FROM shares WHERE n >= 20 AND total * 10 >= n
    ORDER BY person_id, calendar_id, day_no
)
SELECT person_id, calendar_id, day_no,
       (SELECT max(attendance_date) FROM daily_attendance a
        WHERE a.person_id = f.person_id AND a.calendar_id = f.calendar_id AND a.day_no = f.day_no) AS attendance_date,
       total::DOUBLE / n AS running_share, recent::DOUBLE / recent_n AS recent_share
FROM firsts f"""

ABSENCE_ALERT_STREAM = f"SELECT person_id, calendar_id, day_no, running_share FROM ({ABSENCE_THRESHOLD_CROSSINGS})"

#: ``students`` is exact here; the job estimates it.
ATTENDANCE_ROLLUP = f"""
WITH days AS (SELECT *, date_trunc('month', attendance_date)::DATE AS month FROM ({_days(_BOTH)}))
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN calendar_id IS NOT NULL THEN 'calendar'
            WHEN school IS NOT NULL THEN 'school' ELSE 'district' END AS level,
       school, calendar_id, month, count(DISTINCT person_id) AS students, count(*) AS days,
       sum(absent)::DECIMAL(19, 4) AS absent_total, 1 - sum(absent)::DOUBLE / count(*) AS attendance_rate
FROM days GROUP BY GROUPING SETS ((), (school), (school, calendar_id), (school, calendar_id, month))"""

LINKED_PERSON_GROUPS = """
WITH RECURSIVE numbers AS (
    SELECT DISTINCT person_id, rtrim(student_number, ' ') AS number FROM (
        SELECT person_id, student_number FROM person
        UNION ALL SELECT person_id, student_number FROM daily_attendance
        UNION ALL SELECT person_id, student_number FROM evening_attendance
    ) WHERE rtrim(student_number, ' ') <> ''
),
ties AS (
    SELECT a.person_id AS a, b.person_id AS b FROM numbers a JOIN numbers b USING (number)
    UNION SELECT p.person_id, i.person_id FROM person p JOIN person_identity i ON i.identity_id = p.current_identity_id
    UNION SELECT i.person_id, p.person_id FROM person p JOIN person_identity i ON i.identity_id = p.current_identity_id
),
reached AS (
    SELECT a, b FROM ties
    UNION SELECT r.a, t.b FROM reached r JOIN ties t ON t.a = r.b
)
SELECT a AS person_id, min(b) AS group_id, count(*) AS persons FROM reached GROUP BY a HAVING count(*) > 1"""

#: A forecast is the average share plus a part of the student's own distance from it.
ABSENCE_FORECAST = """
WITH marked AS (
    SELECT *, attendance_date >= DATE '2024-10-17' AS later FROM daily_attendance
    WHERE attendance_date >= DATE '2024-10-17' OR loaded_at < TIMESTAMP '2024-10-17'
), days AS (
    SELECT person_id, calendar_id, later, coalesce(absence, 0)::DOUBLE AS absence FROM marked
    QUALIFY row_number() OVER (
        PARTITION BY person_id, calendar_id, day_no, later ORDER BY loaded_at DESC, absence DESC NULLS LAST) = 1
), pairs AS (
    SELECT person_id, calendar_id, count(*) FILTER (NOT later) AS n, avg(absence) FILTER (NOT later) AS share,
        var_pop(absence) FILTER (NOT later) AS variance, avg(absence) FILTER (later) AS actual
    FROM days GROUP BY ALL HAVING n > 0
), average AS (
    SELECT sum(n * share) / sum(n) AS mean, sum(n * variance) / (sum(n) - count(*)) AS within FROM pairs
), habits AS (
    SELECT any_value(mean) AS mean, any_value(within) AS within,
        greatest(0, sum(n * (share - mean) ** 2) - (count(*) - 1) * any_value(within)) / (sum(n) - sum(n * n) / sum(n)) AS between_students
    FROM pairs, average
)
SELECT person_id, calendar_id, share AS share_to_date,
    least(1, greatest(0, mean + (share - mean) * n * between_students / (n * between_students + within))) AS predicted_share,
    actual AS actual_share
FROM pairs, habits
"""
