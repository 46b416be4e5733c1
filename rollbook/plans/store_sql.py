"""DuckDB statements of what the attribute-store jobs return (see ``summary_sql``)."""

from __future__ import annotations

_SCOPE = (
    "(SELECT attribute_id FROM attribute_catalog "
    "WHERE object = 'Attendance Letter Information')"
)
_LETTER_IDS = "(4122, 4123, 4124, 4125, 4126, 4127, 4128, 4129, 4130, 4131, 4132, 4134, 4539)"

ATTRIBUTES_IN_SCOPE = f"SELECT * FROM custom_student WHERE attribute_id IN {_SCOPE}"
#: ``ghost_rows`` holds the later copies of letter rows; whoever runs this makes it.
GHOST_DUPLICATE_REMOVAL = (
    "SELECT * FROM custom_student WHERE custom_id NOT IN (SELECT custom_id FROM ghost_rows)"
)
NULL_ATTRIBUTE_PURGE = (
    f"SELECT * FROM custom_student WHERE NOT (value IS NULL AND attribute_id IN {_SCOPE})"
)
ATTRIBUTE_STORE_CLEANUP = (
    f"{GHOST_DUPLICATE_REMOVAL} "
    f"AND NOT (value IS NULL AND attribute_id IN {_SCOPE})"
)

ATTRIBUTE_SCOPE_PROFILE = """
SELECT c.attribute_id, c.name, count(s.custom_id) AS rows,
       count(DISTINCT s.person_id) AS persons,
       count(s.custom_id) FILTER (WHERE s.value IS NULL) AS null_values,
       (SELECT count(*) FROM (SELECT x.person_id FROM custom_student x
                              WHERE x.attribute_id = c.attribute_id
                              GROUP BY x.person_id HAVING count(*) > 1)) AS duplicate_keys,
       max(s.updated_at) AS last_update
FROM attribute_catalog c
LEFT JOIN custom_student s ON s.attribute_id = c.attribute_id
WHERE c.object = 'Attendance Letter Information'
GROUP BY c.attribute_id, c.name"""

DISTRICT_STAMP_ANOMALIES = f"""
SELECT s.custom_id, s.person_id, s.attribute_id, s.district_id, d.district_id AS expected_district
FROM custom_student s CROSS JOIN district_setting d
WHERE s.attribute_id IN {_SCOPE}
  AND (s.district_id IS NULL OR s.district_id <> d.district_id)"""

ORPHAN_STORE_ROWS = """
SELECT custom_id, person_id, attribute_id, value,
       CASE WHEN no_person AND no_attr THEN 'neither'
            WHEN no_person THEN 'no person' ELSE 'no attribute' END AS reason
FROM (
    SELECT s.*,
           NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = s.person_id) AS no_person,
           NOT EXISTS (SELECT 1 FROM attribute_catalog c WHERE c.attribute_id = s.attribute_id) AS no_attr
    FROM custom_student s
) t
WHERE no_person OR no_attr"""

_WS = "[ \\t\\n\\x0B\\f\\r]"

LETTER_VALUE_FORMAT_CHECK = f"""
SELECT custom_id, person_id, attribute_id, value, expected FROM (
    SELECT s.*,
      CASE WHEN attribute_id IN (4130, 4131, 4124, 4129, 4132) THEN 'integer'
           WHEN attribute_id IN (4125, 4126) THEN 'date'
           WHEN attribute_id IN (4122, 4127) THEN 'percent'
           WHEN attribute_id IN (4123, 4128) THEN 'decimal'
           ELSE 'name' END AS expected
    FROM custom_student s
    WHERE attribute_id IN {_LETTER_IDS} AND value IS NOT NULL
) t
WHERE NOT CASE expected
    WHEN 'integer' THEN regexp_full_match(value, '[0-9]+') OR value = '*'
    WHEN 'date' THEN regexp_full_match(value, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                     AND try_strptime(value, '%m/%d/%Y') IS NOT NULL
    WHEN 'percent' THEN regexp_full_match(value, '-?[0-9]+\\.[0-9]{{2}}%')
    WHEN 'decimal' THEN regexp_full_match(value, '-?[0-9]+\\.[0-9]{{2}}')
    ELSE value <> '' AND NOT regexp_matches(value, '^{_WS}') AND NOT regexp_matches(value, '{_WS}$')
END"""

TOP_LETTER_VALUES = f"""
WITH counts AS (
    SELECT attribute_id, value, count(*) AS row_count FROM custom_student
    WHERE attribute_id IN {_SCOPE} AND value IS NOT NULL GROUP BY attribute_id, value
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY attribute_id ORDER BY row_count DESC, value ASC) AS rk
    FROM counts
)
SELECT attribute_id, CAST(rk AS INTEGER) AS rank, value, row_count FROM ranked WHERE rk <= 5"""

_WIDE_COLUMNS = [
    ("primary_school", 4134), ("prime_school_id", 4130), ("nine_date_primary", 4125),
    ("ab_percent_prime", 4122), ("absent_days_prime", 4123), ("schedule_day_prime", 4124),
    ("secondary_school", 4539), ("second_school_id", 4131), ("nine_date_secondary", 4126),
    ("ab_percent_second", 4127), ("absent_days_second", 4128), ("schedule_day_second", 4129),
    ("current_term", 4132),
]

_WIDE = "wide AS (SELECT person_id, " + ", ".join(
    f"arg_max(value, custom_id) FILTER (WHERE attribute_id = {i} AND value IS NOT NULL) AS {n}"
    for n, i in _WIDE_COLUMNS
) + f" FROM custom_student WHERE attribute_id IN {_LETTER_IDS} GROUP BY person_id)"

LETTER_VALUES_WIDE = f"WITH {_WIDE} SELECT * FROM wide"

LETTER_PRINT_ROSTER = f"""WITH {_WIDE}
SELECT w.person_id, p.student_number, rtrim(i.last_name) AS last_name,
       rtrim(i.first_name) AS first_name, {', '.join('w.' + n for n, _ in _WIDE_COLUMNS)}
FROM wide w
JOIN person p ON p.person_id = w.person_id
JOIN person_identity i ON i.identity_id = p.current_identity_id"""

#: ``offered_values`` holds the letter values of the summary pass; whoever runs this makes it.
STALE_LETTER_VALUES = f"""
SELECT custom_id, person_id, attribute_id, value, updated_at FROM custom_student
WHERE attribute_id IN {_LETTER_IDS}
  AND person_id NOT IN (SELECT person_id FROM offered_values)"""
