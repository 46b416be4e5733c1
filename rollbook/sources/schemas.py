"""Declared schemas of the tables the jobs read.

Sources are always read with these schemas, never inferred, so a changed upstream file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each input table, as the upstream systems deliver it.
TABLE_DDL: dict[str, str] = {
    "attendance_summary": (
        "student_number string, last_name string, first_name string, "
        "primary_school string, primary_school_id int, primary_nine_date date, "
        "primary_rate decimal(9,6), primary_absent_days decimal(9,4), "
        "primary_scheduled_days int, "
        "secondary_school string, secondary_school_id int, secondary_nine_date date, "
        "secondary_rate decimal(9,6), secondary_absent_days decimal(9,4), "
        "secondary_scheduled_days int"
    ),
    "daily_attendance": (
        "person_id bigint, student_number string, calendar_id int, school string, "
        "day_no int, attendance_date date, absence decimal(9,4), loaded_at timestamp_ntz"
    ),
    "enrollment": (
        "enrollment_id bigint, person_id bigint, calendar_id int, service_type string, "
        "start_date date, end_date date"
    ),
    "person": "person_id bigint, student_number string, current_identity_id bigint",
    "person_identity": (
        "identity_id bigint, person_id bigint, last_name string, first_name string, "
        "effective_date date"
    ),
    "custom_student": (
        "custom_id bigint, person_id bigint, attribute_id int, value string, "
        "updated_at timestamp_ntz, district_id int"
    ),
    "attribute_catalog": "attribute_id int, name string, object string",
    "district_setting": "district_id int, school_year int, term_label string",
}
# Evening programs deliver tables of their own in the same form.
TABLE_DDL["evening_attendance"] = TABLE_DDL["daily_attendance"]
TABLE_DDL["evening_enrollment"] = TABLE_DDL["enrollment"]

SUMMARY_COLUMNS: list[str] = [
    "student_number",
    "last_name",
    "first_name",
    "primary_school",
    "primary_school_id",
    "primary_nine_date",
    "primary_rate",
    "primary_absent_days",
    "primary_scheduled_days",
    "secondary_school",
    "secondary_school_id",
    "secondary_nine_date",
    "secondary_rate",
    "secondary_absent_days",
    "secondary_scheduled_days",
]

# The six columns of one block of the summary, without their primary_/secondary_ prefix.
BLOCK_FIELDS: list[str] = [
    "school",
    "school_id",
    "nine_date",
    "rate",
    "absent_days",
    "scheduled_days",
]

STORE_COLUMNS: list[str] = [
    "custom_id",
    "person_id",
    "attribute_id",
    "value",
    "updated_at",
    "district_id",
]

DAILY_COLUMNS: list[str] = [
    "person_id",
    "student_number",
    "calendar_id",
    "school",
    "day_no",
    "attendance_date",
    "absence",
    "loaded_at",
]


def schema_of(table: str) -> StructType:
    """The declared schema of ``table`` as a StructType."""
    return StructType.fromDDL(TABLE_DDL[table])


def block(prefix: str) -> list[str]:
    """Column names of the ``primary`` or ``secondary`` block."""
    return [f"{prefix}_{field}" for field in BLOCK_FIELDS]
