"""Backfill missing letter figures from daily attendance records.

For reconciled students whose summary lacks a block, the figures are computed from
the daily feed over the student's *current* enrollments of the block's service type:

* ``absent_days``: sum of absences, two decimals;
* ``days_scheduled``: the greatest day number (the denominator), as text, ``'*'``
  beyond three characters;
* ``att_rate``: ``100 - 100 * sum / max``, two decimals, ``'%'``;
* ``absent_pct`` (secondary only): ``100 * sum / max``, rounded on its own.

Multiplicity is part of the result: each daily row counts once for every reconciled
row of the student (with the same names) and every tied current enrollment, which
multiplies the sum but not the maximum.

Scale: instead of materialising (daily row x summary row x enrollment) triples,
daily rows are first reduced to one row per (person, calendar, student, school) with
their sum and maximum (map-side, before any shuffle of the largest table);
enrollments and summary rows are reduced to counts; the multiplicities are then
applied to the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.formats import format_decimal, format_int, format_percent_points
from rollbook.functions.text import text_key

ENROLLMENT_GROUP = ["person_id", "calendar_id", "service_type"]
#: Per block, the summary column whose absence calls for a backfill, and its enrollments' service type.
BLOCKS = {"primary": ("primary_school", "P"), "secondary": ("secondary_school_id", "S")}


def latest_starts(enrollment: DataFrame) -> DataFrame:
    """The greatest start date per (person, calendar, service type), open or ended."""
    return enrollment.groupBy(*ENROLLMENT_GROUP).agg(F.max("start_date").alias("start_date"))


def current_enrollment(enrollment: DataFrame, service_type: str | None = None) -> DataFrame:
    """Open rows that start on their group's latest start date.

    The latest start is taken over open and ended rows alike, so a later row that
    has already ended hides an older open one. Ties on the latest start all stay.
    """
    rows = enrollment if service_type is None else enrollment.where(
        F.col("service_type") == service_type
    )
    return (
        rows.where(F.col("end_date").isNull())
        .join(latest_starts(rows), [*ENROLLMENT_GROUP, "start_date"], "left_semi")
        .select(*enrollment.columns)
    )


def hidden_open_enrollments(enrollment: DataFrame) -> DataFrame:
    """Groups with an open row that return no current enrollment.

    That happens exactly when the latest open start is earlier than the group's
    latest start. ``latest_end`` is the greatest end among rows on the latest start
    (all of which have ended); one aggregation computes everything.
    """
    groups = enrollment.groupBy(*ENROLLMENT_GROUP).agg(
        F.max(F.when(F.col("end_date").isNull(), F.col("start_date"))).alias("open_start"),
        F.max(F.struct("start_date", "end_date")).alias("_latest"),
    )
    return groups.where(F.col("open_start") < F.col("_latest.start_date")).select(
        *ENROLLMENT_GROUP,
        "open_start",
        F.col("_latest.start_date").alias("latest_start"),
        F.col("_latest.end_date").alias("latest_end"),
    )


def tied_current_enrollments(enrollment: DataFrame) -> DataFrame:
    """Groups whose current enrollment has several rows (tied on the latest start)."""
    return (
        current_enrollment(enrollment)
        .groupBy(*ENROLLMENT_GROUP)
        .agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.max("start_date").alias("start_date"),
            F.min("enrollment_id").alias("min_enrollment_id"),
            F.max("enrollment_id").alias("max_enrollment_id"),
        )
        .where(F.col("current_rows") > 1)
    )


def percent_points(total: Column, days: Column) -> Column:
    """``100 * total / days`` as an exact decimal; a zero denominator is an error."""
    ratio = total.cast("decimal(20,4)") * F.lit(100) / days.cast("decimal(10,0)")
    return F.when(days == 0, F.raise_error(F.lit("greatest day number is 0"))).otherwise(ratio)


def daily_student_totals(daily: DataFrame) -> DataFrame:
    """Daily rows reduced to one row per (person, calendar, student number, school).

    ``_absent`` sums absences (NULLs skipped), ``_last_day`` is the greatest day number.
    This is the only pass over the daily feed the backfills need; it aggregates
    map-side before anything is shuffled, and both backfill passes can share it.
    """
    return (
        daily.where(F.col("student_number").isNotNull())
        .groupBy("person_id", "calendar_id", text_key("student_number").alias("_sn"), "school")
        .agg(F.sum("absence").alias("_absent"), F.max("day_no").alias("_last_day"))
    )


def backfill_sums(totals: DataFrame, reconciled: DataFrame, enrollment: DataFrame, block: str) -> DataFrame:
    """Summed absences ``_s`` and greatest day number ``_m`` of students that need ``block``.

    Those are the students with some reconciled row whose block misses its column in
    ``BLOCKS``. ``totals`` is :func:`daily_student_totals` of the daily feed. One row per
    (daily person_id, summary student_number, last_name, first_name, daily school).
    """
    missing, service_type = BLOCKS[block]
    summary = reconciled.where(F.col("student_number").isNotNull()).withColumn(
        "_sn", text_key("student_number")
    )
    students = summary.where(F.col(missing).isNull()).select("_sn").distinct()
    summary_rows = summary.join(students, "_sn", "left_semi").groupBy(
        "_sn", "student_number", "last_name", "first_name"
    ).agg(F.count(F.lit(1)).alias("_summary_rows"))
    enrolled = (
        current_enrollment(enrollment, service_type)
        .groupBy("person_id", "calendar_id")
        .agg(F.count(F.lit(1)).alias("_enrollments"))
    )
    weighted = totals.join(summary_rows, "_sn").join(enrolled, ["person_id", "calendar_id"])
    return weighted.groupBy(
        "person_id", "student_number", "last_name", "first_name", "school"
    ).agg(
        F.sum(F.col("_absent") * F.col("_enrollments") * F.col("_summary_rows")).alias("_s"),
        F.max("_last_day").alias("_m"),
    )


def backfill_metrics(sums: DataFrame, with_absent_pct: bool = False) -> DataFrame:
    """The formatted figures of :func:`backfill_sums`; see the module docstring for them."""
    points = percent_points(F.col("_s"), F.col("_m"))
    out = [
        "person_id",
        "student_number",
        "last_name",
        "first_name",
        "school",
        format_decimal(F.col("_s")).alias("absent_days"),
        format_int(F.col("_m"), 3).alias("days_scheduled"),
        format_percent_points(F.lit(100) - points, 6).alias("att_rate"),
    ]
    if with_absent_pct:
        out.append(format_percent_points(points, 6).alias("absent_pct"))
    return sums.select(*out)


def backfill_primary(
    daily: DataFrame, reconciled: DataFrame, enrollment: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Figures for students with a reconciled row lacking the primary school *name*,
    over current enrollments of service type ``P``."""
    totals = daily_student_totals(daily) if totals is None else totals
    return backfill_metrics(backfill_sums(totals, reconciled, enrollment, "primary"))


def backfill_secondary(
    daily: DataFrame, reconciled: DataFrame, enrollment: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Figures for students with a reconciled row lacking the secondary school *id*,
    over current enrollments of service type ``S``; adds ``absent_pct``."""
    totals = daily_student_totals(daily) if totals is None else totals
    return backfill_metrics(backfill_sums(totals, reconciled, enrollment, "secondary"), with_absent_pct=True)
