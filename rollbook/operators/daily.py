"""The daily attendance feed: corrections, snapshots, audits and totals.

The feed is the largest table and is skewed (one school can hold a large share of
all rows). Every operator here is an aggregation with map-side partial aggregation
keyed by student, calendar or day; per-school figures are computed in two levels
(first per school and student, then per school), so a hot school is spread over
many tasks before the final, small merge. The only ordered window picks one row
per (student, calendar, day), a key no school skew reaches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import text_key
from rollbook.operators.backfill import current_enrollment
from rollbook.sources.schemas import DAILY_COLUMNS
from rollbook.sources.tables import ntz_literal

DAY_KEY = ["person_id", "calendar_id", "day_no"]
DEFAULT_AS_OF = dt.datetime(2024, 10, 31, 10, 15, 0)


def correction_order() -> list[F.Column]:
    """Which delivery of a day wins: the latest load, then the largest absence (NULL
    lowest); the other columns only make the choice among exact ties deterministic."""
    return [
        F.col("loaded_at").desc(),
        F.col("absence").desc_nulls_last(),
        F.col("student_number").desc_nulls_last(),
        F.col("school").desc_nulls_last(),
        F.col("attendance_date").desc_nulls_last(),
    ]


def corrected_feed(daily: DataFrame) -> DataFrame:
    """One current row per (person, calendar, day): greatest ``loaded_at``, then the
    largest absence (NULL lowest). Exact copies count once. Idempotent.

    Re-sends are rare, so a map-side partial aggregate would barely shrink the feed;
    a top-1 per key after one shuffle (Spark limits the window to one row per key
    before sorting whole groups) is cheaper than a sort-based struct aggregate.
    """
    first = F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy(*correction_order()))
    return daily.withColumn("_rank", first).where(F.col("_rank") == 1).select(*DAILY_COLUMNS)


def snapshot_as_of(daily: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows delivered at or before ``as_of`` (the filter reaches the Parquet scan)."""
    return daily.where(F.col("loaded_at") <= ntz_literal(as_of))


def duplicate_records(daily: DataFrame) -> DataFrame:
    """Keys delivered more than once, with how their absences disagree."""
    return (
        daily.groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("absence").alias("distinct_absences"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
    )


def _rate(total: F.Column, days: F.Column) -> F.Column:
    return F.when(total.isNull() | (days == 0), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - total.cast("double") / days.cast("double")
    )


def student_absence_totals(daily: DataFrame) -> DataFrame:
    """Per (person, calendar, school): rows, absence sum, last day and attendance rate."""
    return (
        daily.groupBy("person_id", "calendar_id", "school")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("absence").cast("decimal(19,4)").alias("absent_total"),
            F.max("day_no").alias("last_day"),
        )
        .withColumn("attendance_rate", _rate(F.col("absent_total"), F.col("last_day")))
    )


def school_attendance_rates(daily: DataFrame) -> DataFrame:
    """Per school: distinct students, day rows, total absence and attendance rate."""
    per_student = daily.groupBy("school", "person_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("absence").alias("_absent")
    )
    return (
        per_student.groupBy("school")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.sum("_rows").cast("bigint").alias("day_rows"),
            F.sum("_absent").cast("decimal(19,4)").alias("absent_total"),
        )
        .withColumn("attendance_rate", _rate(F.col("absent_total"), F.col("day_rows")))
    )


def chronic_absence_candidates(corrected: DataFrame, threshold: float = 0.10) -> DataFrame:
    """(person, calendar) pairs whose absence share reaches ``threshold``.

    ``corrected`` is the corrected feed (one row per day). A NULL absence counts as
    0; ``school`` is the school of the pair's last day.
    """
    return (
        corrected.groupBy("person_id", "calendar_id")
        .agg(
            F.max_by("school", "day_no").alias("school"),
            F.count(F.lit(1)).alias("days"),
            F.sum(F.coalesce(F.col("absence"), F.lit(0))).cast("decimal(19,4)").alias("absent_total"),
        )
        .withColumn("absence_share", F.col("absent_total").cast("double") / F.col("days").cast("double"))
        .where(F.col("absence_share") >= F.lit(float(threshold)))
    )


def calendar_day_profile(daily: DataFrame) -> DataFrame:
    """Per (calendar, school): last day, distinct days, date range, students, rows."""
    return daily.groupBy("calendar_id", "school").agg(
        F.max("day_no").alias("max_day"),
        F.countDistinct("day_no").alias("distinct_days"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
        F.countDistinct("person_id").alias("students"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_without_enrollment(daily: DataFrame, enrollment: DataFrame) -> DataFrame:
    """(person, calendar) pairs of the feed with no enrollment row at all.

    Enrollments join the feed's aggregation as marks. Spark would move an anti-join before
    the aggregation, and then shuffle and sort every row of the feed.
    """
    pair = ["person_id", "calendar_id"]
    marks = enrollment.dropna(subset=pair).select(
        *pair, F.lit(None).cast("date").alias("attendance_date"), F.lit(True).alias("_enrolled")
    )
    return (
        daily.select(*pair, "attendance_date", F.lit(False).alias("_enrolled"))
        .unionByName(marks)
        .groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("attendance_date").alias("first_date"),
            F.max("attendance_date").alias("last_date"),
            F.max("_enrolled").alias("_enrolled"),
        )
        .where(~F.col("_enrolled"))
        .drop("_enrolled")
    )


def enrollment_without_daily(enrollment: DataFrame, daily: DataFrame) -> DataFrame:
    """Current primary and secondary enrollments with no daily rows."""
    current = current_enrollment(enrollment).where(F.col("service_type").isin("P", "S"))
    fed = daily.select("person_id", "calendar_id").distinct()
    return current.join(fed, ["person_id", "calendar_id"], "left_anti").select(*enrollment.columns)


def summary_daily_discrepancy(
    reconciled: DataFrame, daily: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """The summary's primary absent days against the daily sum over current primary
    enrollments, per (student number, person).

    The pairs enrolled are distinct, so an inner join finds the same rows as a semi-join,
    which Spark would move before the aggregation of the feed.
    """
    students = (
        reconciled.where(F.col("student_number").isNotNull() & F.col("primary_absent_days").isNotNull())
        .groupBy("student_number")
        .agg(F.max("primary_absent_days").alias("summary_absent_days"))
        .withColumn("_sn", text_key("student_number"))
    )
    enrolled = current_enrollment(enrollment, "P").select("person_id", "calendar_id").distinct()
    per_calendar = (
        daily.where(F.col("student_number").isNotNull())
        .groupBy("person_id", "calendar_id", text_key("student_number").alias("_sn"))
        .agg(F.sum("absence").alias("_absent"))
        .join(enrolled, ["person_id", "calendar_id"])
    )
    per_person = per_calendar.groupBy("_sn", "person_id").agg(
        F.coalesce(F.sum("_absent"), F.lit(0)).cast("decimal(19,4)").alias("daily_absent_days")
    )
    return students.join(per_person, "_sn").select(
        "student_number",
        "person_id",
        "summary_absent_days",
        "daily_absent_days",
        (F.col("daily_absent_days") - F.col("summary_absent_days"))
        .cast("decimal(20,4)")
        .alias("difference"),
    )


def absence_streaks(daily: DataFrame) -> DataFrame:
    """Unbroken runs of full-day absences per person and calendar, single days included.

    A day counts by the delivery that :func:`corrected_feed` keeps; it is absent from an
    absence of 1 on. A day with less, or without a row, ends the run. Days of a run differ
    from their place among the person's absent days by the same number, which groups them.
    """
    days = daily.groupBy(*DAY_KEY).agg(
        F.max(F.struct("loaded_at", "absence"))["absence"].alias("_absence"),
        F.max("attendance_date").alias("_date"),
    )
    place = F.row_number().over(Window.partitionBy("person_id", "calendar_id").orderBy("day_no"))
    return (
        days.where(F.col("_absence") >= 1)
        .withColumn("_run", F.col("day_no") - place)
        .groupBy("person_id", "calendar_id", "_run")
        .agg(
            F.min("day_no").alias("first_day"),
            F.count(F.lit(1)).alias("days"),
            F.min_by("_date", "day_no").alias("first_date"),
            F.max_by("_date", "day_no").alias("last_date"),
        )
        .drop("_run")
    )


def enrollment_calendar_overlap(daily: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Students whose current enrollments of one service type span several calendars of a school.

    A backfill sums their absences over all these calendars but divides by the greatest day
    number of any (``pooled_days``); ``scheduled_days`` adds up each calendar's own.
    """
    enrolled = (
        current_enrollment(enrollment)
        .where(F.col("service_type").isin("P", "S"))
        .select("service_type", "person_id", "calendar_id")
        .distinct()
    )
    per_calendar = (
        daily.where(F.col("student_number").isNotNull())
        .groupBy("person_id", "student_number", "school", "calendar_id")
        .agg(F.sum("absence").alias("_absent"), F.max("day_no").alias("_last_day"))
    )
    return (
        per_calendar.join(enrolled, ["person_id", "calendar_id"])
        .groupBy("service_type", "person_id", "student_number", "school")
        .agg(
            F.count(F.lit(1)).alias("calendars"),
            F.sum("_absent").cast("decimal(19,4)").alias("absent_total"),
            F.max("_last_day").alias("pooled_days"),
            F.sum("_last_day").alias("scheduled_days"),
        )
        .where(F.col("calendars") > 1)
    )


def letter_summary_rebuild(daily: DataFrame, enrollment: DataFrame, person: DataFrame) -> DataFrame:
    """Letter figures of every enrolled student from daily records alone, one row per person.

    The primary block is the calendar of the latest current ``P`` enrollment. The secondary
    block is the ``S`` calendar with the lowest rate; a person with several of them attends
    ``Central``, and without a ``P`` calendar the one with the highest rate is the primary block.
    """
    absent = F.sum(F.coalesce("absence", F.lit(0))).cast("decimal(19,4)")
    figures = (
        corrected_feed(daily)
        .groupBy("person_id", "calendar_id")
        .agg(absent.alias("absent_days"), F.max("day_no").alias("scheduled_days"), F.max("school").alias("school"))
        .withColumn("rate", _rate(F.col("absent_days"), F.col("scheduled_days")))
    )
    enrolled = (
        current_enrollment(enrollment)
        .where(F.col("service_type").isin("P", "S"))
        .select("person_id", "calendar_id", "service_type", "start_date")
        .distinct()
    )
    fields = ["school", "rate", "absent_days", "scheduled_days"]
    is_primary, is_secondary = F.col("service_type") == "P", F.col("service_type") == "S"
    newest = F.when(is_primary, F.struct("start_date", -F.col("calendar_id")))
    by_rate = F.when(is_secondary, F.struct("rate", -F.col("calendar_id")))
    blocks = (
        enrolled.join(figures, ["person_id", "calendar_id"])
        .withColumn("block", F.struct(*fields))
        .groupBy("person_id")
        .agg(
            F.max_by("block", newest).alias("primary"),
            F.min_by("block", by_rate).alias("secondary"),
            F.max_by("block", by_rate).alias("highest"),
            F.count_if(is_secondary).alias("programs"),
        )
    )
    several = F.col("programs") > 1
    central = {name: F.when(several, F.col(name).withField("school", F.lit("Central"))) for name in ("secondary", "highest")}
    named = blocks.withColumn("primary", F.coalesce("primary", central["highest"])).withColumn(
        "secondary", F.coalesce(central["secondary"], "secondary")
    )
    return named.join(person.select("person_id", "student_number"), "person_id", "left").select(
        "person_id", "student_number", *(F.col(f"{b}.{f}").alias(f"{b}_{f}") for b in ("primary", "secondary") for f in fields)
    )
