"""Jobs: each reads its tables from a location and returns its result.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``<name>.parquet`` per table or a mapping from table name to path, plus keyword
parameters with the defaults of a normal run. Jobs whose result is a new table
(a store snapshot, a cleaned feed) write it to a fresh folder under the session's
checkpoint directory and return it read back from there; report jobs return a lazy
DataFrame, over a reconciled summary written in the same way where they need one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import (
    absence,
    approx,
    attributes,
    backfill,
    groups,
    hygiene,
    names,
    reconcile,
    store_reports,
    summary_reports,
    sync,
)
from rollbook.operators import daily as daily_ops
from rollbook.plans import nightly
from rollbook.plans import refresh as refresh_plan
from rollbook.plans.refresh import DEFAULT_RUN_TS, RefreshInputs
from rollbook.sources.tables import Tables, new_location, read_table, single_district, write_snapshot

SCHOOL_NAME_IDS = [4134, 4539]  # letter attributes that hold a school's name


def _extracted(spark: SparkSession, tables: Tables) -> DataFrame:
    return reconcile.extract_summary(read_table(spark, tables, "attendance_summary"))


def _conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    return reconcile.conflicting_records(_extracted(spark, tables))


def _reconciled(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """The reconciled summary, written once so that a job's later steps read few rows."""
    return write_snapshot(_reconciled_rows(spark, tables), output or new_location(spark, "reconciled"))


def _reconciled_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """The reconciled summary for a job that reads it once."""
    return refresh_plan.reconcile_once(read_table(spark, tables, "attendance_summary"), new_location(spark, "conflicts"))


def _summary_letter_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """The stored rows that the summary pass may touch."""
    letter_ids = [a.attribute_id for a in attributes.SUMMARY_LETTER]
    return read_table(spark, tables, "custom_student").where(F.col("attribute_id").isin(letter_ids))


def _summary_candidates(spark: SparkSession, tables: Tables) -> DataFrame:
    return refresh_plan.summary_candidates(
        _reconciled(spark, tables),
        read_table(spark, tables, "person"),
        read_table(spark, tables, "person_identity"),
    )


# --- reconciliation -------------------------------------------------------------


def extract_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summary rows naming a primary or secondary school id, fifteen letter columns."""
    return _extracted(spark, tables)


def conflicting_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extracted rows of students that appear more than once."""
    return _conflicts(spark, tables)


def unique_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extracted rows of students that appear once, plus rows without a number."""
    return reconcile.unique_records(_extracted(spark, tables))


def survive_latest_primary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rule A over the conflicting rows."""
    return reconcile.survive_latest_primary(_conflicts(spark, tables))


def survive_lowest_secondary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rule B over the conflicting rows."""
    return reconcile.survive_lowest_secondary(_conflicts(spark, tables))


def promote_secondary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rule C over the conflicting rows."""
    return reconcile.promote_secondary(_conflicts(spark, tables))


def reconcile_summary(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """The reconciled summary, written so later passes of a run reuse it."""
    return _reconciled(spark, tables, output)


def reconcile_dropped_students(spark: SparkSession, tables: Tables) -> DataFrame:
    """Conflicting students no survivorship rule keeps."""
    return reconcile.dropped_students(_conflicts(spark, tables))


def reconcile_rule_matches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per conflicting student: which rules keep it and how many rows it ends with."""
    extracted = _extracted(spark, tables)
    return reconcile.rule_matches(reconcile.conflicting_records(extracted), _reconciled(spark, tables))


def conflict_review_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Conflicting rows ordered by last name, first name and student number."""
    return _conflicts(spark, tables).orderBy(
        F.col("last_name").asc_nulls_first(),
        F.col("first_name").asc_nulls_first(),
        F.col("student_number").asc_nulls_first(),
    )


# --- letter values and the summary pass -----------------------------------------


def summary_attributes(spark: SparkSession, tables: Tables) -> DataFrame:
    """The thirteen formatted letter values of each reconciled row."""
    return attributes.summary_attributes(_reconciled(spark, tables))


def resolve_person(spark: SparkSession, tables: Tables) -> DataFrame:
    """Letter values mapped to persons with a current identity."""
    return _summary_candidates(spark, tables)


def update_changed(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Stored letter rows the summary pass overwrites, with old and new value."""
    return sync.update_changed(
        _summary_letter_store(spark, tables),
        _summary_candidates(spark, tables),
        run_ts,
        insert_only=attributes.insert_only_ids(attributes.SUMMARY_LETTER),
    )


def insert_missing(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """New letter rows the summary pass adds (row ids are assigned when written)."""
    district = single_district(read_table(spark, tables, "district_setting"))
    return sync.insert_missing(
        _summary_letter_store(spark, tables),
        _summary_candidates(spark, tables),
        run_ts,
        district,
    )


def refresh_change_preview(spark: SparkSession, tables: Tables) -> DataFrame:
    """Dry run of the summary pass; the store is not written."""
    return sync.preview_changes(
        _summary_letter_store(spark, tables),
        _summary_candidates(spark, tables),
        insert_only=attributes.insert_only_ids(attributes.SUMMARY_LETTER),
    )


def ambiguous_letter_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Keys the summary pass offers several different values for."""
    return sync.ambiguous_keys(
        _summary_candidates(spark, tables), _summary_letter_store(spark, tables)
    )


def _pass_job(spark: SparkSession, tables: Tables, which: str, run_ts: dt.datetime,
              output: str | None) -> DataFrame:
    inputs = RefreshInputs.load(spark, tables)
    if which == "summary":
        spec = attributes.SUMMARY_LETTER
        candidates = refresh_plan.summary_candidates(_reconciled_rows(spark, tables), inputs.person, inputs.identity)
    else:
        reconciled = _reconciled(spark, tables)
        spec = attributes.PRIMARY_BACKFILL if which == "primary" else attributes.SECONDARY_BACKFILL
        compute = backfill.backfill_primary if which == "primary" else backfill.backfill_secondary
        candidates = refresh_plan.backfill_candidates(
            compute(inputs.daily, reconciled, inputs.enrollment), spec, inputs.person, inputs.identity
        )
    result = refresh_plan.single_pass(spark, inputs, candidates, spec, run_ts)
    return write_snapshot(result.store, output or new_location(spark, f"store-{which}"))


def summary_attribute_sync(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
    output: str | None = None,
) -> DataFrame:
    """The summary pass alone against the stored table; writes the new store."""
    return _pass_job(spark, tables, "summary", run_ts, output)


# --- backfill ---------------------------------------------------------------------


def current_enrollment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Open enrollment rows on their group's latest start."""
    return backfill.current_enrollment(read_table(spark, tables, "enrollment"))


def backfill_primary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Primary figures from daily records for students lacking a primary school name."""
    return backfill.backfill_primary(
        read_table(spark, tables, "daily_attendance"),
        _reconciled(spark, tables),
        read_table(spark, tables, "enrollment"),
    )


def backfill_secondary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Secondary figures from daily records for students lacking a secondary school id."""
    return backfill.backfill_secondary(
        read_table(spark, tables, "daily_attendance"),
        _reconciled(spark, tables),
        read_table(spark, tables, "enrollment"),
    )


def primary_backfill_sync(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
    output: str | None = None,
) -> DataFrame:
    """The primary backfill pass alone against the stored table; writes the new store."""
    return _pass_job(spark, tables, "primary", run_ts, output)


def secondary_backfill_sync(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
    output: str | None = None,
) -> DataFrame:
    """The secondary backfill pass alone against the stored table; writes the new store."""
    return _pass_job(spark, tables, "secondary", run_ts, output)


# --- the whole refresh ------------------------------------------------------------


def refresh_attendance_letters(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
    output: str | None = None, collation: str | None = None,
) -> DataFrame:
    """Reconcile, summary pass, primary pass, secondary pass; writes the new store.

    ``collation="UTF8_LCASE_RTRIM"`` makes value comparisons ignore case as well.
    """
    return refresh_plan.refresh_attendance_letters(spark, tables, run_ts, output, collation=collation)


def pass_value_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Keys the three refresh passes offer different values for, and the pass that wins."""
    return refresh_plan.pass_value_conflicts(spark, RefreshInputs.load(spark, tables))


def refresh_change_counts(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Updates and inserts per pass and attribute of a whole refresh."""
    run = refresh_plan.refresh(spark, RefreshInputs.load(spark, tables), run_ts)
    return refresh_plan.change_counts(run)


def backfill_change_preview(spark: SparkSession, tables: Tables) -> DataFrame:
    """Dry run of the two backfill passes after the summary pass; the store is not written."""
    inputs = RefreshInputs.load(spark, tables)
    return refresh_plan.backfill_preview(refresh_plan.refresh(spark, inputs), inputs.person, inputs.identity)


def letter_value_sources(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """The pass that each letter value comes from after a refresh, for questions about a figure."""
    return refresh_plan.value_sources(refresh_plan.refresh(spark, RefreshInputs.load(spark, tables), run_ts))


def refresh_with_quarantine(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Refresh all students whose records allow it; returns the others with the reason."""
    return refresh_plan.refresh_with_quarantine(spark, RefreshInputs.load(spark, tables), run_ts, output)


def restamped_letter_keys(
    spark: SparkSession,
    tables: Tables,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    run_ts2: dt.datetime | None = None,
) -> DataFrame:
    """Rows a second refresh (default: one day later) writes again on its own output.

    What the passes offer doesn't depend on the store, so both refreshes share it.
    """
    second_ts = run_ts2 or run_ts + dt.timedelta(days=1)
    offered = refresh_plan.pass_choices(RefreshInputs.load(spark, tables), new_location(spark, "restamped"))
    first = refresh_plan.refresh_attendance_letters(spark, tables, run_ts, prepared=offered)
    second = refresh_plan.refresh_attendance_letters(spark, tables, second_ts, store=first, prepared=offered)
    return refresh_plan.restamped_keys(first, second, second_ts)


# --- summary and person reports -------------------------------------------------


def summary_block_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """How many summary rows carry each combination of primary name, primary id and
    secondary id."""
    return summary_reports.summary_block_profile(read_table(spark, tables, "attendance_summary"))


def width_overflow_values(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconciled integers too wide for their letter field."""
    return summary_reports.width_overflow_values(_reconciled(spark, tables))


def identity_person_mismatch(spark: SparkSession, tables: Tables) -> DataFrame:
    """Persons whose current identity belongs to another person id."""
    return summary_reports.identity_person_mismatch(
        read_table(spark, tables, "person"), read_table(spark, tables, "person_identity")
    )


def orphan_summary_students(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconciled students whose letter values cannot be written."""
    return summary_reports.orphan_summary_students(
        _reconciled(spark, tables),
        read_table(spark, tables, "person"),
        read_table(spark, tables, "person_identity"),
    )


def shared_student_numbers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Persons given letter values under a student number that others carry too."""
    return summary_reports.shared_student_numbers(
        _reconciled(spark, tables),
        read_table(spark, tables, "person"),
        read_table(spark, tables, "person_identity"),
        read_table(spark, tables, "enrollment"),
    )


def backfill_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Students needing a backfill that get none, with the reason."""
    reconciled = _reconciled(spark, tables)
    daily = read_table(spark, tables, "daily_attendance")
    enrollment = read_table(spark, tables, "enrollment")
    totals = write_snapshot(backfill.daily_student_totals(daily), new_location(spark, "daily-totals"))
    return summary_reports.backfill_gaps(
        reconciled,
        totals,
        backfill.backfill_primary(daily, reconciled, enrollment, totals),
        backfill.backfill_secondary(daily, reconciled, enrollment, totals),
    )


def summary_daily_discrepancy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summary primary absent days against daily records of current primary enrollments."""
    return daily_ops.summary_daily_discrepancy(
        _reconciled(spark, tables),
        read_table(spark, tables, "daily_attendance"),
        read_table(spark, tables, "enrollment"),
    )


# --- enrollment audits ------------------------------------------------------------


def hidden_open_enrollments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Groups with an open row hidden by a later, ended row."""
    return backfill.hidden_open_enrollments(read_table(spark, tables, "enrollment"))


def tied_current_enrollments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Groups with several current rows."""
    return backfill.tied_current_enrollments(read_table(spark, tables, "enrollment"))


def enrollment_calendar_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Students enrolled in several calendars of a school, day and evening programs together."""
    return daily_ops.enrollment_calendar_overlap(
        read_table(spark, tables, "daily_attendance").unionByName(read_table(spark, tables, "evening_attendance")),
        read_table(spark, tables, "enrollment").unionByName(read_table(spark, tables, "evening_enrollment")),
    )


def enrollment_without_daily(spark: SparkSession, tables: Tables) -> DataFrame:
    """Current primary and secondary enrollments without daily records."""
    return daily_ops.enrollment_without_daily(
        read_table(spark, tables, "enrollment"), read_table(spark, tables, "daily_attendance")
    )


def daily_without_enrollment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Daily student-calendar pairs without any enrollment row."""
    return daily_ops.daily_without_enrollment(
        read_table(spark, tables, "daily_attendance"), read_table(spark, tables, "enrollment")
    )


# --- the daily feed ---------------------------------------------------------------


def daily_feed_ingest(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Copy the remote daily feed, read with its declared schema, into a local table."""
    return write_snapshot(
        read_table(spark, tables, "daily_attendance"), output or new_location(spark, "daily")
    )


def daily_corrected_feed(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """One current row per student, calendar and day; written as a new table."""
    return write_snapshot(
        daily_ops.corrected_feed(read_table(spark, tables, "daily_attendance")),
        output or new_location(spark, "daily-corrected"),
    )


def daily_snapshot_as_of(
    spark: SparkSession, tables: Tables, as_of: dt.datetime = daily_ops.DEFAULT_AS_OF
) -> DataFrame:
    """The daily feed as delivered up to ``as_of``."""
    return daily_ops.snapshot_as_of(read_table(spark, tables, "daily_attendance"), as_of)


def daily_duplicate_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Daily keys delivered more than once."""
    return daily_ops.duplicate_records(read_table(spark, tables, "daily_attendance"))


def student_absence_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Absence totals and attendance rate per student, calendar and school."""
    return daily_ops.student_absence_totals(read_table(spark, tables, "daily_attendance"))


def school_attendance_rates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per-school students, day rows, total absence and attendance rate."""
    return daily_ops.school_attendance_rates(read_table(spark, tables, "daily_attendance"))


def chronic_absence_candidates(
    spark: SparkSession, tables: Tables, threshold: float = 0.10
) -> DataFrame:
    """Students whose absence share in a calendar reaches ``threshold``."""
    corrected = daily_ops.corrected_feed(read_table(spark, tables, "daily_attendance"))
    return daily_ops.chronic_absence_candidates(corrected, threshold)


def absence_streaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Unbroken runs of full-day absences per student and calendar."""
    return daily_ops.absence_streaks(read_table(spark, tables, "daily_attendance"))


def letter_summary_rebuild(spark: SparkSession, tables: Tables) -> DataFrame:
    """Letter figures from daily records alone, for nights without a summary."""
    names = ("daily_attendance", "enrollment", "person")
    return daily_ops.letter_summary_rebuild(*(read_table(spark, tables, name) for name in names))


def calendar_day_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per calendar and school: days, dates, students and rows of the daily feed."""
    return daily_ops.calendar_day_profile(read_table(spark, tables, "daily_attendance"))


def approx_students_per_school(spark: SparkSession, tables: Tables) -> DataFrame:
    """Approximate distinct students per school."""
    return approx.approx_students_per_school(read_table(spark, tables, "daily_attendance"))


def approx_rate_quantiles_by_school(spark: SparkSession, tables: Tables) -> DataFrame:
    """Approximate attendance-rate percentiles per school."""
    return approx.approx_rate_quantiles_by_school(read_table(spark, tables, "daily_attendance"))


def absence_letter_sample(
    spark: SparkSession, tables: Tables, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible random sample of (school, student) pairs for manual review."""
    return approx.sample_pairs(read_table(spark, tables, "daily_attendance"), fraction, seed)


def _both_feeds(spark: SparkSession, tables: Tables) -> DataFrame:
    """Daily records of day and evening calendars."""
    return read_table(spark, tables, "daily_attendance").unionByName(read_table(spark, tables, "evening_attendance"))


def absence_by_enrollment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Absences per enrollment period, each day under the enrollment then in force."""
    enrollment = read_table(spark, tables, "enrollment").unionByName(read_table(spark, tables, "evening_enrollment"))
    return absence.absence_by_enrollment(_both_feeds(spark, tables), enrollment)


def absence_totals_update(
    spark: SparkSession, tables: Tables, last_run: dt.datetime = DEFAULT_RUN_TS - dt.timedelta(days=1),
    run_ts: dt.datetime = DEFAULT_RUN_TS, stored: str | None = None, output: str | None = None,
) -> DataFrame:
    """Stored absence totals, brought up to date from the rows loaded since they were written.

    ``stored`` is the ``output`` of the run before, which knows its own time; without it, totals
    as of ``last_run`` are made and stored first. The new totals go to ``output`` (default: a new
    folder), never over the old ones, so a run that stopped can be started again.
    """
    daily = read_table(spark, tables, "daily_attendance")
    if stored is None:
        totals = write_snapshot(absence.absence_totals(daily, last_run), new_location(spark, "absence-totals"))
    else:
        totals = spark.read.parquet(stored)
        last_run = totals.agg(F.max("as_of")).first()[0] or last_run
    updated = absence.updated_totals(totals, daily, last_run, run_ts)
    return write_snapshot(updated, output or new_location(spark, "absence-totals")).drop("as_of")


def absence_threshold_crossings(
    spark: SparkSession, tables: Tables, threshold: float = 0.10, window: int = 20
) -> DataFrame:
    """The first day on which each student's running absence share reaches the letter threshold."""
    return absence.threshold_crossings(read_table(spark, tables, "daily_attendance"), threshold, window)


def absence_forecast(
    spark: SparkSession, tables: Tables, forecast_from: dt.date = dt.date(2024, 10, 17)
) -> DataFrame:
    """Each student's absence share of the days from ``forecast_from`` on, forecast from the record before."""
    shares = absence.shares_around(read_table(spark, tables, "daily_attendance"), forecast_from)
    return absence.absence_forecast(write_snapshot(shares, new_location(spark, "absence-shares")))


def attendance_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Attendance of the district, each school, calendar and month, with the number of students."""
    return absence.attendance_rollup(_both_feeds(spark, tables))


def linked_person_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Persons tied together by student numbers or identities, directly or through others."""
    feeds = [read_table(spark, tables, name) for name in ("daily_attendance", "evening_attendance")]
    person, identity = read_table(spark, tables, "person"), read_table(spark, tables, "person_identity")
    return groups.tied_groups(groups.person_ties(person, identity, feeds))


def school_name_variants(spark: SparkSession, tables: Tables, max_distance: int = 2) -> DataFrame:
    """School names of summary, daily feeds and letters that are spelled nearly alike."""
    letters = read_table(spark, tables, "custom_student").where(F.col("attribute_id").isin(SCHOOL_NAME_IDS))
    return names.near_names(
        names.name_counts([
            (read_table(spark, tables, "attendance_summary"), ["primary_school", "secondary_school"]),
            (_both_feeds(spark, tables), ["school"]),
            (letters, ["value"]),
        ]),
        max_distance,
    )


# --- the attribute store ----------------------------------------------------------


def _store_tables(spark: SparkSession, tables: Tables) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "custom_student"), read_table(spark, tables, "attribute_catalog")


def attributes_in_scope(
    spark: SparkSession, tables: Tables, screen: str = hygiene.LETTER_SCREEN
) -> DataFrame:
    """Stored rows of the letter screen's attributes."""
    return hygiene.in_scope(*_store_tables(spark, tables), screen)


def attribute_duplicate_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Letter keys (person, attribute) holding more than one stored row."""
    return hygiene.duplicate_keys(*_store_tables(spark, tables))


def _details(spark: SparkSession, tables: Tables) -> DataFrame:
    store, catalog = _store_tables(spark, tables)
    return hygiene.duplicate_details(
        store, catalog, read_table(spark, tables, "person"), read_table(spark, tables, "person_identity")
    )


def duplicate_details(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each stored row of a duplicated letter key, with names and counts."""
    return _details(spark, tables)


def ghost_duplicate_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ids of later copies of letter rows, each with the id that is kept."""
    return hygiene.ghost_ids(_details(spark, tables))


def ghost_duplicate_removal(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """The store without ghosted copies; writes the cleaned store and the detail listing."""
    base = output or new_location(spark, "store-deduplicated")
    details = write_snapshot(_details(spark, tables), f"{base}/duplicate_details")
    store = read_table(spark, tables, "custom_student")
    return write_snapshot(hygiene.remove_rows(store, hygiene.ghost_ids(details)), f"{base}/store")


def null_attribute_purge(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """The store without NULL letter values; writes the cleaned store."""
    return write_snapshot(
        hygiene.purge_null_values(*_store_tables(spark, tables)),
        output or new_location(spark, "store-purged"),
    )


def attribute_store_cleanup(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Ghost removal and NULL purge, both judged on the given store; writes the result."""
    store, catalog = _store_tables(spark, tables)
    cleaned = hygiene.clean_store(
        store, catalog, read_table(spark, tables, "person"), read_table(spark, tables, "person_identity")
    )
    return write_snapshot(cleaned, output or new_location(spark, "store-cleaned"))


def attribute_scope_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Health of the letter screen per in-scope attribute."""
    return store_reports.attribute_scope_profile(*_store_tables(spark, tables))


def district_stamp_anomalies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Letter rows stamped with a missing or foreign district."""
    store, catalog = _store_tables(spark, tables)
    district = single_district(read_table(spark, tables, "district_setting"))
    return store_reports.district_stamp_anomalies(store, catalog, district)


def orphan_store_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stored rows pointing at no person or at an unknown attribute."""
    store, catalog = _store_tables(spark, tables)
    return store_reports.orphan_store_rows(store, read_table(spark, tables, "person"), catalog)


def letter_value_format_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stored letter values that break their attribute's format."""
    return store_reports.letter_value_format_check(read_table(spark, tables, "custom_student"))


def top_letter_values(spark: SparkSession, tables: Tables, k: int = 5) -> DataFrame:
    """The ``k`` most frequent stored values of each letter attribute."""
    return store_reports.top_letter_values(*_store_tables(spark, tables), k)


def letter_values_wide(spark: SparkSession, tables: Tables) -> DataFrame:
    """One wide row of letter values per person."""
    return store_reports.letter_values_wide(read_table(spark, tables, "custom_student"))


def letter_print_roster(spark: SparkSession, tables: Tables) -> DataFrame:
    """One line per student to print: current names and letter values."""
    return store_reports.letter_print_roster(
        read_table(spark, tables, "custom_student"),
        read_table(spark, tables, "person"),
        read_table(spark, tables, "person_identity"),
    )


def stale_letter_values(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stored letter rows of persons this run gives no values."""
    return store_reports.stale_letter_values(
        read_table(spark, tables, "custom_student"), _summary_candidates(spark, tables)
    )


# --- the whole night ----------------------------------------------------------------


def nightly_letter_run(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Clean and refresh the store; returns the letters that must be printed again."""
    return nightly.nightly_letter_run(spark, tables, run_ts, output)


def case_comparison_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stored values that come out differently if text comparison ignores case."""
    return nightly.case_comparison_impact(spark, tables)
