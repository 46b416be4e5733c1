"""Physical plans: filters reach the Parquet scan, scans read only needed columns,
and no job needs Python per row, a cartesian product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from rollbook.operators import attributes, backfill, hygiene, reconcile, sync
from rollbook.plans import jobs, refresh
from rollbook.sources.tables import read_table
from tests.conftest import tables_dir

LAZY_JOBS = [
    "extract_summary", "conflicting_records", "unique_records", "survive_latest_primary",
    "survive_lowest_secondary", "promote_secondary", "reconcile_dropped_students",
    "reconcile_rule_matches", "conflict_review_report", "summary_attributes", "resolve_person",
    "update_changed", "insert_missing", "refresh_change_preview", "ambiguous_letter_keys",
    "current_enrollment", "backfill_primary", "backfill_secondary", "width_overflow_values",
    "summary_block_profile", "identity_person_mismatch", "orphan_summary_students", "backfill_gaps",
    "summary_daily_discrepancy", "hidden_open_enrollments", "tied_current_enrollments",
    "enrollment_without_daily", "daily_without_enrollment", "daily_snapshot_as_of",
    "daily_duplicate_records", "student_absence_totals", "school_attendance_rates",
    "chronic_absence_candidates", "calendar_day_profile", "absence_streaks",
    "enrollment_calendar_overlap", "shared_student_numbers", "approx_students_per_school",
    "approx_rate_quantiles_by_school", "absence_letter_sample", "attributes_in_scope",
    "attribute_duplicate_audit", "duplicate_details", "ghost_duplicate_ids",
    "attribute_scope_profile", "district_stamp_anomalies", "orphan_store_rows",
    "letter_value_format_check", "top_letter_values", "letter_values_wide", "letter_print_roster",
    "stale_letter_values", "pass_value_conflicts",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_rows_or_pair_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_store_write_plans_are_pair_free(spark):
    inputs = refresh.RefreshInputs.load(spark, tables_dir("sf0.001"))
    rec = reconcile.reconcile_summary(reconcile.extract_summary(inputs.summary))
    cands = refresh.summary_candidates(rec, inputs.person, inputs.identity)
    result = sync.sync_attributes(inputs.store, cands, refresh.DEFAULT_RUN_TS, 61, first_new_id=10)
    figures = backfill.backfill_primary(inputs.daily, rec, inputs.enrollment)
    for df in (result.store, figures):
        plan = plan_of(df)
        for op in FORBIDDEN:
            assert op not in plan


def test_scope_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(jobs.attributes_in_scope(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [In(attribute_id, [4122,4123,4124," in plan


def test_gaps_read_the_daily_feed_only_for_its_totals(spark):
    plan = plan_of(jobs.backfill_gaps(spark, tables_dir("sf0.001")))
    assert "daily_attendance.parquet" not in plan  # read once, when the totals were written


def test_cutoff_is_pushed_to_the_scan(spark):
    plan = plan_of(jobs.daily_snapshot_as_of(spark, tables_dir("sf0.001")))
    assert "LessThanOrEqual(loaded_at" in plan


def test_extract_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(jobs.extract_summary(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [Or(IsNotNull(primary_school_id),IsNotNull(secondary_school_id))]" in plan


def test_school_rates_read_three_columns(spark):
    plan = plan_of(jobs.school_attendance_rates(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<person_id:bigint,school:string,absence:decimal(9,4)>" in plan


def test_null_purge_keeps_a_single_scan(spark):
    store = read_table(spark, tables_dir("sf0.001"), "custom_student")
    catalog = read_table(spark, tables_dir("sf0.001"), "attribute_catalog")
    plan = plan_of(hygiene.purge_null_values(store, catalog))
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["update_changed", "insert_missing", "refresh_change_preview", "ambiguous_letter_keys"])
def test_sync_reports_read_only_letter_rows_of_the_store(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    stores = [part for part in plan.split("Scan parquet")[1:] if "custom_student.parquet" in part]
    assert stores and all("In(attribute_id, [" in part for part in stores)
    assert "attendance_summary.parquet" not in plan  # read once, when it was reconciled


def test_two_refreshes_share_what_the_passes_offer(spark, monkeypatch):
    calls, make = [], refresh.pass_candidates
    monkeypatch.setattr(refresh, "pass_candidates", lambda *args: calls.append(args) or make(*args))
    jobs.restamped_letter_keys(spark, tables_dir("sf0.001"))
    assert len(calls) == 1


def test_choices_shuffle_their_candidates_once(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 5, "B"), (1, 5, "b "), (2, 5, "c"), (2, 5, None), (3, 5, None), (4, 5, "d"), (4, 5, "D")]
    offered = spark.createDataFrame(rows, "person_id long, attribute_id int, value string")
    # Ignoring trailing spaces "b " is "b"; ignoring case too, it is also "B".
    for collation, other in ((None, {1: "a", 2: None, 4: "D"}), ("UTF8_LCASE_RTRIM", {1: "a", 2: None, 4: None})):
        choices = sync.candidate_choices(offered, collation=collation)
        assert plan_of(choices).count("Arguments: hashpartitioning") == 1
        got = {r["person_id"]: (r["_top"], r["_runner_up"]) for r in choices.collect()}
        assert got == {1: ("b ", other[1]), 2: ("c", other[2]), 4: ("d", other[4])}


def test_offered_values_are_not_shuffled_once_unpivoted(spark):
    inputs = refresh.RefreshInputs.load(spark, tables_dir("sf0.001"))
    spec = attributes.SUMMARY_LETTER
    offered = attributes.offered_values(inputs.summary, spec, inputs.person, inputs.identity)
    assert "Exchange" not in plan_of(offered).partition("Generate")[0]
    resolved = attributes.resolve_person(attributes.summary_attributes(inputs.summary), inputs.person, inputs.identity)
    same = resolved.select(*offered.columns)
    assert offered.exceptAll(same).count() == same.exceptAll(offered).count() == 0
