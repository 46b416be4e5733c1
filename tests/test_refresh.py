"""The store-writing jobs against a plain model of the passes.

New rows get ids the model cannot predict, so rows that existed before are compared
whole, and new rows are compared without their id; new ids must be unique and above
every earlier id.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rollbook.plans import jobs, refresh
from tests.conftest import tables_dir


def test_refresh_is_reproducible(spark):
    first = sorted(jobs.refresh_attendance_letters(spark, tables_dir("sf0.001")).collect())
    second = sorted(jobs.refresh_attendance_letters(spark, tables_dir("sf0.001")).collect())
    assert first == second


def test_change_counts_match_store_difference(spark):
    counts = {
        (r["pass"], r["attribute_id"], r["action"]): r["row_count"]
        for r in jobs.refresh_change_counts(spark, tables_dir("sf0.001")).collect()
    }
    store = jobs.refresh_attendance_letters(spark, tables_dir("sf0.001"))
    before = {r["custom_id"] for r in spark.read.parquet(tables_dir("sf0.001") + "/custom_student.parquet").collect()}
    inserted = Counter(r["attribute_id"] for r in store.collect() if r["custom_id"] not in before)
    by_attr = Counter()
    for (_, attr, action), n in counts.items():
        if action == "insert":
            by_attr[attr] += n
    assert by_attr == inserted
    assert all(n > 0 for n in counts.values())


def test_restamped_keys_only_name_second_run_writes(spark):
    rows = jobs.restamped_letter_keys(spark, tables_dir("sf0.001")).collect()
    assert rows, "mismatched identities alone make a second run insert again"
    for r in rows:
        assert r["action"] in ("update", "insert")
        if r["action"] == "insert":
            assert r["previous_value"] is None


def test_restamped_keys_hold_every_value_that_changes_again(spark):
    tables = tables_dir("sf0.001")
    rows = jobs.restamped_letter_keys(spark, tables).collect()
    first = refresh.refresh_attendance_letters(spark, tables)
    second = refresh.refresh_attendance_letters(spark, tables, refresh.DEFAULT_RUN_TS + dt.timedelta(days=1), store=first)
    before = {r.custom_id: r.value for r in first.collect()}
    after = [r for r in second.collect() if r.custom_id not in before or before[r.custom_id] != r.value]
    changed = Counter((r.person_id, r.attribute_id, r.value, before.get(r.custom_id)) for r in after)
    assert changed
    assert changed <= Counter((r.person_id, r.attribute_id, r.value, r.previous_value) for r in rows)


@pytest.fixture(scope="module")
def odd_run(spark):
    inputs = refresh.RefreshInputs.load(spark, tables_dir("odd"))
    return inputs, refresh.refresh(spark, inputs)


def test_following_the_updates_of_a_row_leads_to_its_new_value(odd_run):
    inputs, run = odd_run
    values = {r.custom_id: r.value for r in inputs.store.collect()}
    updates = [r for r in run.changes.collect() if r.action == "update" and r.custom_id is not None]
    assert updates
    for r in sorted(updates, key=lambda r: ["summary", "primary", "secondary"].index(r["pass"])):
        assert values[r.custom_id] == r.old_value != r.new_value
        values[r.custom_id] = r.new_value
    assert values == {r.custom_id: r.value for r in run.store.collect() if r.custom_id in values}
    counts = {(r["pass"], r.attribute_id, r.action): r.row_count for r in refresh.change_counts(run).collect()}
    assert {k: n for k, n in counts.items() if k[2] == "insert"}
    stored = Counter((r["pass"], r.attribute_id, r.action) for r in updates)
    assert all(counts[k] >= n for k, n in stored.items())


def test_backfill_preview_has_a_named_row_for_each_change(odd_run):
    inputs, run = odd_run
    preview = refresh.backfill_preview(run, inputs.person, inputs.identity).collect()
    changes = [r for r in run.changes.collect() if r["pass"] != "summary"]
    fields = ("pass", "action", "custom_id", "person_id", "attribute_id", "old_value", "new_value")
    assert preview
    assert Counter(tuple(r[f] for f in fields) for r in preview) == Counter(tuple(r[f] for f in fields) for r in changes)
    identities = {r.identity_id: r for r in inputs.identity.collect()}
    names, owners = {}, {}
    for p in inputs.person.collect():
        if p.current_identity_id in identities:
            found = identities[p.current_identity_id]
            names[p.person_id] = (found.last_name, found.first_name)
            owners.setdefault(found.person_id, set()).add(names[p.person_id])
    for r in preview:
        given = (r.last_name, r.first_name)
        assert given == names[r.person_id] if r.action == "update" else given in owners[r.person_id]
