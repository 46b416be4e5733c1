"""The whole night's run: clean the attribute store, refresh it, say which letters changed."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.backfill import daily_student_totals
from rollbook.operators.hygiene import clean_store, duplicate_details, ghost_ids, scope_ids
from rollbook.operators.ids import next_id
from rollbook.operators.store_reports import LETTER_COLUMNS, letter_values_wide
from rollbook.operators.sync import KEY
from rollbook.plans.refresh import DEFAULT_RUN_TS, REFRESH_IDS, RefreshInputs, refresh
from rollbook.sources.tables import Tables, new_location, read_table, write_snapshot

NAMES = [name for name, _ in LETTER_COLUMNS]
#: Text comparison that ignores case and trailing spaces.
ANY_CASE = "UTF8_LCASE_RTRIM"


def clean_and_refresh(
    spark: SparkSession, inputs: RefreshInputs, catalog: DataFrame, run_ts: dt.datetime, base: str,
    collation: str | None = None, details: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """The store after clean-up and refresh, unwritten, and the lowest id of the rows the refresh added.

    The cleaned store is the snapshot ``cleaned`` under ``base``; ``inputs.store`` stays as it
    is. ``details`` may pass its :func:`duplicate_details` already written.
    """
    if details is None:
        details = duplicate_details(inputs.store, catalog, inputs.person, inputs.identity)
    # Written, because Spark then knows how few they are and need not shuffle the store.
    ghosts = write_snapshot(ghost_ids(details, collation), f"{base}/ghosts")
    cleaned = write_snapshot(
        clean_store(inputs.store, catalog, inputs.person, inputs.identity, collation=collation, ghosts=ghosts), f"{base}/cleaned"
    )
    run = refresh(spark, replace(inputs, store=cleaned), run_ts, collation=collation)
    return run.store, next_id(cleaned, "custom_id")


def letters_to_print(
    before: DataFrame, after: DataFrame, first_new_id: int, person: DataFrame, identity: DataFrame
) -> DataFrame:
    """Letters of ``after`` that differ from those of ``before``, with current names.

    A letter is a person's row of :func:`letter_values_wide`. Of several rows added for one
    value, which all have ids from ``first_new_id`` on, the greatest text counts, so that the
    letter doesn't depend on their ids. A missing letter is all NULL; trailing spaces are
    removed; persons without a current identity get no letter.
    """
    trimmed = lambda wide, prefix: wide.select("person_id", *(F.rtrim(n).alias(f"{prefix}{n}") for n in NAMES))
    old = trimmed(letter_values_wide(before), "_old_")
    new = trimmed(letter_values_wide(after.withColumn("custom_id", F.least("custom_id", F.lit(first_new_id)))), "")
    same = F.lit(True)
    for name in NAMES:
        same = same & F.col(name).eqNullSafe(F.col(f"_old_{name}"))
    owners = person.select("person_id", F.rtrim("student_number").alias("student_number"), "current_identity_id")
    names = identity.select(
        F.col("identity_id").alias("current_identity_id"), F.rtrim("last_name").alias("last_name"), F.rtrim("first_name").alias("first_name")
    )
    return (
        old.join(new, "person_id", "full")
        .where(~same)
        .join(owners, "person_id")
        .join(names, "current_identity_id")
        .select("person_id", "student_number", "last_name", "first_name", *NAMES)
    )


def nightly_letter_run(
    spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Clean the store, refresh it and list the letters that must be printed again.

    The new store is the snapshot ``store`` in ``output`` (default: a new folder under the
    checkpoint directory), next to ``cleaned``, the store after the clean-up.
    """
    inputs = RefreshInputs.load(spark, tables)
    catalog = read_table(spark, tables, "attribute_catalog")
    base = output or new_location(spark, "nightly")
    store, first_new_id = clean_and_refresh(spark, inputs, catalog, run_ts, base)
    return letters_to_print(inputs.store, write_snapshot(store, f"{base}/store"), first_new_id, inputs.person, inputs.identity)


def case_comparison_impact(spark: SparkSession, tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stored values that come out differently if text comparison ignores case.

    The night's run is done twice on the same store, with and without case in every
    comparison of attribute names, stored values and school names. One row per (person,
    attribute) whose distinct non-NULL values, without trailing spaces, differ.

    Both runs share the daily totals and the duplicated rows. Only attributes that a run can
    change are carried along, without stamps and districts, which are not compared.
    """
    inputs = RefreshInputs.load(spark, tables)
    base = new_location(spark, "case-comparison")
    inputs.daily_totals = write_snapshot(daily_student_totals(inputs.daily), f"{base}/daily-totals")
    catalog = read_table(spark, tables, "attribute_catalog")
    # No other attribute is ever written or removed.
    touched = F.col("attribute_id").isin(sorted({*scope_ids(catalog), *REFRESH_IDS}))
    blank = {name: F.lit(None).cast(inputs.store.schema[name].dataType) for name in ("updated_at", "district_id")}
    inputs.store = inputs.store.where(touched).withColumns(blank)
    details = write_snapshot(duplicate_details(inputs.store, catalog, inputs.person, inputs.identity), f"{base}/duplicates")
    rows = None
    for name, collation in (("case_sensitive_values", None), ("case_insensitive_values", ANY_CASE)):
        store, _ = clean_and_refresh(spark, inputs, catalog, run_ts, f"{base}/{name}", collation, details)
        found = store.where(F.col("value").isNotNull()).select(*KEY, F.rtrim("value").alias("value"), F.lit(name).alias("run"))
        rows = found if rows is None else rows.union(found)
    values = lambda run: F.sort_array(F.collect_set(F.when(F.col("run") == run, F.col("value")))).alias(run)
    return (
        rows.groupBy(*KEY)
        .agg(values("case_sensitive_values"), values("case_insensitive_values"))
        .where("case_sensitive_values <> case_insensitive_values")
    )
