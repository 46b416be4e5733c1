"""Upsert formatted attribute values into an entity-attribute-value store.

Candidates are resolved rows (person_id, identity_person_id, attribute_id, value,
names). Against one store state:

* **update** (:func:`update_changed`): a stored row whose (person, attribute) has a
  non-NULL candidate that differs from the stored value (a stored NULL reads as
  empty) takes the greatest differing candidate and the run's stamp. Every stored
  duplicate of a key is judged on its own; insert-only attributes are never updated.
* **insert** (:func:`insert_missing`): for a (person, attribute) with no stored row,
  each distinct non-NULL value is added under the identity's person id, with the
  run's stamp and the installation's district. Two values for one absent key add
  two rows.

Nothing is deleted, and an incoming NULL changes nothing. Text equality ignores
trailing spaces; case counts unless a ``collation`` such as ``"UTF8_LCASE_RTRIM"`` is
given, under which stored and incoming values are compared instead.

Scale: candidates are reduced to one row per (person, attribute) holding the
greatest value and the greatest value that differs from it; each stored row then
needs only that one row to decide, so the store is joined once on its key and no
candidate is ever paired with another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.formats import audit_stamp
from rollbook.functions.text import text_key
from rollbook.operators.ids import assign_ids, next_id
from rollbook.sources.schemas import STORE_COLUMNS
from rollbook.sources.tables import ntz_literal

KEY = ["person_id", "attribute_id"]


def candidate_choices(
    candidates: DataFrame, insert_only: Sequence[int] = (), collation: str | None = None
) -> DataFrame:
    """Per (person_id, attribute_id): the greatest candidate value ``_top`` and the
    greatest one that differs from it ``_runner_up`` (trailing spaces ignored), plus
    the names of the person's current identity if the candidates have them.

    Candidates are shuffled once, by key, for both values."""
    usable = candidates.where(F.col("value").isNotNull())
    if insert_only:
        usable = usable.where(~F.col("attribute_id").isin(list(insert_only)))
    names = [c for c in ("last_name", "first_name") if c in candidates.columns]
    differs = text_key("value", collation) != text_key("_top", collation)
    return (
        usable.select(*KEY, "value", *names, F.max("value").over(Window.partitionBy(*KEY)).alias("_top"))
        .groupBy(*KEY)
        .agg(
            F.max("_top").alias("_top"),
            *(F.max(c).alias(f"_{c}") for c in names),
            F.max(F.when(differs, F.col("value"))).alias("_runner_up"),
        )
    )


def chosen_value(
    value: Column, top: Column, runner_up: Column, collation: str | None = None
) -> Column:
    """The value a stored row takes from its key's choices, NULL when it keeps its own:
    the greatest candidate unless it equals the stored value (a stored NULL reads as
    empty), else the greatest candidate that differs."""
    old = text_key(F.coalesce(value, F.lit("")), collation)
    return F.when(text_key(top, collation) != old, top).when(
        text_key(runner_up, collation) != old, runner_up
    )


def _judged(
    store: DataFrame, choices: DataFrame, collation: str | None = None, how: str = "left"
) -> DataFrame:
    """The store with ``_new``: the value each row would take, NULL when unchanged.

    An inner join leaves out the rows that no candidate is offered for."""
    return store.join(choices, KEY, how).withColumn(
        "_new", chosen_value(F.col("value"), F.col("_top"), F.col("_runner_up"), collation)
    )


def update_changed(
    store: DataFrame,
    candidates: DataFrame,
    run_ts: dt.datetime,
    insert_only: Sequence[int] = (),
) -> DataFrame:
    """Stored rows the sync overwrites: custom_id, key, old value, new value, stamp."""
    judged = _judged(store, candidate_choices(candidates, insert_only), how="inner")
    return judged.where(F.col("_new").isNotNull()).select(
        "custom_id",
        "person_id",
        "attribute_id",
        F.col("value").alias("old_value"),
        F.col("_new").alias("value"),
        ntz_literal(audit_stamp(run_ts)).alias("updated_at"),
    )


def missing_values(store: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (identity_person_id, attribute_id, value, names) of non-NULL candidates
    whose (person_id, attribute_id) has no stored row. Where several persons offer a row,
    both names are those of one of them, the first by last, then first name."""
    stored_keys = store.select(*KEY)
    return (
        candidates.where(F.col("value").isNotNull())
        .join(stored_keys, KEY, "left_anti")
        .groupBy("identity_person_id", "attribute_id", "value")
        .agg(F.min(F.struct("last_name", "first_name")).alias("names"))
        .select("identity_person_id", "attribute_id", "value", "names.*")
    )


def insert_missing(
    store: DataFrame, candidates: DataFrame, run_ts: dt.datetime, district_id: int
) -> DataFrame:
    """The new rows the sync adds (without ids): person_id is the identity's."""
    return missing_values(store, candidates).select(
        F.col("identity_person_id").alias("person_id"),
        "attribute_id",
        "value",
        ntz_literal(audit_stamp(run_ts)).alias("updated_at"),
        F.lit(district_id).cast("int").alias("district_id"),
    )


@dataclass
class SyncResult:
    """A new store snapshot and the changes that produced it.

    ``updates`` lists overwritten rows with old and new value; ``changed`` holds the
    full new version of every updated row, and ``inserts`` the added rows.
    """

    store: DataFrame
    updates: DataFrame
    inserts: DataFrame
    changed: DataFrame


def sync_attributes(
    store: DataFrame,
    candidates: DataFrame,
    run_ts: dt.datetime,
    district_id: int,
    insert_only: Sequence[int] = (),
    first_new_id: int | None = None,
    id_lanes: int = 1,
    id_lane: int = 0,
    collation: str | None = None,
) -> SyncResult:
    """Apply updates and inserts, both judged against ``store``; returns the new store.

    New rows get ids from ``first_new_id`` (default: one above the largest stored id);
    syncs that share a ``first_new_id`` use distinct ``id_lane`` values of ``id_lanes``.
    """
    stamp = ntz_literal(audit_stamp(run_ts))
    judged = _judged(store, candidate_choices(candidates, insert_only, collation), collation)
    changed = F.col("_new").isNotNull()
    new_version = [
        "custom_id",
        "person_id",
        "attribute_id",
        F.when(changed, F.col("_new")).otherwise(F.col("value")).alias("value"),
        F.when(changed, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
        "district_id",
    ]
    kept = judged.select(*new_version)
    updates = judged.where(changed).select(
        "custom_id", "person_id", "attribute_id",
        F.col("value").alias("old_value"), F.col("_new").alias("value"),
        stamp.alias("updated_at"),
    )
    inserts = insert_missing(store, candidates, run_ts, district_id)
    start = next_id(store, "custom_id") if first_new_id is None else first_new_id
    new_rows = assign_ids(
        inserts, ["person_id", "attribute_id", "value"], "custom_id", start, lanes=id_lanes, lane=id_lane
    )
    return SyncResult(
        store=kept.unionByName(new_rows.select(*STORE_COLUMNS)),
        updates=updates,
        inserts=new_rows.select(*STORE_COLUMNS),
        changed=judged.where(changed).select(*new_version),
    )


def preview_changes(
    store: DataFrame, candidates: DataFrame, insert_only: Sequence[int] = ()
) -> DataFrame:
    """Dry run: every update and insert a sync would make, with current names.

    Columns: action, custom_id, person_id, attribute_id, last_name, first_name,
    old_value, new_value. The store is not touched.
    """
    judged = _judged(store, candidate_choices(candidates, insert_only), how="inner")
    updates = judged.where(F.col("_new").isNotNull()).select(
        F.lit("update").alias("action"),
        "custom_id",
        "person_id",
        "attribute_id",
        F.col("_last_name").alias("last_name"),
        F.col("_first_name").alias("first_name"),
        F.col("value").alias("old_value"),
        F.col("_new").alias("new_value"),
    )
    inserts = missing_values(store, candidates).select(
        F.lit("insert").alias("action"),
        F.lit(None).cast("bigint").alias("custom_id"),
        F.col("identity_person_id").alias("person_id"),
        "attribute_id",
        "last_name",
        "first_name",
        F.lit(None).cast("string").alias("old_value"),
        F.col("value").alias("new_value"),
    )
    return updates.unionByName(inserts)


def ambiguous_keys(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """(person_id, attribute_id) offered two or more distinct values by one pass.

    ``candidate_count`` counts distinct values (trailing spaces ignored);
    ``stored_rows`` counts the key's stored rows (0 when none).
    """
    offered = (
        candidates.where(F.col("value").isNotNull())
        .select(*KEY, text_key("value").alias("_v"))
        .distinct()
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("candidate_count"))
        .where(F.col("candidate_count") > 1)
    )
    stored = store.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stored_rows"))
    return offered.join(stored, KEY, "left").select(
        *KEY,
        "candidate_count",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
    )
