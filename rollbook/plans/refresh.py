"""The attendance letter refresh: reconcile, upsert summary values, backfill.

One run, with one ``run_ts``:

1. extract and reconcile the summary, and keep the reconciled rows as a written
   table for the later passes;
2. **summary pass**: upsert the thirteen formatted letter values;
3. **primary pass**: upsert figures computed from daily records for students whose
   summary lacks a primary school name;
4. **secondary pass**: the same for students lacking a secondary school id.

Each pass sees the store as the previous pass left it, so a later pass wins on a key
two passes disagree on. A stored row's fate in a pass depends only on its value after
the previous pass and on the pass's choice for its key, so all passes are applied to
the stored rows in one join with the three per-key choice tables, which share the
store's partitioning: the store is shuffled and written once per run. Only rows of the
letter attributes take part; every other row is carried through untouched. Tables
read several times (reconciled rows, daily totals, each pass's candidates) are written
under the session's checkpoint folder, which also keeps lineage short if an executor
is lost. The final store is written as a new snapshot, never over the one being read.
New row ids are derived from the rows themselves, so a restart with the same inputs and
``run_ts`` writes the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.formats import audit_stamp
from rollbook.operators.attributes import (
    PRIMARY_BACKFILL,
    SECONDARY_BACKFILL,
    SUMMARY_LETTER,
    LetterAttribute,
    insert_only_ids,
    offered_values,
    resolve_person,
    summary_attributes,
    unpivot_attributes,
)
from rollbook.operators.backfill import backfill_primary, backfill_secondary, daily_student_totals
from rollbook.operators.faults import faulty_students, without_students
from rollbook.operators.ids import assign_ids, next_id
from rollbook.operators.reconcile import conflicting_records, extract_summary, reconcile_summary
from rollbook.operators.sync import KEY, SyncResult, candidate_choices, chosen_value, sync_attributes
from rollbook.sources.schemas import STORE_COLUMNS
from rollbook.sources.tables import (
    Tables,
    new_location,
    ntz_literal,
    read_table,
    single_district,
    write_snapshot,
)

DEFAULT_RUN_TS = dt.datetime(2024, 10, 31, 10, 15, 0)

# Every attribute a refresh can write: the letter screen's thirteen ids.
REFRESH_IDS: tuple[int, ...] = tuple(
    sorted({a.attribute_id for a in (*SUMMARY_LETTER, *PRIMARY_BACKFILL, *SECONDARY_BACKFILL)})
)

#: The passes of a refresh, in order.
PASSES = ("summary", "primary", "secondary")


@dataclass(frozen=True)
class PassChoices:
    """What a pass offers: all its candidates, and its choices per key."""

    name: str
    candidates: DataFrame
    choices: DataFrame


@dataclass
class RefreshInputs:
    """The tables one refresh reads, with their declared schemas."""

    summary: DataFrame
    daily: DataFrame
    enrollment: DataFrame
    person: DataFrame
    identity: DataFrame
    store: DataFrame
    district_id: int
    #: ``daily_student_totals`` already written, for several runs over the same feed.
    daily_totals: DataFrame | None = None
    #: The reconciled summary, already written; ``summary`` is then not read.
    reconciled: DataFrame | None = None
    #: :func:`pass_choices` already written, for several runs that differ only in store or time.
    prepared: list[PassChoices] | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables: Tables, store: DataFrame | None = None) -> RefreshInputs:
        return cls(
            summary=read_table(spark, tables, "attendance_summary"),
            daily=read_table(spark, tables, "daily_attendance"),
            enrollment=read_table(spark, tables, "enrollment"),
            person=read_table(spark, tables, "person"),
            identity=read_table(spark, tables, "person_identity"),
            store=read_table(spark, tables, "custom_student") if store is None else store,
            district_id=single_district(read_table(spark, tables, "district_setting")),
        )


@dataclass
class RefreshRun:
    """The new store, one row per change, and what each pass offered; all lazy.

    ``changes`` has pass, action, custom_id (NULL for rows this run inserted), person_id,
    attribute_id, old_value and new_value. ``candidates`` has all candidates with the pass
    that made them, ``offers`` those whose key was absent from the store.
    """

    store: DataFrame
    changes: DataFrame
    offers: DataFrame
    candidates: DataFrame


def summary_candidates(reconciled: DataFrame, person: DataFrame, identity: DataFrame) -> DataFrame:
    """Resolved letter values of the reconciled summary (the summary pass's input)."""
    return resolve_person(summary_attributes(reconciled), person, identity)


def backfill_candidates(
    figures: DataFrame,
    spec: Sequence[LetterAttribute],
    person: DataFrame,
    identity: DataFrame,
) -> DataFrame:
    """Resolved letter values of backfill figures, matched again by student number."""
    return resolve_person(unpivot_attributes(figures, spec), person, identity)


def _through_passes(
    rows: DataFrame, choices: list[DataFrame], stamp, first: int, collation: str | None = None
) -> DataFrame:
    """Apply passes ``first``.. in order to ``rows``; returns the rows after the last
    pass with, per applied pass ``k``, the value before it (``_old<k>``) and the value it
    gave (``_new<k>``, NULL if it left the row alone).

    All choice tables are keyed like the store, so the joins share one partitioning
    of ``rows``: the rows are shuffled once however many passes follow.
    """
    for k in range(first, len(choices)):
        picked = choices[k].select(
            *KEY, F.col("_top").alias(f"_top{k}"), F.col("_runner_up").alias(f"_runner{k}")
        )
        new = chosen_value(F.col("value"), F.col(f"_top{k}"), F.col(f"_runner{k}"), collation)
        rows = (
            rows.join(picked, KEY, "left")
            .withColumn(f"_old{k}", F.col("value"))
            .withColumn(f"_new{k}", new)
            .withColumn("updated_at", F.when(F.col(f"_new{k}").isNotNull(), stamp).otherwise(F.col("updated_at")))
            .withColumn("value", F.coalesce(f"_new{k}", "value"))
            .drop(f"_top{k}", f"_runner{k}")
        )
    return rows


def _updates(rows: DataFrame, names: list[str], first: int, custom_id: Column) -> DataFrame:
    """One row per value that a pass from ``first`` on changed, read off in one scan of ``rows``."""
    steps = F.array(
        *(
            F.struct(F.lit(name).alias("pass"), F.col(f"_old{k}").alias("old_value"), F.col(f"_new{k}").alias("new_value"))
            for k, name in list(enumerate(names))[first:]
        )
    )
    return (
        rows.select(custom_id.alias("custom_id"), *KEY, F.inline(steps))
        .where(F.col("new_value").isNotNull())
        .select("pass", F.lit("update").alias("action"), "custom_id", *KEY, "old_value", "new_value")
    )


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_once(summary: DataFrame, base: str, collation: str | None = None) -> DataFrame:
    """The reconciled ``summary``; the conflicting rows are written under ``base``, since each rule reads them."""
    extracted = extract_summary(summary)
    conflicts = write_snapshot(conflicting_records(extracted), f"{base}/conflicts")
    return reconcile_summary(extracted, collation=collation, conflicts=conflicts)


def written_once(inputs: RefreshInputs, base: str, collation: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The reconciled summary and the daily totals, written under ``base`` unless the inputs have them."""
    reconciled, totals = inputs.reconciled, inputs.daily_totals
    if reconciled is None:
        reconciled = write_snapshot(reconcile_once(inputs.summary, base, collation), f"{base}/reconciled")
    if totals is None:
        totals = write_snapshot(daily_student_totals(inputs.daily), f"{base}/daily_totals")
    return reconciled, totals


def pass_candidates(
    inputs: RefreshInputs, base: str, collation: str | None = None
) -> list[tuple[str, Sequence[LetterAttribute], Callable[[], DataFrame]]]:
    """(name, spec, candidates) of the summary, primary and secondary passes.

    The reconciled summary and the daily totals are written under ``base`` first,
    since every pass reads them.
    """
    reconciled, totals = written_once(inputs, base, collation)
    return [
        ("summary", SUMMARY_LETTER,
         lambda: offered_values(reconciled, SUMMARY_LETTER, inputs.person, inputs.identity)),
        ("primary", PRIMARY_BACKFILL, lambda: offered_values(
            backfill_primary(inputs.daily, reconciled, inputs.enrollment, totals),
            PRIMARY_BACKFILL, inputs.person, inputs.identity)),
        ("secondary", SECONDARY_BACKFILL, lambda: offered_values(
            backfill_secondary(inputs.daily, reconciled, inputs.enrollment, totals),
            SECONDARY_BACKFILL, inputs.person, inputs.identity)),
    ]


def pass_choices(inputs: RefreshInputs, base: str, collation: str | None = None) -> list[PassChoices]:
    """Candidates and choices of the three passes, written under ``base``; no store is read for them."""
    made = []
    for name, spec, make in pass_candidates(inputs, base, collation):
        candidates = write_snapshot(make(), f"{base}/{name}-candidates")
        # Written, because both the stored and the inserted rows are judged by them.
        choices = candidate_choices(candidates, insert_only_ids(spec), collation)
        made.append(PassChoices(name, candidates, write_snapshot(choices, f"{base}/{name}-choices")))
    return made


def pass_value_conflicts(spark: SparkSession, inputs: RefreshInputs) -> DataFrame:
    """Keys (person, attribute) for which the passes offer different values.

    Per pass, the value offered is the greatest non-NULL candidate (insert-only
    attributes left out); a key is listed when at least two passes offer values that
    differ ignoring trailing spaces. ``kept_pass`` is the last pass offering a value,
    whose value the refresh keeps.
    """
    base = new_location(spark, "pass-conflicts")
    offered = None
    for name, spec, make in pass_candidates(inputs, base):
        per_key = (
            make()
            .where(F.col("value").isNotNull() & ~F.col("attribute_id").isin(insert_only_ids(spec)))
            .groupBy(*KEY)
            .agg(F.max("value").alias(f"{name}_value"))
        )
        offered = per_key if offered is None else offered.join(per_key, KEY, "full")
    values = [F.col(f"{n}_value") for n in ("summary", "primary", "secondary")]
    differ = [
        a.isNotNull() & b.isNotNull() & (F.rtrim(a) != F.rtrim(b))
        for i, a in enumerate(values) for b in values[i + 1:]
    ]
    kept = (
        F.when(values[2].isNotNull(), "secondary")
        .when(values[1].isNotNull(), "primary")
        .otherwise("summary")
    )
    return offered.where(differ[0] | differ[1] | differ[2]).select(
        *KEY, *values, kept.alias("kept_pass")
    )


def refresh(
    spark: SparkSession,
    inputs: RefreshInputs,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    label: str = "refresh",
    collation: str | None = None,
) -> RefreshRun:
    """The three passes over ``inputs.store``; returns the new store, unwritten.

    Reconciled rows, the daily totals and each pass's candidates are written to a
    fresh checkpoint folder (each is read several times). A stored row's fate in a
    pass depends only on its value after the previous pass and on the pass's choice
    for its key, so every pass is applied to the stored rows in one join of the store
    with the three per-key choice tables. New rows are decided pass by pass on the
    (small) candidate tables: a pass inserts for keys absent from the input store and
    from earlier passes' inserts, and later passes may update what earlier ones
    inserted. ``collation`` (e.g. ``"UTF8_LCASE_RTRIM"``) changes how stored and
    offered values and the school names in the rules are compared; by default trailing
    spaces are ignored, case counts.
    """
    base = new_location(spark, label)
    plan = inputs.prepared or pass_choices(inputs, base, collation)
    names = [p.name for p in plan]
    offered, choices = [p.candidates for p in plan], [p.choices for p in plan]
    stamp = ntz_literal(audit_stamp(run_ts))

    in_scope = F.col("attribute_id").isin(list(REFRESH_IDS))
    letters = inputs.store.where(in_scope).select(*STORE_COLUMNS)
    others = inputs.store.where(~in_scope).select(*STORE_COLUMNS)
    start = next_id(inputs.store, "custom_id")

    stored = _through_passes(letters, choices, stamp, 0, collation)
    kept = [stored.select(*STORE_COLUMNS)]
    changes = [_updates(stored, names, 0, F.col("custom_id"))]
    offers = []
    no_id = F.lit(None).cast("bigint")

    # Candidates whose key the input store lacks: one pass over the store's keys for
    # all three passes, written because every later step starts from it.
    tagged = _union([c.withColumn("_pass", F.lit(k)) for k, c in enumerate(offered)])
    absent = write_snapshot(
        tagged.where(F.col("value").isNotNull()).join(letters.select(*KEY), KEY, "left_anti"),
        f"{base}/absent",
    )
    earlier: DataFrame | None = None
    for k, name in enumerate(names):
        wanted = absent.where(F.col("_pass") == k)
        if earlier is not None:
            wanted = wanted.join(earlier, KEY, "left_anti")
        offers.append(wanted.withColumn("pass", F.lit(name)).drop("_pass"))
        new_rows = write_snapshot(
            assign_ids(
                wanted.select(F.col("identity_person_id").alias("person_id"), "attribute_id", "value")
                .distinct()
                .select(
                    "person_id", "attribute_id", "value", stamp.alias("updated_at"),
                    F.lit(inputs.district_id).cast("int").alias("district_id"),
                ),
                ["person_id", "attribute_id", "value"], "custom_id", start, lanes=len(plan), lane=k,
            ).select(*STORE_COLUMNS),
            f"{base}/{name}-inserted",
        )
        keys = new_rows.select(*KEY)
        earlier = keys if earlier is None else earlier.unionByName(keys)
        changes.append(new_rows.select(
            F.lit(name).alias("pass"), F.lit("insert").alias("action"), no_id.alias("custom_id"), *KEY,
            F.lit(None).cast("string").alias("old_value"), F.col("value").alias("new_value")))
        later = _through_passes(new_rows, choices, stamp, k + 1, collation)
        kept.append(later.select(*STORE_COLUMNS))
        if k + 1 < len(plan):
            changes.append(_updates(later, names, k + 1, no_id))
    made = _union([c.withColumn("pass", F.lit(name)) for c, name in zip(offered, names, strict=True)])
    return RefreshRun(others.unionByName(_union(kept)), _union(changes), _union(offers), made)


def single_pass(
    spark: SparkSession,
    inputs: RefreshInputs,
    candidates: DataFrame,
    spec: Sequence[LetterAttribute],
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    label: str = "sync",
) -> SyncResult:
    """One upsert pass of ``candidates`` against the input store.

    The candidates are first written to a fresh checkpoint folder (the sync reads
    them three times); returns the whole new store (letter rows synced, other rows
    untouched) and the pass's changes, unwritten.
    """
    in_scope = F.col("attribute_id").isin(list(REFRESH_IDS))
    letters = inputs.store.where(in_scope)
    offered = write_snapshot(candidates, new_location(spark, f"{label}-candidates"))
    result = sync_attributes(
        letters,
        offered,
        run_ts,
        inputs.district_id,
        insert_only=insert_only_ids(spec),
        first_new_id=next_id(inputs.store, "custom_id"),
    )
    others = inputs.store.where(~in_scope).select(*STORE_COLUMNS)
    result.store = others.unionByName(result.store.select(*STORE_COLUMNS))
    return result


def refresh_attendance_letters(
    spark: SparkSession,
    tables: Tables,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    output: str | None = None,
    store: DataFrame | None = None,
    collation: str | None = None,
    prepared: list[PassChoices] | None = None,
) -> DataFrame:
    """The whole refresh; writes the new store to ``output`` (default: a new folder
    under the checkpoint directory) and returns it read back from there.

    ``prepared`` may pass the :func:`pass_choices` of the same tables and ``collation``."""
    inputs = replace(RefreshInputs.load(spark, tables, store), prepared=prepared)
    run = refresh(spark, inputs, run_ts, collation=collation)
    return write_snapshot(run.store, output or new_location(spark, "store"))


def change_counts(run: RefreshRun) -> DataFrame:
    """Updates and inserts per pass and attribute of a refresh run."""
    return run.changes.groupBy("pass", "attribute_id", "action").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def backfill_preview(run: RefreshRun, person: DataFrame, identity: DataFrame) -> DataFrame:
    """Every update and insert of the two backfill passes, with the student's current names.

    Where several persons offer the same new row, the names are those of the lowest identity.
    """
    owners = person.select("person_id", F.col("current_identity_id").alias("identity_id"))
    names = identity.select("identity_id", "last_name", "first_name")
    backfills = F.col("pass").isin("primary", "secondary")
    columns = ["pass", "action", "custom_id", *KEY, "last_name", "first_name", "old_value", "new_value"]
    updates = (
        run.changes.where(backfills & (F.col("action") == "update"))
        .join(owners, "person_id")
        .join(names, "identity_id")
        .select(*columns)
    )
    inserts = (
        run.offers.where(backfills)
        .join(owners, "person_id")
        .join(names, "identity_id")
        .groupBy("pass", F.col("identity_person_id").alias("person_id"), "attribute_id", F.col("value").alias("new_value"))
        .agg(F.min(F.struct("identity_id", "last_name", "first_name")).alias("_names"))
        .select(
            "*", "_names.last_name", "_names.first_name", F.lit("insert").alias("action"),
            F.lit(None).cast("bigint").alias("custom_id"), F.lit(None).cast("string").alias("old_value"),
        )
    )
    return updates.unionByName(inserts.select(*columns))


def value_sources(run: RefreshRun) -> DataFrame:
    """For each letter value in the new store, the last pass that offers it and its last write.

    A pass offers a value to the persons it was matched to and to the owners of their
    identities, whether or not it had to write it; ``source`` is ``'none'`` if no pass does.
    Values are told apart without their trailing spaces. Stored and offered values meet in
    one aggregation, which also holds for rows without a person.
    """
    value = F.rtrim("value").alias("value")
    letters = run.store.where(F.col("attribute_id").isin(list(REFRESH_IDS)) & F.col("value").isNotNull())
    stored = letters.select(*KEY, value, "updated_at", F.lit(True).alias("_stored"), F.lit(0).alias("_pass"))
    place = F.array_position(F.array(*map(F.lit, PASSES)), F.col("pass")).cast("int").alias("_pass")
    persons = F.explode(F.array_distinct(F.array("person_id", "identity_person_id"))).alias("person_id")
    offered = run.candidates.where(F.col("value").isNotNull()).select(
        persons, "attribute_id", value, F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(False).alias("_stored"), place
    )
    return (
        stored.unionByName(offered)
        .groupBy(*KEY, "value")
        .agg(F.max("_stored").alias("_stored"), F.max("_pass").alias("_pass"), F.max("updated_at").alias("last_written"))
        .where("_stored")
        .select(*KEY, "value", F.element_at(F.array(*map(F.lit, ("none", *PASSES))), F.col("_pass") + 1).alias("source"), "last_written")
    )


def refresh_with_quarantine(
    spark: SparkSession, inputs: RefreshInputs, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Refresh all students but those whose records would stop the run; returns these.

    The new store is the snapshot ``store`` in ``output`` (default: a new folder under the
    checkpoint directory), next to ``quarantined``, the list of faulty students with pass
    and reason. Their stored letters stay as they are. The rules of the reconciliation look
    at one student at a time, so students are taken out of the reconciled summary, which
    is then not made twice.
    """
    base = output or new_location(spark, "quarantine")
    reconciled, totals = written_once(inputs, base)
    faulty = write_snapshot(faulty_students(totals, reconciled, inputs.enrollment), f"{base}/quarantined")
    sound = write_snapshot(without_students(reconciled, faulty), f"{base}/sound")
    run = refresh(spark, replace(inputs, reconciled=sound, daily_totals=totals), run_ts)
    write_snapshot(run.store, f"{base}/store")
    return faulty


def restamped_keys(first: DataFrame, second: DataFrame, run_ts2: dt.datetime) -> DataFrame:
    """Rows a second refresh writes again: stamped ``run_ts2`` in ``second``.

    ``action`` is ``'update'`` for rows already in ``first`` (with ``previous_value``
    their value there) and ``'insert'`` for new rows.
    """
    stamped = second.where(F.col("updated_at") == ntz_literal(audit_stamp(run_ts2)))
    before = first.select("custom_id", F.col("value").alias("previous_value"), F.lit(True).alias("_seen"))
    return stamped.join(before, "custom_id", "left").select(
        F.when(F.col("_seen"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "person_id",
        "attribute_id",
        "value",
        "previous_value",
    )
