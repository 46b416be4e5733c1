"""Hand-built cases for the rules a shortcut would get wrong.

All names, numbers and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.functions import audit_stamp, format_date_us, format_int, format_percent
from rollbook.operators import backfill, hygiene, reconcile, sync
from rollbook.sources.schemas import schema_of

SEP = dt.date(2024, 9, 1)
RUN = dt.datetime(2024, 10, 31, 10, 15, 0)
STAMP = dt.datetime(2024, 10, 31, 10, 15)
OLD = dt.datetime(2024, 9, 1, 0, 0)


def day(n: int) -> dt.date:
    return SEP + dt.timedelta(days=n)


def summary(spark, rows):
    """rows: dicts with short keys; the student number defaults to 'S1'."""
    out = []
    for r in rows:
        ps, pd, ss, sr = r.get("ps"), r.get("pd"), r.get("ss"), r.get("sr")
        out.append((
            r.get("sn", "S1"), "Doe", "Jane",
            ps, r.get("pid", 100 if ps or pd else None), pd,
            r.get("pr", Decimal("0.900000") if ps else None), Decimal("1.5000") if ps else None,
            40 if ps else None,
            ss, r.get("sid", 900 if ss else None), day(30) if ss else None,
            None if sr is None else Decimal(str(sr)), Decimal("2.0000") if ss else None,
            30 if ss else None,
        ))
    return spark.createDataFrame(out, schema_of("attendance_summary"))


def reconciled_of(spark, rows):
    return reconcile.reconcile_summary(reconcile.extract_summary(summary(spark, rows)))


def pick(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# --- formats -----------------------------------------------------------------------


def test_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("0.871250"), 999, dt.date(2024, 9, 5)), (Decimal("1.000000"), 1234, None),
         (Decimal("0.005000"), None, None), (None, None, None)],
        "rate decimal(9,6), n int, d date",
    )
    got = df.select(format_percent("rate").alias("p"), format_int("n", 3).alias("i"),
                    format_date_us("d").alias("d")).collect()
    assert [r["p"] for r in got] == ["87.13%", "100.00%", "0.50%", None]
    assert [r["i"] for r in got] == ["999", "*", None, None]
    assert got[0]["d"] == "09/05/2024"


@pytest.mark.parametrize("rate", ["10.000000", "-1.000000"])
def test_percent_too_wide_is_an_error(spark, rate):
    df = spark.createDataFrame([(Decimal(rate),)], "rate decimal(9,6)")
    with pytest.raises(PySparkException):
        df.select(format_percent("rate")).collect()


def test_stamp_rounds_to_nearest_minute():
    assert audit_stamp(dt.datetime(2024, 10, 31, 10, 15, 29)) == dt.datetime(2024, 10, 31, 10, 15)
    assert audit_stamp(dt.datetime(2024, 10, 31, 10, 15, 30)) == dt.datetime(2024, 10, 31, 10, 16)


# --- reconciliation ----------------------------------------------------------------


def test_rule_a_keeps_later_school(spark):
    out = reconciled_of(spark, [{"ps": "A", "pd": day(0)}, {"ps": "B", "pd": day(7)}])
    assert pick(out, "primary_school") == [("B",)]


def test_rule_a_keeps_every_row_that_beats_a_sibling(spark):
    out = reconciled_of(spark, [{"ps": "A", "pd": day(0)}, {"ps": "B", "pd": day(7)},
                                {"ps": "C", "pd": day(14)}])
    assert pick(out, "primary_school") == [("B",), ("C",)]


@pytest.mark.parametrize("rows", [
    [{"ps": "A", "pd": day(0)}, {"ps": "B", "pd": day(0)}],
    [{"ps": "A", "pd": day(0)}, {"ps": "A", "pd": day(0)}],
    [{"ps": "A", "pd": None}, {"ps": "B", "pd": day(7)}],
    [{"ps": "A", "pd": day(0)}, {"ps": "A ", "pd": day(7)}],
])
def test_ties_copies_and_nulls_vanish(spark, rows):
    assert reconciled_of(spark, rows).count() == 0
    dropped = reconcile.dropped_students(reconcile.conflicting_records(
        reconcile.extract_summary(summary(spark, rows))))
    assert pick(dropped, "student_number") == [("S1",)]


def test_rule_b_keeps_lower_secondary_as_central(spark):
    out = reconciled_of(spark, [{"ps": "A", "pd": day(0), "ss": "Academy", "sr": "0.8"},
                                {"ps": "A", "pd": day(0), "ss": "Campus ", "sr": "0.9"}])
    assert pick(out, "primary_school", "secondary_school", "secondary_rate") == [
        ("A", "Central", Decimal("0.800000"))]


def test_rule_b_needs_listed_programs_with_exact_case(spark):
    rows = [{"ps": "A", "pd": day(0), "ss": "academy", "sr": "0.8"},
            {"ps": "A", "pd": day(0), "ss": "Campus", "sr": "0.9"}]
    assert reconciled_of(spark, rows).count() == 0


def test_rule_c_promotes_higher_program(spark):
    out = reconciled_of(spark, [{"ss": "Academy", "sr": "0.8", "sid": 901},
                                {"ss": "Campus", "sr": "0.9", "sid": 902}])
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["primary_school"], r["primary_school_id"], r["primary_rate"]) == ("Central", 902, Decimal("0.900000"))
    assert (r["secondary_school"], r["secondary_school_id"], r["secondary_rate"]) == ("Central", 901, Decimal("0.800000"))


def test_rules_overlap(spark):
    out = reconciled_of(spark, [{"ps": "A", "pd": day(0), "ss": "Academy", "sr": "0.8"},
                                {"ps": "B", "pd": day(7), "ss": "Campus", "sr": "0.9"}])
    assert pick(out, "primary_school", "secondary_school") == [("A", "Central"), ("B", "Campus")]


def test_null_student_numbers_stay_unique(spark):
    out = reconciled_of(spark, [{"sn": None, "ps": "A", "pd": day(0)}, {"sn": None, "ps": "B", "pd": day(1)}])
    assert out.count() == 2


def test_conflicts_and_uniques_partition_the_extract(spark):
    rows = [{"sn": "S1", "ps": "A", "pd": day(0)}, {"sn": "S1", "ps": "B", "pd": day(1)},
            {"sn": "S2", "ps": "A", "pd": day(0)}, {"sn": None, "ps": "A", "pd": day(0)},
            {"sn": "S3", "pid": None, "ps": None}]
    ex = reconcile.extract_summary(summary(spark, rows))
    assert ex.count() == 4
    assert reconcile.conflicting_records(ex).count() + reconcile.unique_records(ex).count() == 4


# --- sync --------------------------------------------------------------------------

STORE_DDL = "custom_id bigint, person_id bigint, attribute_id int, value string, updated_at timestamp_ntz, district_id int"
CAND_DDL = "person_id bigint, identity_person_id bigint, attribute_id int, value string, last_name string, first_name string"


def store(spark, rows):
    return spark.createDataFrame([(i, p, a, v, OLD, 7) for i, p, a, v in rows], STORE_DDL)


def cands(spark, rows):
    return spark.createDataFrame([(p, ip, a, v, "Doe", "Jane") for p, ip, a, v in rows], CAND_DDL)


def synced(spark, stored, offered):
    result = sync.sync_attributes(store(spark, stored), cands(spark, offered), RUN, 61, insert_only=[4132])
    return sorted((r["person_id"], r["attribute_id"], r["value"], r["updated_at"] == STAMP)
                  for r in result.store.collect())


@pytest.mark.parametrize("stored,offered,expected", [
    ([(1, 1, 4134, "x")], [(1, 1, 4134, "x")], [(1, 4134, "x", False)]),
    ([(1, 1, 4134, "x")], [(1, 1, 4134, "y")], [(1, 4134, "y", True)]),
    ([(1, 1, 4134, None)], [(1, 1, 4134, "y")], [(1, 4134, "y", True)]),
    ([(1, 1, 4134, "x")], [(1, 1, 4134, None)], [(1, 4134, "x", False)]),
    ([], [(1, 1, 4134, None)], []),
    ([(1, 1, 4134, None)], [(1, 1, 4134, "")], [(1, 4134, None, False)]),
    ([], [(1, 1, 4134, "")], [(1, 4134, "", True)]),
    ([(1, 1, 4134, "b")], [(1, 1, 4134, "a"), (1, 1, 4134, "b")], [(1, 4134, "a", True)]),
    ([], [(1, 1, 4134, "a"), (1, 1, 4134, "b")], [(1, 4134, "a", True), (1, 4134, "b", True)]),
    ([(1, 1, 4132, "2")], [(1, 1, 4132, "1")], [(1, 4132, "2", False)]),
    ([(1, 1, 4132, None)], [(1, 1, 4132, "1")], [(1, 4132, None, False)]),
    ([(1, 1, 4134, "North")], [(1, 1, 4134, "NORTH")], [(1, 4134, "NORTH", True)]),
    ([(1, 1, 4134, "North ")], [(1, 1, 4134, "North")], [(1, 4134, "North ", False)]),
    ([(1, 1, 4134, "x"), (2, 1, 4134, "y")], [(1, 1, 4134, "x")], [(1, 4134, "x", False), (1, 4134, "x", True)]),
])
def test_sync_rules(spark, stored, offered, expected):
    assert synced(spark, stored, offered) == sorted(expected)


def test_case_insensitive_collation_keeps_recased_values(spark):
    result = sync.sync_attributes(
        store(spark, [(1, 1, 4134, "North"), (2, 1, 4130, "101")]),
        cands(spark, [(1, 1, 4134, "NORTH  "), (1, 1, 4130, "102")]),
        RUN, 61, collation="UTF8_LCASE_RTRIM",
    )
    got = sorted((r["attribute_id"], r["value"], r["updated_at"] == STAMP) for r in result.store.collect())
    assert got == [(4130, "102", True), (4134, "North", False)]


def test_insert_uses_identity_person_but_checks_the_person(spark):
    offered = [(1, 2, 4134, "x")]
    first = sync.sync_attributes(store(spark, []), cands(spark, offered), RUN, 61)
    rows = first.store.collect()
    assert [(r["person_id"], r["value"]) for r in rows] == [(2, "x")]
    second = sync.sync_attributes(first.store, cands(spark, offered), RUN, 61)
    assert sorted(r["person_id"] for r in second.store.collect()) == [2, 2]
    ids = [r["custom_id"] for r in second.store.collect()]
    assert len(set(ids)) == 2


def test_new_ids_are_reproducible_and_above_existing(spark):
    offered = [(p, p, a, f"v{p}{a}") for p in range(1, 30) for a in (4134, 4130)]
    a = sync.sync_attributes(store(spark, [(500, 99, 4134, "x")]), cands(spark, offered), RUN, 61)
    b = sync.sync_attributes(store(spark, [(500, 99, 4134, "x")]), cands(spark, offered).repartition(7), RUN, 61)
    ids_a = sorted((r["person_id"], r["attribute_id"], r["custom_id"]) for r in a.inserts.collect())
    ids_b = sorted((r["person_id"], r["attribute_id"], r["custom_id"]) for r in b.inserts.collect())
    assert ids_a == ids_b
    assert min(i for _, _, i in ids_a) > 500
    assert len({i for _, _, i in ids_a}) == len(ids_a)


# --- backfill ----------------------------------------------------------------------



def daily_rows(spark, days):
    return spark.createDataFrame(
        [(1, "S1", 1, "North", n, day(n), Decimal(str(a)), OLD) for n, a in days],
        schema_of("daily_attendance"))


def enrollments(spark, rows):
    return spark.createDataFrame(
        [(i, 1, 1, t, s, e) for i, (t, s, e) in enumerate(rows, start=1)], schema_of("enrollment"))


BASE_DAYS = [(1, 1), (2, 0.5), (10, 0)]
OPEN_P = ("P", dt.date(2024, 8, 26), None)


def primary_figures(spark, days, enr, summary_rows=None):
    rec = reconciled_of(spark, summary_rows or [{"ps": None, "pid": 100, "pd": day(0)}])
    out = backfill.backfill_primary(daily_rows(spark, days), rec, enrollments(spark, enr))
    return pick(out, "absent_days", "days_scheduled", "att_rate")


def test_backfill_base(spark):
    assert primary_figures(spark, BASE_DAYS, [OPEN_P]) == [("1.50", "10", "85.00%")]


def test_backfill_secondary_adds_absent_share(spark):
    rec = reconciled_of(spark, [{"ps": "A", "pd": day(0), "pid": 100, "sid": None}])
    enr = enrollments(spark, [("S", dt.date(2024, 8, 26), None)])
    out = backfill.backfill_secondary(daily_rows(spark, BASE_DAYS), rec, enr)
    assert pick(out, "absent_days", "days_scheduled", "att_rate", "absent_pct") == [
        ("1.50", "10", "85.00%", "15.00%")]


def test_later_ended_enrollment_hides_open_one(spark):
    enr = [OPEN_P, ("P", dt.date(2024, 10, 1), dt.date(2024, 10, 15))]
    assert primary_figures(spark, BASE_DAYS, enr) == []


def test_tied_enrollments_double_the_sum(spark):
    assert primary_figures(spark, BASE_DAYS, [OPEN_P, OPEN_P]) == [("3.00", "10", "70.00%")]


def test_day_zero_denominator_is_an_error(spark):
    with pytest.raises(PySparkException):
        primary_figures(spark, [(0, 1)], [OPEN_P])


def test_student_missing_from_summary_gets_nothing(spark):
    assert primary_figures(spark, BASE_DAYS, [OPEN_P], [{"sn": "S9", "ps": None, "pid": 100, "pd": day(0)}]) == []


# --- hygiene -----------------------------------------------------------------------

CATALOG = [(4134, "PrimarySchool", "Attendance Letter Information"),
           (4132, "CurrentTerm", "Attendance Letter Information"),
           (4601, "CurrentTerm", "Attendance Letter Information"),
           (9999, "Other", "Other")]


def hygiene_inputs(spark, rows):
    st = spark.createDataFrame([(i, p, a, v, OLD, 61) for i, p, a, v in rows], STORE_DDL)
    cat = spark.createDataFrame(CATALOG, schema_of("attribute_catalog"))
    person = spark.createDataFrame([(1, "S1", 11), (2, "S2", None)], schema_of("person"))
    ident = spark.createDataFrame([(11, 1, "Doe", "Jane", None)], schema_of("person_identity"))
    return st, cat, person, ident


def ghosts(spark, rows):
    st, cat, person, ident = hygiene_inputs(spark, rows)
    return sorted(r["custom_id"] for r in hygiene.ghost_ids(hygiene.duplicate_details(st, cat, person, ident)).collect())


def test_later_equal_copy_is_a_ghost(spark):
    assert ghosts(spark, [(1, 1, 4134, "a"), (2, 1, 4134, "a"), (3, 1, 4134, "b")]) == [2]


def test_nulls_are_never_ghosts_but_are_purged(spark):
    rows = [(1, 1, 4134, None), (2, 1, 4134, None), (3, 1, 9999, None)]
    assert ghosts(spark, rows) == []
    st, cat, _, _ = hygiene_inputs(spark, rows)
    assert sorted(r["custom_id"] for r in hygiene.purge_null_values(st, cat).collect()) == [3]


def test_persons_without_identity_are_listed_but_kept(spark):
    rows = [(1, 2, 4134, "a"), (2, 2, 4134, "a")]
    st, cat, _, _ = hygiene_inputs(spark, rows)
    assert hygiene.duplicate_keys(st, cat).count() == 1
    assert ghosts(spark, rows) == []


def test_ids_sharing_a_name_are_merged(spark):
    assert ghosts(spark, [(1, 1, 4132, "1"), (2, 1, 4132, "1"), (3, 1, 4601, "1"), (4, 1, 4601, "1")]) == [2, 3, 4]


def test_out_of_scope_duplicates_stay(spark):
    assert ghosts(spark, [(1, 1, 9999, "a"), (2, 1, 9999, "a")]) == []


def test_cleanup_is_idempotent(spark):
    rows = [(1, 1, 4134, "a"), (2, 1, 4134, "a"), (3, 1, 4134, None), (4, 1, 4132, "1"), (5, 1, 4601, "1"),
            (6, 1, 4601, None), (7, 2, 4134, "a"), (8, 2, 4134, "a")]
    st, cat, person, ident = hygiene_inputs(spark, rows)
    once = hygiene.clean_store(st, cat, person, ident)
    twice = hygiene.clean_store(once, cat, person, ident)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r["custom_id"] for r in once.collect()) == [1, 4, 5, 7, 8]
    assert once.where(F.col("value").isNull()).count() == 0


# --- passes in sequence --------------------------------------------------------------


def test_backfill_overwrites_what_the_summary_pass_inserted(spark):
    from rollbook.plans import refresh

    rec_row = {"ps": None, "pid": 100, "pd": day(5), "pr": Decimal("0.500000")}
    rows = summary(spark, [rec_row]).withColumn("primary_absent_days", F.lit(Decimal("1.0000")).cast("decimal(9,4)")) \
        .withColumn("primary_scheduled_days", F.lit(40)).withColumn("primary_rate", F.lit(Decimal("0.5")).cast("decimal(9,6)"))
    inputs = refresh.RefreshInputs(
        summary=rows,
        daily=daily_rows(spark, BASE_DAYS),
        enrollment=enrollments(spark, [OPEN_P]),
        person=spark.createDataFrame([(1, "S1", 11)], schema_of("person")),
        identity=spark.createDataFrame([(11, 1, "Doe", "Jane", None)], schema_of("person_identity")),
        store=spark.createDataFrame([], STORE_DDL),
        district_id=61,
    )
    run = refresh.refresh(spark, inputs, RUN)
    got = {}
    for r in run.store.collect():
        got.setdefault(r["attribute_id"], []).append(r["value"])
    assert got == {4130: ["100"], 4125: ["09/06/2024"], 4122: ["85.00%"], 4123: ["1.50"],
                   4124: ["10"], 4132: ["1"], 4134: ["North"]}
    counts = {(r["pass"], r["attribute_id"], r["action"]): r["row_count"]
              for r in refresh.change_counts(run).collect()}
    assert counts[("summary", 4122, "insert")] == 1
    assert counts[("primary", 4122, "update")] == 1
    assert counts[("primary", 4134, "insert")] == 1
    assert ("primary", 4132, "insert") not in counts
