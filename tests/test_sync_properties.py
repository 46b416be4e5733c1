"""Generated stores and candidates: the sync never deletes, is idempotent when each
key has one candidate whose identity is the person's own, and does not depend on
how its inputs are partitioned. Values are made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollbook.operators import sync

RUN = dt.datetime(2024, 10, 31, 10, 15, 0)
OLD = dt.datetime(2024, 9, 1)
STORE_DDL = "custom_id bigint, person_id bigint, attribute_id int, value string, updated_at timestamp_ntz, district_id int"
CAND_DDL = "person_id bigint, identity_person_id bigint, attribute_id int, value string, last_name string, first_name string"

VALUES = st.sampled_from([None, "", "a", "a ", "b", "B"])
KEYS = st.tuples(st.integers(1, 4), st.sampled_from([4134, 4130, 4132]))

stored_rows = st.lists(st.tuples(KEYS, VALUES), max_size=12)
offered = st.dictionaries(KEYS, VALUES, max_size=10)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _store(spark, rows):
    return spark.createDataFrame(
        [(i + 1, p, a, v, OLD, 61) for i, ((p, a), v) in enumerate(rows)], STORE_DDL
    )


def _cands(spark, offers):
    return spark.createDataFrame(
        [(p, p, a, v, "Doe", "Jane") for (p, a), v in offers.items()], CAND_DDL
    )


def _run(store, cands):
    return sync.sync_attributes(store, cands, RUN, 61, insert_only=[4132])


@SETTINGS
@given(rows=stored_rows, offers=offered)
def test_sync_keeps_rows_and_is_idempotent(spark, rows, offers):
    store = _store(spark, rows)
    cands = _cands(spark, offers)
    first = _run(store, cands)
    after = first.store.collect()
    assert {r["custom_id"] for r in store.collect()} <= {r["custom_id"] for r in after}
    second = _run(spark.createDataFrame(after, STORE_DDL), cands)
    assert second.updates.count() == 0
    assert second.inserts.count() == 0


@SETTINGS
@given(rows=stored_rows, offers=offered)
def test_partitioning_changes_nothing(spark, rows, offers):
    plain = _run(_store(spark, rows), _cands(spark, offers)).store.collect()
    spread = _run(_store(spark, rows).repartition(5), _cands(spark, offers).repartition(3)).store.collect()
    assert sorted(plain, key=str) == sorted(spread, key=str)
