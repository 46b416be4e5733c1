"""The night's run and the comparison of text rules against a plain model."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rollbook.operators.store_reports import LETTER_COLUMNS
from rollbook.plans import jobs
from tests import letters, model
from tests.conftest import tables_dir

PASSES = ["summary", "primary", "secondary"]


def letters_of(store):
    """Per person the thirteen values: that of the latest row, or the greatest one added by the run."""
    found = defaultdict(dict)
    for custom_id, person, attribute, value, *_ in store:
        if attribute in letters.IDS and value is not None:
            order = (custom_id is None, custom_id or 0, value)
            found[person][attribute] = max(order, found[person].get(attribute, order))
    return {p: tuple(own[i][2].rstrip(" ") if i in own else None for _, i in LETTER_COLUMNS) for p, own in found.items()}


def test_the_new_store_lies_beside_the_cleaned_one(spark, tmp_path):
    jobs.nightly_letter_run(spark, tables_dir("sf0.001"), output=f"{tmp_path}/night").count()
    cleaned, store = (spark.read.parquet(f"{tmp_path}/night/{name}") for name in ("cleaned", "store"))
    assert cleaned.count() <= store.count()
    assert jobs.attribute_store_cleanup(spark, tables_dir("sf0.001")).exceptAll(cleaned).count() == 0
