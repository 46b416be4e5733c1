"""Each job against an independent DuckDB statement or plain model of its result, on two datasets:
the smallest scale and a copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rollbook.plans import jobs
from tests.conftest import tables_dir

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_review_listing_is_in_name_order(spark, dataset):
    names = [(r.last_name, r.first_name, r.student_number) for r in
             jobs.conflict_review_report(spark, tables_dir(dataset)).collect()]
    assert names == sorted(names, key=lambda row: [(text is not None, text or "") for text in row])
