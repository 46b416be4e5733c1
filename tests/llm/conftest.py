"""Helpers for the tests of the training-data operators; all rows are made up in the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def make_docs(spark):
    """A documents table from texts (ids from 0) or (id, text) pairs."""

    def make(rows, source="host"):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", source, len(t or "")) for i, t in pairs], DOCS
        ).repartition(3)

    return make
