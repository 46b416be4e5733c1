"""Every stage of the corpus pipeline, and all of them in a row; all texts are made up."""

from __future__ import annotations

import importlib
import random

import pytest

pipeline = importlib.import_module("corpus_pipeline")
EXTRA = ["key", "document", "n_dropped", "kept_text", "component", "gone"]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture
def table(make_docs):
    """Documents with more columns, named like those that the stages work with."""
    return lambda rows: make_docs(rows).selectExpr("*", *(f"'own' AS {name}" for name in EXTRA))


def ids(docs):
    rows = docs.collect()
    assert all(row[name] == "own" for row in rows for name in EXTRA)
    return sorted((row.doc_id is None, row.doc_id or 0) for row in rows)


def test_quality_rules(spark, table):
    docs = table([(1, prose(1)), (1, prose(1)), (2, "too short"), (3, None), (None, prose(2)), (None, "")])
    assert ids(pipeline.quality_rules(spark, docs, "")) == [(False, 1), (False, 1), (True, 0)]


def test_line_dedup(spark, table):
    shared = "a line that two of them have"
    docs = table([(1, f"one\n{shared}"), (2, f"two\n{shared}"), (3, None), (None, "alone")])
    found = pipeline.line_dedup(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {1: (f"one\n{shared}", 32), 2: ("two", 3), 3: (None, 0), None: ("alone", 5)}
    assert ids(found) == [(False, 1), (False, 2), (False, 3), (True, 0)]


def test_near_dedup_keeps_one_row_of_each_group(spark, table):
    text = prose(3, 400)
    near = text.rsplit(" ", 1)[0] + " changed"
    docs = table([(1, text), (1, text), (1, near), (5, text), (None, text), (7, prose(4)), (None, prose(5)), (None, prose(5))])
    assert ids(pipeline.near_dedup(spark, docs, "")) == [(False, 1), (False, 7), (True, 0)]


def test_all_stages(spark, make_docs, tmp_path):
    question = prose(6, 40)
    text = prose(7, 400).replace(" ", "\n")  # lines too short to be dropped
    rows = [(1, text), (2, text), (3, question + " " + prose(8, 60)), (4, prose(9)), (5, "short"), (6, None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()) == [1, 4]
    make_docs([(1, "x")]).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
