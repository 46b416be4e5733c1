"""Cases at the edge of what the value formats, the preview and the sample promise."""

from __future__ import annotations

from decimal import Decimal

from rollbook.functions.formats import format_decimal
from rollbook.operators.approx import sample_pairs
from rollbook.operators.store_reports import _format_ok
from rollbook.operators.sync import missing_values


def test_large_decimals_are_written_out(spark):
    rows = spark.createDataFrame([(Decimal("12345.5000"),)], "days decimal(9,4)")
    assert rows.select(format_decimal("days")).first()[0] == "12345.50"


def test_a_final_line_end_breaks_a_format(spark):
    for kind, value in (("integer", "123"), ("percent", "87.13%"), ("decimal", "1.50"), ("date", "10/31/2024")):
        rows = spark.createDataFrame([(value,), (value + "\n",)], "value string")
        assert [r[0] for r in rows.select(_format_ok(kind)).collect()] == [True, False]


def test_preview_names_belong_to_one_person(spark):
    # Made-up persons who share an identity owner and would insert the same row.
    candidates = spark.createDataFrame(
        [(1, 7, 4122, "1", "Adams", "Zoe"), (2, 7, 4122, "1", "Young", "Amy")],
        "person_id bigint, identity_person_id bigint, attribute_id int, value string, last_name string, first_name string",
    )
    store = spark.createDataFrame([], "person_id bigint, attribute_id int")
    row = missing_values(store, candidates).first()
    assert (row.last_name, row.first_name) == ("Adams", "Zoe")


def test_a_fraction_of_one_keeps_every_pair(spark):
    rows = spark.range(50).selectExpr("'s' AS school", "id AS person_id")
    assert sample_pairs(rows, fraction=1.0).count() == 50
