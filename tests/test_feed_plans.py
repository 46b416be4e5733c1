"""The daily feed is reduced before it is joined: its rows are too many to shuffle and sort."""

from __future__ import annotations

import re

import pytest

from rollbook.plans import jobs
from tests.conftest import tables_dir


def steps_over_feed(df) -> list[str]:
    """Joins and aggregations that the feed's rows go through, in order, in the optimized plan."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: re.search(r"[A-Za-z]", line).start()
    # Only the feed has both columns.
    at = next(i for i, line in enumerate(lines) if "Relation" in line and "day_no" in line and "loaded_at" in line)
    found, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            level = depth(line)
            found += re.findall(r"^\W*(Join|Aggregate)\b", line)
    return found


@pytest.mark.parametrize("name", ["daily_without_enrollment", "summary_daily_discrepancy"])
def test_feed_is_reduced_before_it_is_joined(spark, name):
    assert steps_over_feed(getattr(jobs, name)(spark, tables_dir("sf0.001")))[0] == "Aggregate"
