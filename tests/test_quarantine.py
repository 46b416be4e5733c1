"""Where letter values come from, and a refresh that sets faulty students aside."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.plans import jobs
from rollbook.sources.tables import read_table
from tests import letters
from tests.conftest import TABLES, tables_dir

PASSES = ["summary", "primary", "secondary"]


def test_nobody_is_set_aside_without_a_fault(spark, tmp_path):
    assert jobs.refresh_with_quarantine(spark, tables_dir("odd"), output=f"{tmp_path}/run").count() == 0
    plain = jobs.refresh_attendance_letters(spark, tables_dir("odd"))
    assert Counter(spark.read.parquet(f"{tmp_path}/run/store").collect()) == Counter(plain.collect())


def test_faulty_students_keep_their_letters(spark, tmp_path):
    """Rates and day numbers are made up here so that they stop a plain refresh."""
    tables = {name: f"{tables_dir('sf0.001')}/{name}.parquet" for name in TABLES}
    figures = {b: getattr(jobs, f"backfill_{b}")(spark, tables).select("student_number").distinct() for b in ("primary", "secondary")}
    primary, secondary = (sorted(letters.bare(r[0]) for r in figures[b].collect()) for b in ("primary", "secondary"))
    no_days = primary[0]
    too_wide = next(n for n in secondary if n != no_days)
    summary = read_table(spark, tables, "attendance_summary")
    number = F.rtrim("student_number")
    once = summary.where("primary_school_id IS NOT NULL AND secondary_school_id IS NOT NULL AND primary_school IS NOT NULL")
    rate = next(r[0] for r in once.groupBy(number).count().where("count = 1").orderBy(number).collect() if r[0] not in (None, no_days, too_wide, *primary, *secondary)
                and summary.where(number == r[0]).count() == 1)
    high = summary.withColumn("primary_rate", F.when(number == rate, F.lit(10)).otherwise(F.col("primary_rate")).cast("decimal(9,6)"))
    nameless = high.where(number == rate).withColumn("student_number", F.lit(None).cast("string"))
    high.unionByName(nameless).write.parquet(f"{tmp_path}/summary")
    daily = read_table(spark, tables, "daily_attendance")
    daily.withColumn("day_no", F.when(number == no_days, 0).otherwise(F.col("day_no"))).withColumn(
        "absence", F.when(number == too_wide, F.lit(500)).otherwise(F.col("absence")).cast("decimal(9,4)")
    ).write.parquet(f"{tmp_path}/daily")
    faulty = tables | {"attendance_summary": f"{tmp_path}/summary", "daily_attendance": f"{tmp_path}/daily"}

    found = {tuple(row) for row in jobs.refresh_with_quarantine(spark, faulty, output=f"{tmp_path}/run").collect()}
    expected = {(rate, "summary", "percent too wide"), (None, "summary", "percent too wide")}
    for name, numbers in (("primary", primary), ("secondary", secondary)):
        expected |= {(n, name, reason) for n, reason in ((no_days, "no scheduled days"), (too_wide, "percent too wide")) if n in numbers}
    assert found == expected
    with pytest.raises(Exception, match="percentage does not fit|greatest day number"):
        jobs.refresh_attendance_letters(spark, faulty)

    spark.read.parquet(f"{tmp_path}/summary").where(~F.coalesce(number, F.lit(rate)).isin(rate, no_days, too_wide)).write.parquet(f"{tmp_path}/sound")
    expected = jobs.refresh_attendance_letters(spark, faulty | {"attendance_summary": f"{tmp_path}/sound"})
    assert Counter(spark.read.parquet(f"{tmp_path}/run/store").collect()) == Counter(expected.collect())
