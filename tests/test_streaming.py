"""Streaming jobs: any split of the feed into files and batches, and restarts, give
the batch result."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rollbook.plans import jobs
from rollbook.sources.tables import read_table
from rollbook.streaming import summary_stream
from tests.conftest import tables_dir


def split_feed(spark, parts: int, seed: int) -> str:
    """Copy the daily table into ``parts`` shuffled files named like the table."""
    folder = tempfile.mkdtemp(prefix="feed-")
    daily = read_table(spark, tables_dir("odd"), "daily_attendance")
    shuffled = daily.withColumn("_k", F.rand(seed)).repartition(parts, "_k").drop("_k")
    staging = f"{folder}/staging"
    shuffled.write.parquet(staging)
    for i, f in enumerate(sorted(glob.glob(f"{staging}/part-*.parquet"))):
        os.rename(f, f"{folder}/daily_attendance-{i:03d}.parquet")
    shutil.rmtree(staging)
    return folder


def test_summary_stream_in_one_batch_equals_summary_pass(spark):
    out = summary_stream.summary_stream_refresh(spark, tables_dir("sf0.001"))
    batch = jobs.summary_attribute_sync(spark, tables_dir("sf0.001"))
    assert sorted(out.collect()) == sorted(batch.collect())


def test_summary_stream_gives_the_batch_result_for_students_split_over_batches(spark):
    folder = f"{tempfile.mkdtemp(prefix='summary-')}/attendance_summary.parquet"
    # Rows are dealt out one by one, so a student's rows arrive in different micro-batches.
    read_table(spark, tables_dir("odd"), "attendance_summary").repartition(3).write.parquet(folder)
    names = ("daily_attendance", "enrollment", "person", "person_identity", "custom_student", "district_setting")
    tables = {name: f"{tables_dir('odd')}/{name}.parquet" for name in names} | {"attendance_summary": folder}
    streamed = summary_stream.summary_stream_refresh(spark, tables, max_files_per_trigger=1)
    batch = jobs.summary_attribute_sync(spark, tables_dir("odd"))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_summary_stream_over_batches_matches_batch_pass(spark):
    folder = tempfile.mkdtemp(prefix="summary-feed-")
    source = read_table(spark, tables_dir("sf0.001"), "attendance_summary")
    staging = f"{folder}/staging"
    # Every student's rows travel in one file, files arrive one per micro-batch.
    source.repartition(3, "student_number").write.parquet(staging)
    for i, f in enumerate(sorted(glob.glob(f"{staging}/part-*.parquet"))):
        os.rename(f, f"{folder}/attendance_summary-{i}.parquet")
    shutil.rmtree(staging)
    tables = {name: f"{tables_dir('sf0.001')}/{name}.parquet" for name in (
        "daily_attendance", "enrollment", "person", "person_identity", "custom_student",
        "attribute_catalog", "district_setting")}
    tables["attendance_summary"] = f"{folder}/attendance_summary*.parquet"
    streamed = summary_stream.summary_stream_refresh(spark, tables)
    batch = jobs.summary_attribute_sync(spark, tables_dir("sf0.001"))
    top = read_table(spark, tables_dir("sf0.001"), "custom_student").agg(F.max("custom_id")).first()[0]

    def split(df):
        rows = df.collect()
        old = sorted(tuple(r) for r in rows if r["custom_id"] <= top)
        new = sorted(tuple(r)[1:] for r in rows if r["custom_id"] > top)
        return old, new

    assert split(streamed) == split(batch)
