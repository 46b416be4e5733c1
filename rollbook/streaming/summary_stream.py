"""Apply summary rows to the attribute store as they arrive, in any order and any batches.

Reconciliation never looks beyond one student number, so a micro-batch only needs the
students it touches. It appends its rows to the table of received summary rows (split by
a hash bucket of the student number, so a batch reads only the buckets it touches),
reconciles all rows received so far of those students, and writes the outcome as one part;
a replayed batch overwrites its own part. A student's newest outcome replaces all earlier
ones, also where no rule keeps the student any longer.

The store takes the newest outcomes in one upsert pass after the available rows have been
read. So each stored row is judged once, against the store as it was given, and the result
is that of a single run over all rows, however they were split over files and batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import text_key
from rollbook.operators.attributes import SUMMARY_LETTER
from rollbook.operators.reconcile import extract_summary, reconcile_summary
from rollbook.plans.refresh import DEFAULT_RUN_TS, RefreshInputs, single_pass, summary_candidates
from rollbook.sources.schemas import SUMMARY_COLUMNS, schema_of
from rollbook.sources.tables import Tables, new_location, read_stream, write_snapshot
from rollbook.streaming.changelog import BATCH_COLUMN, read_parts, run_available

RECEIVED_BUCKETS = 64  # hash buckets of student numbers in the table of received rows


def reconcile_batch(spark: SparkSession, batch: DataFrame, batch_id: int, received: str, outcomes: str) -> None:
    """Save the batch's rows, and what becomes of its students given all rows up to now.

    Rows without a student number reach no person's letters and are left out.
    """
    keyed = (
        batch.select(*SUMMARY_COLUMNS)
        .where(F.col("student_number").isNotNull())
        .withColumn("student", text_key("student_number"))
        .withColumn("bucket", F.pmod(F.xxhash64("student"), F.lit(RECEIVED_BUCKETS)))
    )
    part = f"{received}/{BATCH_COLUMN}={batch_id}"
    keyed.write.mode("overwrite").partitionBy("bucket").parquet(part)
    touched = keyed.select("student", "bucket").distinct()
    # At most RECEIVED_BUCKETS values: read only the buckets this batch touches.
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    if not buckets:
        return
    known = (
        spark.read.parquet(received)
        .where((F.col(BATCH_COLUMN) <= batch_id) & F.col("bucket").isin(buckets))
        .join(touched, "student", "left_semi")
        .select(*SUMMARY_COLUMNS)
    )
    kept = reconcile_summary(extract_summary(known)).select(
        text_key("student_number").alias("student"), F.struct(*SUMMARY_COLUMNS).alias("summary")
    )
    touched.select("student").join(kept, "student", "left").write.mode("overwrite").parquet(
        f"{outcomes}/{BATCH_COLUMN}={batch_id}"
    )


def newest_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """The reconciled summary as of the last batch."""
    parts = read_parts(spark, outcomes)
    if parts is None:
        return spark.createDataFrame([], schema_of("attendance_summary"))
    last = parts.groupBy("student").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    newest = parts.join(last, ["student", BATCH_COLUMN], "left_semi")
    return newest.where(F.col("summary").isNotNull()).select("summary.*")


def summary_stream_refresh(
    spark: SparkSession,
    tables: Tables,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the summary into the store; returns the store after all available rows.

    A later call with the same ``checkpoint`` and ``output`` goes on where this one ended.
    """
    base_dir = new_location(spark, "stream-summary")
    checkpoint = checkpoint or f"{base_dir}/checkpoint"
    output = output or f"{base_dir}/table"
    received, outcomes = f"{output}/received", f"{output}/outcomes"
    feed = read_stream(spark, tables, "attendance_summary", max_files_per_trigger)
    run_available(
        lambda: feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: reconcile_batch(spark, batch, batch_id, received, outcomes))
        .trigger(availableNow=True)
        .start()
    )
    inputs = RefreshInputs.load(spark, tables)
    candidates = summary_candidates(newest_outcomes(spark, outcomes), inputs.person, inputs.identity)
    result = single_pass(spark, inputs, candidates, SUMMARY_LETTER, run_ts)
    return write_snapshot(result.store, f"{base_dir}/store")
