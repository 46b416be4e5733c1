"""Streaming jobs over the daily attendance feed.

The feed folder is read as a file stream with the declared schema; files can arrive
in any order and any split. Aggregations are Structured Streaming stateful
aggregations without a watermark, because late rows must still count: their state
is bounded by the number of keys (students x calendars x schools, or schools x
days), not by the number of rows. Each micro-batch emits only the keys it changed
(update mode) into a changelog table (:mod:`rollbook.streaming.changelog`); progress
and state live in the checkpoint folder, so a stopped job restarted with the same
``checkpoint`` and ``output`` continues without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.daily import DAY_KEY, corrected_feed
from rollbook.sources.schemas import DAILY_COLUMNS, TABLE_DDL
from rollbook.sources.tables import Tables, new_location, read_stream
from rollbook.streaming.changelog import BATCH_COLUMN, latest_rows, read_parts, run_available, stream_options

TOTALS_COLUMNS = ["person_id", "calendar_id", "school", "rows", "absent_total", "last_day"]
TOTALS_DDL = (
    "person_id bigint, calendar_id int, school string, rows bigint, "
    "absent_total decimal(19,4), last_day int"
)
SCHOOL_DAY_COLUMNS = ["school", "attendance_date", "rows", "absent_rows", "absent_total"]
SCHOOL_DAY_DDL = (
    "school string, attendance_date date, rows bigint, absent_rows bigint, "
    "absent_total decimal(19,4)"
)


def _locations(spark: SparkSession, label: str, checkpoint: str | None, output: str | None):
    base = None if checkpoint and output else new_location(spark, label)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/table"


def daily_absence_stream_totals(
    spark: SparkSession,
    tables: Tables,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running totals per (person, calendar, school) while the feed streams in.

    Processes everything available, then returns the totals table: rows, absence
    sum (NULLs skipped) and last day, equal to the batch totals over all rows seen.
    """
    checkpoint, output = _locations(spark, "stream-absence-totals", checkpoint, output)
    feed = read_stream(spark, tables, "daily_attendance", max_files_per_trigger)
    totals = feed.groupBy("person_id", "calendar_id", "school").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("absence").cast("decimal(19,4)").alias("absent_total"),
        F.max("day_no").alias("last_day"),
    )
    run_available(lambda: stream_options(totals, checkpoint, output).outputMode("update").start())
    return latest_rows(spark, output, ["person_id", "calendar_id", "school"], TOTALS_COLUMNS, TOTALS_DDL)


def school_day_absence_stream(
    spark: SparkSession,
    tables: Tables,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-school, per-day counts: rows, rows with an absence, absence sum."""
    checkpoint, output = _locations(spark, "stream-school-day", checkpoint, output)
    feed = read_stream(spark, tables, "daily_attendance", max_files_per_trigger)
    counts = feed.groupBy("school", "attendance_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("absence") > 0, 1)).alias("absent_rows"),
        F.coalesce(F.sum("absence"), F.lit(0)).cast("decimal(19,4)").alias("absent_total"),
    )
    run_available(lambda: stream_options(counts, checkpoint, output).outputMode("update").start())
    return latest_rows(spark, output, ["school", "attendance_date"], SCHOOL_DAY_COLUMNS, SCHOOL_DAY_DDL)


def daily_correction_stream_merge(
    spark: SparkSession,
    tables: Tables,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the streamed feed into the corrected table (one row per student,
    calendar and day: greatest ``loaded_at``, then largest absence).

    Each micro-batch reduces its own rows to one per key and appends them as a
    changelog part; the table is the per-key winner over all parts. The winner is
    defined by the data, not by arrival, so a row arriving after a newer one never
    replaces it, and no streaming state is needed.

    Rows are shuffled before they are sorted, once for each batch, and again by the reader
    only if there are several parts. Nothing is reduced before the shuffle: re-sends are
    rare, and sorting each file's rows for that would spill most of them.
    """
    checkpoint, output = _locations(spark, "stream-corrected", checkpoint, output)
    feed = read_stream(spark, tables, "daily_attendance", max_files_per_trigger)

    def current(rows: DataFrame) -> DataFrame:
        return corrected_feed(rows.repartition(*DAY_KEY))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current(batch).write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    run_available(
        lambda: feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    parts = read_parts(spark, output)
    if parts is None:
        return spark.createDataFrame([], TABLE_DDL["daily_attendance"])
    several = parts.select(BATCH_COLUMN).distinct().count() > 1
    return current(parts) if several else parts.select(*DAILY_COLUMNS)
