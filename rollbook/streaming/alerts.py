"""Absence reports that keep up with the daily feed while it arrives.

For each student and calendar the stream keeps the current absence of every day, as the
latest delivery has it, and the report that stands. A row that is late or corrects another
can add a report, move it or refute it; the stream then writes a withdrawal, a new report,
or both. What a student's rows add up to never depends on the order in which they came.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollbook.sources.tables import Tables, new_location, read_stream
from rollbook.streaming.changelog import read_parts, run_available, stream_options

EVENTS = "person_id bigint, calendar_id int, version bigint, action string, day_no int, running_share double"
#: Both are compressed tables: the current days, and the last report and version of each student.
STATE = "days binary, reports binary"
STUDENT = ["person_id", "calendar_id"]
#: Students share this many states, since a call and a state of its own for each take most of the time.
GROUPS = 1024
#: Absences are whole ten-thousandths of a day in the state; a missing one sorts below none.
UNIT, MISSING = 10_000, -1


def packed(table: pd.DataFrame) -> bytes:
    target = BytesIO()
    table.reset_index(drop=True).to_feather(target, compression="zstd")
    return target.getvalue()


def current_days(deliveries: pd.DataFrame) -> pd.DataFrame:
    """The latest delivery of each day, then the largest absence, in the order of students and days."""
    ordered = deliveries.sort_values([*STUDENT, "day_no", "loaded", "absence"])
    return ordered.drop_duplicates([*STUDENT, "day_no"], keep="last")


def first_crossings(days: pd.DataFrame, threshold: Fraction, window: int) -> pd.DataFrame:
    """Day and running share at which each student's absences first reach ``threshold``.

    ``days`` is in the order of :func:`current_days`.
    """
    n = days.groupby(STUDENT, sort=False).cumcount().to_numpy() + 1
    absences = days[STUDENT].assign(total=days["absence"].clip(lower=0).astype("int64"))
    total = absences.groupby(STUDENT, sort=False)["total"].cumsum().to_numpy()
    needed = np.array([math.ceil(threshold * k * UNIT) for k in range(1, n.max() + 1)])
    crossed = (n >= window) & (total >= needed[n - 1])
    found = days.loc[crossed, [*STUDENT, "day_no"]].assign(running_share=(total / UNIT / n)[crossed])
    return found.drop_duplicates(STUDENT)


def changed_reports(before: pd.DataFrame, now: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The reports and versions after ``now`` was found, and the events that lead there from ``before``."""
    both = before.merge(now, on=STUDENT, how="outer", suffixes=("_before", "")).fillna({"version": 0}).astype({"version": "int64"})
    stood, stands = both["day_no_before"].notna(), both["day_no"].notna()
    same = (both["day_no_before"] == both["day_no"]) & (both["running_share_before"] == both["running_share"])
    withdrawn, reported = stood & ~same, stands & ~same
    old = both[[*STUDENT, "version"]].assign(action="withdraw", day_no=both["day_no_before"], running_share=both["running_share_before"])
    old["version"] += 1
    both["version"] += withdrawn.astype("int64") + reported
    columns = [*STUDENT, "version", "action", "day_no", "running_share"]
    events = pd.concat([old.loc[withdrawn, columns], both.assign(action="report").loc[reported, columns]])
    return both[[*STUDENT, "day_no", "running_share", "version"]], events.astype({"day_no": "int32"})


def absence_alert_stream(
    spark: SparkSession,
    tables: Tables,
    threshold: float = 0.10,
    window: int = 20,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the rows that have arrived; returns the reports that stand, one per student and calendar.

    ``output`` holds every report and withdrawal with a ``version`` that counts a student's
    events. A job started again with the same ``checkpoint`` and ``output`` goes on from there.
    """
    base = new_location(spark, "stream-alerts")
    limit = Fraction(str(threshold))

    def follow(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = [batch[[*STUDENT, "day_no", "loaded", "absence"]] for batch in batches]
        if state.exists:
            days, reports = (pd.read_feather(BytesIO(table)) for table in state.get)
            rows.append(days)
        else:
            reports = pd.DataFrame({"person_id": [], "calendar_id": [], "day_no": [], "running_share": [], "version": []})
            reports = reports.astype({"person_id": "int64", "calendar_id": "int32"})
        days = current_days(pd.concat(rows))
        reports, events = changed_reports(reports, first_crossings(days, limit, window))
        state.update((packed(days), packed(reports)))
        if len(events):
            yield events

    feed = read_stream(spark, tables, "daily_attendance", max_files_per_trigger)
    seconds = F.datediff(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour("loaded_at") * 3_600 + F.minute("loaded_at") * 60
    micros = seconds * 1_000_000 + (F.expr("extract(SECOND FROM loaded_at)") * 1_000_000).cast("long")
    events = (
        feed.select(*STUDENT, "day_no", micros.alias("loaded"), F.coalesce((F.col("absence") * UNIT).cast("int"), F.lit(MISSING)).alias("absence"))
        .withColumn("students", F.pmod(F.hash(*STUDENT), F.lit(GROUPS)))
        .groupBy("students")
        .applyInPandasWithState(follow, EVENTS, STATE, "append", GroupStateTimeout.NoTimeout)
    )
    output = output or f"{base}/table"
    run_available(lambda: stream_options(events, checkpoint or f"{base}/checkpoint", output).outputMode("append").start())
    written = read_parts(spark, output)
    if written is None:
        written = spark.createDataFrame([], EVENTS)
    latest = F.max_by(F.struct("action", "day_no", "running_share"), "version").alias("latest")
    standing = written.groupBy(*STUDENT).agg(latest).where("latest.action = 'report'")
    return standing.select(*STUDENT, "latest.day_no", "latest.running_share")
