"""Absence figures that follow the days of a student: by enrollment, over time and by level.

All of them start from the current row of each (person, calendar, day) and then work per
person and calendar. The feed is dealt out by these two columns once, and every later
grouping, window and join keeps that partitioning, so the largest table is shuffled once. A
partition key is one student in one calendar, whatever share of the rows a school holds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.tables import ntz_literal

PAIR = ["person_id", "calendar_id"]
DAY = [*PAIR, "day_no"]
MONEY = "decimal(19,4)"


def absent(column: str = "absence") -> Column:
    """An absence, a missing one being none."""
    return F.coalesce(F.col(column), F.lit(0))


def current_days(daily: DataFrame) -> DataFrame:
    """One row per (person, calendar, day): the latest load, then the largest absence.

    Rows that tie there are told apart by the latest date, then the greatest school.
    """
    order = [F.col("loaded_at").desc(), F.col("absence").desc_nulls_last(), F.col("attendance_date").desc(), F.col("school").desc()]
    first = F.row_number().over(Window.partitionBy(*DAY).orderBy(*order))
    return (
        daily.select(*DAY, "loaded_at", "absence", "attendance_date", "school")
        .repartition(*PAIR)
        .withColumn("_rank", first)
        .where("_rank = 1")
        .select(*DAY, "attendance_date", "school", "absence")
    )


def absence_by_enrollment(daily: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Days and absences of each primary or secondary enrollment, every day counted once.

    A day belongs to the enrollment of its person and calendar in force on its date; of
    several, to the one that started last, then to the lowest id. Days outside every
    enrollment make a row without an ``enrollment_id``. A day only meets the enrollments of
    its own student and calendar.
    """
    spans = enrollment.where(F.col("service_type").isin("P", "S")).select(*PAIR, "enrollment_id", "start_date", "end_date")
    days = current_days(daily)
    in_force = (F.col("start_date") <= F.col("attendance_date")) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("attendance_date"))
    )
    latest = F.when(in_force, F.struct("start_date", -F.col("enrollment_id")))
    return (
        days.join(spans, PAIR, "left")
        .groupBy(*DAY)
        .agg(
            (-F.max(latest)["col2"]).alias("enrollment_id"),
            F.first("attendance_date").alias("attendance_date"),
            F.first(absent()).alias("absence"),
        )
        .groupBy(*PAIR, "enrollment_id")
        .agg(
            F.count("*").alias("days"),
            F.sum("absence").cast(MONEY).alias("absent_total"),
            F.min("attendance_date").alias("first_date"),
            F.max("attendance_date").alias("last_date"),
        )
    )


def latest_absence(rows: Column | None = None) -> Column:
    """The absence of a day's latest load, the largest of several, as a struct with its time."""
    delivery = F.struct("loaded_at", "absence")
    return F.max(delivery if rows is None else F.when(rows, delivery))


def absence_totals(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Totals per (person, calendar) of the rows loaded up to ``as_of``, to be kept for the next update."""
    days = daily.where(F.col("loaded_at") <= ntz_literal(as_of)).groupBy(*DAY).agg(latest_absence()["absence"].alias("absence"))
    return days.groupBy(*PAIR).agg(
        F.count("*").alias("days"),
        F.sum(absent()).cast(MONEY).alias("absent_total"),
        F.max("day_no").alias("last_day"),
        F.lit(0).cast("long").alias("days_added"),
        F.lit(0).cast("long").alias("days_corrected"),
    ).withColumn("as_of", ntz_literal(as_of))


def updated_totals(totals: DataFrame, daily: DataFrame, last_run: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Stored ``totals`` of ``last_run`` brought up to ``run_ts``.

    Only days with a row loaded since are looked at again: what they held before is taken
    back and what they hold now is added. ``days_added`` and ``days_corrected`` tell how many
    were new or had another absence; a row that was sent again changes nothing.
    """
    known = daily.where(F.col("loaded_at") <= ntz_literal(run_ts)).select(*DAY, "loaded_at", "absence")
    old = F.col("loaded_at") <= ntz_literal(last_run)
    touched = known.where(~old).select(*DAY).distinct()
    days = (
        known.join(touched, DAY, "left_semi")
        .groupBy(*DAY)
        .agg(latest_absence(old).alias("before"), latest_absence()["absence"].alias("now"))
        .withColumn("was", F.col("before.absence"))
    )
    new = F.col("before").isNull()
    changes = days.groupBy(*PAIR).agg(
        F.count_if(new).alias("_added"),
        F.count_if(~new & ~F.col("was").eqNullSafe(F.col("now"))).alias("_corrected"),
        F.sum(absent("now") - absent("was")).alias("_absent"),
        F.max("day_no").alias("_last_day"),
    )
    none = F.lit(0).cast("long")
    added = F.coalesce("_added", none)
    return totals.select(*PAIR, "days", "absent_total", "last_day").join(changes, PAIR, "full").select(
        *PAIR,
        (F.coalesce("days", none) + added).alias("days"),
        (F.coalesce("absent_total", F.lit(0)) + F.coalesce("_absent", F.lit(0))).cast(MONEY).alias("absent_total"),
        F.greatest("last_day", "_last_day").alias("last_day"),
        added.alias("days_added"),
        F.coalesce("_corrected", none).alias("days_corrected"),
        ntz_literal(run_ts).alias("as_of"),
    )


def threshold_crossings(daily: DataFrame, threshold: float = 0.10, window: int = 20) -> DataFrame:
    """The first day on which a student's running absence share reaches ``threshold``.

    A share counts from the ``window``-th row on. ``recent_share`` covers the last ``window``
    day numbers. Shares are compared as decimals; a pair that never crosses has no row.
    """
    days = (
        daily.select(*DAY, "loaded_at", "absence", "attendance_date")
        .repartition(*PAIR)
        .groupBy(*DAY)
        .agg(latest_absence()["absence"].alias("absence"), F.max("attendance_date").alias("attendance_date"))
    )
    so_far = Window.partitionBy(*PAIR).orderBy("day_no").rangeBetween(Window.unboundedPreceding, 0)
    recent = Window.partitionBy(*PAIR).orderBy("day_no").rangeBetween(1 - window, 0)
    total, n = F.sum(absent()).over(so_far), F.count("*").over(so_far)
    shares = days.select(
        *DAY,
        "attendance_date",
        ((n >= window) & (total >= n * F.lit(Decimal(str(threshold))))).alias("crosses"),
        (total.cast("double") / n).alias("running_share"),
        (F.sum(absent()).over(recent).cast("double") / F.count("*").over(recent)).alias("recent_share"),
    )
    first = F.min(F.struct("day_no", "attendance_date", "running_share", "recent_share")).alias("first")
    return shares.where("crosses").groupBy(*PAIR).agg(first).select(*PAIR, "first.*")


def shares_around(daily: DataFrame, forecast_from: dt.date) -> DataFrame:
    """Known and later absence of each (person, calendar) with a row known before ``forecast_from``.

    A row is known if its date and its load lie before that day, and later if its date
    doesn't. Either set is corrected on its own. Gives ``n`` and ``total`` of the known days,
    their sum of ``squares``, and ``later_n`` and ``later_total``.
    """
    later = F.col("attendance_date") >= F.lit(forecast_from)
    known = ~later & (F.col("loaded_at") < F.lit(forecast_from).cast("timestamp_ntz"))
    days = (
        daily.where(known | later)
        .select(*DAY, "loaded_at", "absence", later.alias("later"))
        .repartition(*PAIR)
        .groupBy(*DAY, "later")
        .agg(latest_absence()["absence"].alias("absence"))
        .withColumn("absence", absent())
    )
    early = F.when(~F.col("later"), F.col("absence"))
    return (
        days.groupBy(*PAIR)
        .agg(
            F.count(early).alias("n"),
            F.sum(early).cast("double").alias("total"),
            F.sum(early * early).cast("double").alias("squares"),
            F.count_if("later").alias("later_n"),
            F.sum(F.when(F.col("later"), F.col("absence"))).cast("double").alias("later_total"),
        )
        .where("n > 0")
    )


def absence_forecast(shares: DataFrame) -> DataFrame:
    """Each pair's absence share so far, that of its later days, and a forecast of it.

    The forecast moves the share so far towards the average of all days, the more so the
    fewer days are known: a few days say little about a student's habits. How much is
    worked out from the known days alone, by comparing how absence varies from day to day
    within a student (``within``) and between students (``between``). ``shares`` is
    :func:`shares_around`, read twice; one row of sums comes to the driver. These are
    decimals, so that the forecast doesn't depend on the order in which rows are added up.
    """
    exact = lambda column: F.sum(column.cast("decimal(30,12)")).cast("double")
    n, total = F.col("n"), F.col("total")
    sums = shares.agg(
        F.count("*").cast("double").alias("pairs"),
        F.sum("n").cast("double").alias("days"),
        exact(n.cast("double") * n).alias("days_squared"),
        exact(total).alias("absent"),
        exact(F.col("squares")).alias("squares"),
        exact(total * total / n).alias("explained"),
    ).first()
    within = between = average = 0.0
    if sums.pairs:
        average = sums.absent / sums.days
        within = (sums.squares - sums.explained) / max(sums.days - sums.pairs, 1)
        spread = sums.explained - sums.absent * average - (sums.pairs - 1) * within
        between = max(spread, 0.0) / max(sums.days - sums.days_squared / sums.days, 1)
    share = total / n
    own = n * F.lit(between) / (n * F.lit(between) + F.lit(within or 1.0))
    forecast = F.lit(average) + (share - F.lit(average)) * own
    return shares.select(
        *PAIR,
        share.alias("share_to_date"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), forecast)).alias("predicted_share"),
        (F.col("later_total") / F.when(F.col("later_n") > 0, F.col("later_n"))).alias("actual_share"),
    )


def attendance_rollup(daily: DataFrame, precision: int = 14) -> DataFrame:
    """Days, absences and different students of the district, each school, calendar and month.

    Each month of a calendar is aggregated once; the levels above add its figures and merge
    its sketch of students, so that who attends several schools counts once in the district.
    With 2 ** ``precision`` registers (16 KB at most) the number of students has a standard
    error of 0.8 %; small groups are counted exactly.
    """
    levels = ["school", "calendar_id", "month"]
    months = (
        current_days(daily)
        .groupBy("school", "calendar_id", F.trunc("attendance_date", "month").alias("month"))
        .agg(F.count("*").alias("days"), F.sum(absent()).alias("absent"), F.hll_sketch_agg("person_id", precision).alias("students"))
    )
    unused = F.bit_count(F.grouping_id(*levels))
    return (
        months.rollup(*levels)
        .agg(
            F.element_at(F.array(*map(F.lit, ("month", "calendar", "school", "district"))), (unused + 1).cast("int")).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
            F.sum("days").alias("days"),
            F.sum("absent").cast(MONEY).alias("absent_total"),
        )
        .select("level", *levels, "students", "days", "absent_total", (1 - F.col("absent_total").cast("double") / F.col("days")).alias("attendance_rate"))
    )
