"""Students whose records would stop a refresh, found before it starts.

A letter's percentage must fit its field, and a student's greatest day number, by which
absences are divided, must not be 0. The checks use the same figures and the same text
widths as the refresh, so a student passes here exactly when the refresh can format them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.formats import percent_too_wide
from rollbook.functions.text import text_key
from rollbook.operators.backfill import BLOCKS, backfill_sums, percent_points

TOO_WIDE = "percent too wide"
NO_DAYS = "no scheduled days"


def _listed(rows: DataFrame, name: str, reason: Column) -> DataFrame:
    found = rows.select(text_key("student_number").alias("student_number"), F.lit(name).alias("pass"), reason.alias("reason"))
    return found.where(F.col("reason").isNotNull())


def faulty_students(totals: DataFrame, reconciled: DataFrame, enrollment: DataFrame) -> DataFrame:
    """One row per (student_number, pass, reason) that would make a refresh fail.

    ``totals`` is ``daily_student_totals`` of the daily feed. Student numbers come without
    trailing spaces; rows without a number count as one student, listed as NULL.
    """
    rates = [percent_too_wide(F.col(f"{block}_rate") * F.lit(100)) for block in BLOCKS]
    found = _listed(reconciled, "summary", F.when(rates[0] | rates[1], F.lit(TOO_WIDE)))
    for block in BLOCKS:
        rate = F.lit(100) - percent_points(F.col("_s"), F.col("_m"))
        reason = F.when(F.col("_m") == 0, F.lit(NO_DAYS)).when(percent_too_wide(rate), F.lit(TOO_WIDE))
        found = found.unionByName(_listed(backfill_sums(totals, reconciled, enrollment, block), block, reason))
    return found.distinct()


def without_students(rows: DataFrame, students: DataFrame) -> DataFrame:
    """``rows`` of all students but those in ``students``; a missing number is one student."""
    gone = students.select(F.col("student_number").alias("_gone")).distinct()
    return rows.join(gone, text_key("student_number").eqNullSafe(F.col("_gone")), "left_anti")
