"""Column expressions that turn numbers and dates into letter text.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Decimal rounding is half away from zero (Spark's HALF_UP on decimals); values are
never passed through doubles, because the formatted text is later compared with
stored text and a rounding difference would read as a change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import as_column


def format_int(col: Column | str, width: int) -> Column:
    """Integer as decimal text; ``'*'`` when the text is longer than ``width``."""
    text = as_column(col).cast("string")
    return F.when(F.length(text) > width, F.lit("*")).otherwise(text)


def round_decimal(col: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` places, staying decimal."""
    return F.round(as_column(col), scale)


def format_decimal(col: Column | str) -> Column:
    """Decimal rounded half away from zero to two places as text (``0.5`` gives ``'0.50'``)."""
    return round_decimal(col, 2).cast("string")


def percent_too_wide(points: Column | str, width: int = 6) -> Column:
    """Whether percentage points have more than ``width`` characters as text with two places."""
    return F.length(format_decimal(points)) > width


def format_percent_points(points: Column | str, width: int = 6) -> Column:
    """Percentage points rounded to two places with a ``'%'`` suffix (``'87.13%'``).

    Text longer than ``width`` before the ``'%'`` raises an error, so the figure must
    lie between -99.99 and 999.99. NULL stays NULL.
    """
    text = format_decimal(points)
    return F.when(
        percent_too_wide(points, width),
        F.raise_error(F.concat(F.lit("percentage does not fit its field: "), text)),
    ).otherwise(F.concat(text, F.lit("%")))


def format_percent(fraction: Column | str, width: int = 6) -> Column:
    """A fraction as a percentage: ``0.87125`` gives ``'87.13%'``."""
    return format_percent_points(as_column(fraction) * F.lit(100), width)


def format_date_us(col: Column | str) -> Column:
    """Date as ``MM/dd/yyyy``."""
    return F.date_format(as_column(col), "MM/dd/yyyy")


def audit_stamp(run_ts: dt.datetime) -> dt.datetime:
    """The write stamp of a run: ``run_ts`` rounded to the nearest minute, half up."""
    floor = run_ts.replace(second=0, microsecond=0)
    if run_ts - floor >= dt.timedelta(seconds=30):
        return floor + dt.timedelta(minutes=1)
    return floor
