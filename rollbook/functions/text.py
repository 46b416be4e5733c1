"""Text comparison helpers.

Source systems compare text ignoring trailing spaces while case still counts
(``'Campus '`` equals ``'Campus'``, ``'academy'`` does not equal ``'Academy'``).
These helpers express that with built-in expressions so joins on them stay
hash-partitioned equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_key(col: Column | str, collation: str | None = None) -> Column:
    """Comparison key of a text value: trailing spaces removed, case kept.

    With ``collation`` (a Spark collation name such as ``"UTF8_LCASE_RTRIM"``), the
    value is compared under that collation instead, e.g. ignoring case as well.
    """
    if collation is not None:
        return F.collate(as_column(col), collation)
    return F.rtrim(as_column(col))
