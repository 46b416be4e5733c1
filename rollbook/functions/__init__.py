"""Scalar column functions: letter text formats and text comparison."""

from rollbook.functions.formats import (
    audit_stamp,
    format_date_us,
    format_decimal,
    format_int,
    format_percent,
    format_percent_points,
    round_decimal,
)
from rollbook.functions.text import as_column, text_key

__all__ = [
    "as_column",
    "audit_stamp",
    "format_date_us",
    "format_decimal",
    "format_int",
    "format_percent",
    "format_percent_points",
    "round_decimal",
    "text_key",
]
