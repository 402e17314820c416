"""Reusable column expressions."""

from basketlake.functions.columns import (
    NUMERIC_TEXT_PATTERN,
    csv_record,
    is_blank,
    is_numeric_text,
    lenient_double,
    lenient_int,
    lenient_integral,
    lenient_long,
    strip_byte_order_mark,
    strip_line_end,
)

__all__ = [
    "NUMERIC_TEXT_PATTERN",
    "csv_record",
    "is_blank",
    "is_numeric_text",
    "lenient_double",
    "lenient_int",
    "lenient_integral",
    "lenient_long",
    "strip_byte_order_mark",
    "strip_line_end",
]
