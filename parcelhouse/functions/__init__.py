"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from parcelhouse.functions.columns import (
    OPEN_END,
    blank_to_null,
    day_ts,
    pack_id,
    parse_bool_text,
    parse_date_text,
    parse_decimal_text,
    parse_flag,
    parse_int_text,
    parse_timestamp_text,
    ratio,
    strip_spaces,
    to_decimal,
    unpack_id,
)

__all__ = [
    "OPEN_END", "blank_to_null", "day_ts", "pack_id", "parse_bool_text", "parse_date_text",
    "parse_decimal_text", "parse_flag", "parse_int_text", "parse_timestamp_text", "ratio",
    "strip_spaces", "to_decimal", "unpack_id",
]
