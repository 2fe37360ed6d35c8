"""Typed parsing, cleaning and exact-rounding expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expiry date of an open dimension version.
OPEN_END = dt.date(9999, 12, 31)

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_INT_RE = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL_RE = r"^[0-9]+(\.[0-9]+)?\z"
_UUID_RE = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def strip_spaces(c: Column) -> Column:
    """Remove U+0020 spaces from both ends (tabs and other blanks stay)."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(c, F.lit(""))


def parse_date_text(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (including impossible
    calendar dates) to null."""
    return F.when(c.rlike(_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp, else null."""
    valid = c.rlike(_TS_RE) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_int_text(c: Column) -> Column:
    """Integer text to int, else null (also on overflow)."""
    return F.when(c.rlike(_INT_RE), c.try_cast("int"))


def parse_decimal_text(c: Column, precision: int, scale: int) -> Column:
    """Plain decimal text (digits with an optional point) to a decimal,
    rounded half up; other text and overflow give null."""
    return F.when(c.rlike(_PLAIN_DECIMAL_RE), c.try_cast(f"decimal(38,10)").try_cast(f"decimal({precision},{scale})"))


def parse_bool_text(c: Column) -> Column:
    """'true' / 'false' in any case to a boolean, else null."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_flag(c: Column) -> Column:
    """0/1 integer flag to a boolean; any other value to null."""
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def to_decimal(c: Column, precision: int, scale: int = 2) -> Column:
    """Number to decimal(p, s), rounded half up; overflow gives null."""
    return c.try_cast(f"decimal({precision},{scale})")


def pack_id(c: Column) -> Column:
    """An ID as bytes that are cheap to shuffle: 16 for a UUID in lower case,
    the text itself for any other ID.  Different IDs have different bytes."""
    text = c.cast("binary")
    return (
        F.when(c.rlike(_UUID_RE), F.unhex(F.translate(c, "-", "")))
        .when(F.octet_length(c) < 16, text)
        .otherwise(F.concat(F.lit(b"\0"), text))
    )


def unpack_id(c: Column) -> Column:
    """The ID behind the bytes of :func:`pack_id`."""
    digits = F.lower(F.hex(c))
    groups = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return (
        F.when(F.octet_length(c) < 16, c.cast("string"))
        .when(F.octet_length(c) == 16, F.concat_ws("-", *groups))
        .otherwise(F.substr(c, F.lit(2)).cast("string"))
    )


def day_ts(d: Column) -> Column:
    """Midnight of a date as a timestamp: the stamp of a run for that day."""
    return d.cast("timestamp")


def ratio(num: Column, den: Column, precision: int = 18, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up (away from zero) to ``scale``
    places, computed exactly; null unless ``den > 0``.

    Spark's decimal division rounds to 6 places before any final ``round``,
    which can round twice.  Integral division of exact decimals cannot:
    ``round_half_up(x) = (2 * unit * |n| + d) div (2 * d)`` for ``d > 0``.
    """
    n = num.cast("decimal(38,6)") * F.lit(factor)
    d = den.cast("decimal(38,6)")
    unit = 10 ** scale
    q = F.call_function("div", F.abs(n) * F.lit(2 * unit) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(unit)).try_cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)
