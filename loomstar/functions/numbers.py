"""Lenient number reading, as spreadsheet uploads need it.

Workers: commas dropped, the leading integer read ("1,200" -> 1200, "12.9" -> 12, "n/a" -> NULL).
Percentages: '%' and commas dropped, the leading decimal number read (exponent allowed) and
rounded half away from zero to two places; no rescaling ("0.65" stays 0.65).

Each parser returns a struct with the text it read, the value and flags, so staging, audits
and quarantine use one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomstar.functions.text import _col, strip_ws

INT_PATTERN = r"^[+-]?[0-9]+"
NUM_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_int_cell(raw: Column | str) -> Column:
    """struct(text, digits, value, overflow, partial, blank) for a worker count cell."""
    raw_col = _col(raw)
    body = strip_ws(F.translate(raw_col, ",", ""))
    digits = F.regexp_extract(body, INT_PATTERN, 0)
    as_long = digits.try_cast("decimal(38,0)")
    in_range = as_long.between(F.lit(_INT_MIN), F.lit(_INT_MAX))
    has_number = digits != F.lit("")
    overflow = has_number & (as_long.isNull() | ~in_range)
    value = F.when(has_number & in_range, as_long.cast("int"))
    return F.struct(
        body.alias("text"),
        digits.alias("digits"),
        value.alias("value"),
        as_long.alias("wide"),
        overflow.alias("overflow"),
        (has_number & (F.length(body) > F.length(digits))).alias("partial"),
        (raw_col.isNull() | (strip_ws(raw_col) == F.lit(""))).alias("blank"),
    )


def parse_percent_cell(raw: Column | str) -> Column:
    """struct(text, digits, value, overflow, partial, blank) for a percentage cell."""
    raw_col = _col(raw)
    body = strip_ws(F.translate(raw_col, "%,", ""))
    digits = F.regexp_extract(body, NUM_PATTERN, 0)
    has_number = digits != F.lit("")
    rounded = F.round(digits.try_cast("decimal(38,18)"), 2)
    in_range = F.abs(rounded) < F.lit(1000)
    overflow = has_number & (rounded.isNull() | ~in_range)
    value = F.when(has_number & in_range, rounded.cast("decimal(5,2)"))
    return F.struct(
        body.alias("text"),
        digits.alias("digits"),
        value.alias("value"),
        rounded.alias("wide"),
        overflow.alias("overflow"),
        (has_number & (F.length(body) > F.length(digits))).alias("partial"),
        (raw_col.isNull() | (strip_ws(raw_col) == F.lit(""))).alias("blank"),
    )


def lenient_int(raw: Column | str) -> Column:
    """The worker count read from raw text, NULL when unreadable or beyond int."""
    return parse_int_cell(raw)["value"]


def lenient_percent(raw: Column | str) -> Column:
    """The percentage read from raw text as decimal(5,2), NULL when unreadable or too large."""
    return parse_percent_cell(raw)["value"]


__all__ = ["INT_PATTERN", "NUM_PATTERN", "parse_int_cell", "parse_percent_cell", "lenient_int", "lenient_percent"]
