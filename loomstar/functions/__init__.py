"""Column expressions that clean text, numbers and dates. All are built-in Spark SQL functions,
so they run inside whole-stage code generation with no Python in the hot path."""

from loomstar.functions.dates import (
    calendar_attributes,
    effective_date,
    report_date,
    request_date_error,
)
from loomstar.functions.numbers import lenient_int, lenient_percent, parse_int_cell, parse_percent_cell
from loomstar.functions.text import (
    blank_to_null,
    clean_city,
    clean_lower,
    clean_text,
    clean_upper,
    is_blank_ws,
    nonblank_sql,
    normalize_header,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "calendar_attributes",
    "clean_city",
    "clean_lower",
    "clean_text",
    "clean_upper",
    "effective_date",
    "is_blank_ws",
    "lenient_int",
    "lenient_percent",
    "nonblank_sql",
    "normalize_header",
    "parse_int_cell",
    "parse_percent_cell",
    "report_date",
    "request_date_error",
    "strip_ws",
]
