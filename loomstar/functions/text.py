"""Text cleaning.

Two notions of "trim" meet here. Report cells are cleaned with the broad white-space set of
spreadsheet tooling (tabs, newlines, U+00A0, U+3000, U+FEFF...), while the warehouse load trims
plain spaces only, as SQL's TRIM does. Both are kept, because they give different results on
the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as spreadsheet tooling strips it: ASCII white space, vertical tab, every Unicode
# separator (Zs, Zl, Zp) and the byte-order mark.
WS = r"[\s\x0B\p{Z}\x{FEFF}]"
# The same set spelled out, for btrim, which is cheaper than a regular expression: tab, line
# feed, vertical tab, form feed, carriage return, space, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space, byte-order mark.
WS_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove broad white space at both ends; inner spaces stay."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_text(c: Column | str) -> Column:
    """Broad-strip the text; blank becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    return F.lower(clean_text(c))


def clean_upper(c: Column | str) -> Column:
    return F.upper(clean_text(c))


def clean_city(c: Column | str) -> Column:
    """The part before the first '/', broad-stripped and upper-cased; empty becomes NULL."""
    stripped = strip_ws(c)
    return F.upper(clean_text(F.substring_index(stripped, "/", 1)))


def is_blank_ws(c: Column | str) -> Column:
    """True when the value is NULL or only broad white space."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def nonblank_sql(c: Column | str) -> Column:
    """True when the value is non-NULL and non-empty after trimming spaces (SQL's TRIM)."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) != F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; '' becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_header(c: Column | str) -> Column:
    """Lower-case a header and drop every character outside a-z and 0-9."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def normalize_header_py(header: str) -> str:
    """The same normalization for literal alias names on the driver."""
    return "".join(ch for ch in header.lower() if ("a" <= ch <= "z") or ("0" <= ch <= "9"))
