"""A plain-Python statement of how report cells become staging values, row by row.

It is deliberately naive (dicts and loops on the driver) so that the Spark conform job can be
checked against an independent reading of the same rules.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from loomstar.operators.conform import COLUMN_ALIASES

_INT = re.compile(r"^[+-]?[0-9]+")
_NUM = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def is_ws(ch: str) -> bool:
    return ch in " \t\n\x0b\f\r﻿" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and is_ws(s[i]):
        i += 1
    while j > i and is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def norm(h: str) -> str:
    return "".join(ch for ch in h.lower() if "a" <= ch <= "z" or "0" <= ch <= "9")


def blank(v) -> bool:
    return v is None or strip(v) == ""


def resolve(cells: list[tuple[str, str | None]], column: str):
    """(value, whether any header matches)"""
    aliases = COLUMN_ALIASES[column]
    for a in aliases:
        for h, v in cells:
            if h == a and not blank(v):
                return v, True
    last_of = {norm(h): v for h, v in cells if h is not None}
    for a in aliases:
        if not blank(last_of.get(norm(a))):
            return last_of[norm(a)], True
    matching = [v for h, v in cells if h is not None and norm(h) in {norm(a) for a in aliases}]
    return (matching[-1], True) if matching else (None, False)


def text(v):
    if v is None:
        return None
    s = strip(v)
    return s or None


def city(v):
    s = text(v)
    if s is None:
        return None
    part = strip(s.split("/")[0])
    return part.upper() or None


def parse_int(v):
    """(value, overflow)"""
    if v is None:
        return None, False
    m = _INT.match(strip(v.replace(",", "")))
    if not m:
        return None, False
    n = int(m.group(0))
    if -(2**31) <= n < 2**31:
        return n, False
    return None, True


def parse_pct(v):
    if v is None:
        return None, False
    m = _NUM.match(strip(v.replace("%", "").replace(",", "")))
    if not m:
        return None, False
    try:
        d = Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(d) >= 1000:
        return None, True
    return d, False


CLEAN = {
    "factory_name": text,
    "factory_type": lambda v: (text(v) or "").upper() or None,
    "product_type": lambda v: (text(v) or "").lower() or None,
    "brand": lambda v: (text(v) or "").upper() or None,
    "event": lambda v: (text(v) or "").lower() or None,
    "supplier_group": lambda v: (text(v) or "").upper() or None,
    "address": lambda v: (text(v) or "").lower() or None,
    "city": city,
    "state": lambda v: (text(v) or "").lower() or None,
    "postal_code": text,
    "country_region": lambda v: (text(v) or "").upper() or None,
    "region": lambda v: (text(v) or "").upper() or None,
}


def conform_record(cells) -> dict:
    out = {}
    for col in COLUMN_ALIASES:
        raw, _ = resolve(cells, col)
        if col in CLEAN:
            out[col] = CLEAN[col](raw)
        elif col in ("total_workers", "line_workers"):
            out[col], out[f"{col}_overflow"] = parse_int(raw)
        else:
            out[col], out[f"{col}_overflow"] = parse_pct(raw)
    return out
