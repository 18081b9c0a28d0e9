"""Report dates: the month named in a report's title, the caller's date, and calendar columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomstar.functions.text import WS, _col

# Month abbreviations, January to December; a title's month word is matched on its first
# three letters, in any case.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# The title banner: "Data As Of <letters> <4 digits>", any case, after white-space runs
# have become single spaces.
BANNER = r"(?i)Data As Of ([A-Za-z]+) ([0-9]{4})"

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

DEFAULT_TODAY = _dt.date(2027, 1, 10)


def report_date(title: Column | str) -> Column:
    """The 1st of the month named by the first banner in the title, else NULL.

    Only the first banner counts: if its month word is unknown the result is NULL even when a
    later banner would read.
    """
    collapsed = F.regexp_replace(_col(title), f"{WS}+", " ")
    word = F.regexp_extract(collapsed, BANNER, 1)
    year = F.regexp_extract(collapsed, BANNER, 2)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(months, F.upper(F.substring(word, 1, 3))).cast("int")
    year_int = year.try_cast("int")
    ok = (word != F.lit("")) & (month > 0) & (year_int > 0)
    return F.when(ok, F.make_date(year_int, month, F.lit(1)))


def request_text(request: Column | str) -> Column:
    """The caller's date with broad white space stripped; NULL when blank."""
    return F.nullif(F.regexp_replace(_col(request), f"^{WS}+|{WS}+\\z", ""), F.lit(""))


def request_date_error(text: Column) -> Column:
    """'format' unless YYYY-MM-DD, 'invalid' when no real date (year 0000, Feb 30), else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~text.rlike(DATE_SHAPE), F.lit("format"))
        .when(parsed.isNull() | (F.year(parsed) < 1), F.lit("invalid"))
    )


def effective_date(title_date: Column, request: Column | str, today: _dt.date = DEFAULT_TODAY) -> Column:
    """struct(time_date, date_source, date_error, request_text) from the title date and caller date.

    The title date wins and is taken as is; otherwise a non-blank caller date is used and must
    be YYYY-MM-DD and real; otherwise today. time_date is NULL when the caller date fails.
    """
    req = request_text(request)
    err = request_date_error(req)
    source = (
        F.when(title_date.isNotNull(), F.lit("report_header"))
        .when(req.isNotNull(), F.lit("request"))
        .otherwise(F.lit("fallback_now"))
    )
    date = (
        F.when(title_date.isNotNull(), title_date)
        .when(req.isNotNull(), F.when(err.isNull(), F.try_to_date(req, "yyyy-MM-dd")))
        .otherwise(F.lit(today))
    )
    error = F.when(title_date.isNull() & req.isNotNull(), err)
    return F.struct(
        date.alias("time_date"),
        source.alias("date_source"),
        error.alias("date_error"),
        req.alias("request_text"),
    )


def calendar_attributes(date: Column | str) -> list[Column]:
    """month, full English month name, quarter = ceil(month / 3), year."""
    d = _col(date)
    return [
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
    ]
