"""Report dates from titles and caller dates, and calendar columns."""

import datetime as dt

from pyspark.sql import functions as F

from loomstar.functions.dates import calendar_attributes, effective_date, report_date


def test_title_banners(spark):
    titles = [
        ("Report - Data As Of December 2025", dt.date(2025, 12, 1)),
        ("data  as\nof sept 2024", dt.date(2024, 9, 1)),
        ("Data As Of Decimal 20251", dt.date(2025, 12, 1)),
        ("Data As Of December, 2025", None),
        ("Data As Of December 1, 2025", None),
        ("Data As Of Foo 2025 Data As Of May 2025", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in titles], "title string")
    got = [r[0] for r in df.select(report_date(F.col("title"))).collect()]
    assert got == [d for _, d in titles]


def test_date_choice_and_validation(spark):
    cases = [
        (dt.date(2025, 12, 1), "junk", dt.date(2025, 12, 1), "report_header", None),
        (None, " 2025-06-15 ", dt.date(2025, 6, 15), "request", None),
        (None, "  ", dt.date(2027, 1, 10), "fallback_now", None),
        (None, None, dt.date(2027, 1, 10), "fallback_now", None),
        (None, "2024-02-29", dt.date(2024, 2, 29), "request", None),
        (None, "2025-1-01", None, "request", "format"),
        (None, "2025-13-01", None, "request", "invalid"),
        (None, "2025-02-30", None, "request", "invalid"),
        (None, "0000-01-01", None, "request", "invalid"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, *_ in cases], "title_date date, request string")
    got = df.select(effective_date(F.col("title_date"), F.col("request")).alias("e")).select("e.time_date", "e.date_source", "e.date_error").collect()
    assert [tuple(r) for r in got] == [(c, d, e) for _, _, c, d, e in cases]


def test_calendar(spark):
    row = spark.createDataFrame([(dt.date(2025, 12, 1),)], "d date").select(*calendar_attributes("d")).first()
    assert tuple(row) == (12, "December", 4, 2025)
