"""Workbook and base64 upload reading, written with zipfile and read back through Spark."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from loomstar.jobs import workbooks as workbook_jobs
from loomstar.sources import workbooks
from loomstar.sources.xlsx import read_sheet
from tests.xlsx_writer import workbook

HEADERS = ["Factory Name", "Total Workers", "% Female Workers", "Postal Code", "Notes", "Notes"]


def _report(title="Factory list - Data As Of December 2025", shared=False, extra_sheet=False):
    grid = {2: {i: h for i, h in enumerate(HEADERS)}}
    grid[2][7] = "City"
    if title is not None:
        grid[1] = {0: title}
    grid[3] = {0: "Acme Mill", 1: 1295, 2: 0.655, 3: 2345, 4: "first", 5: "second", 6: "orphan"}
    grid[5] = {0: "Bolt Works", 1: 12.0, 7: "Hue / Old Town"}
    grid[6] = {}
    grid[7] = {2: "65%"}
    sheets = [grid]
    if extra_sheet:
        sheets.append({1: {0: "ignored"}, 3: {0: "also ignored"}})
    return workbook(sheets, shared=shared)


EXPECTED_ROWS = [
    (3, [("Factory Name", "Acme Mill"), ("Total Workers", "1295"), ("% Female Workers", "0.655"), ("Postal Code", "2345"),
         ("Notes", "first"), ("Notes_1", "second"), ("__EMPTY", "orphan")]),
    (5, [("Factory Name", "Bolt Works"), ("Total Workers", "12"), ("City", "Hue / Old Town")]),
    (7, [("% Female Workers", "65%")]),
]


def test_reader_on_inline_and_shared_strings():
    for shared in (False, True):
        ok, title, rows = read_sheet(_report(shared=shared, extra_sheet=True))
        assert ok and title == "Factory list - Data As Of December 2025"
        assert rows == EXPECTED_ROWS


def test_reader_edge_files():
    ok, title, rows = read_sheet(_report(title=None))
    assert ok and title is None and rows == EXPECTED_ROWS
    ok, title, rows = read_sheet(workbook([{1: {0: "Only a title"}, 2: {0: "Factory Name"}}]))
    assert ok and title == "Only a title" and rows == []
    good = _report()
    assert read_sheet(good[: len(good) // 2]) == (False, None, [])
    # Made-up bytes that are not a workbook.
    assert read_sheet(b"not a workbook at all") == (False, None, [])


def test_scan_and_titles_through_spark(spark):
    files = spark.createDataFrame(
        [("a", _report(), None), ("b", _report(title="No date here", shared=True), "2025-06-15"), ("c", b"garbage", None)],
        "source_id string, content binary, request_date string",
    )
    lines = workbooks.scan(workbooks.number_files(files, ["source_id"]), "source_id")
    rows = {(r["source_id"], r["row_no"]): [(c["header"], c["value"]) for c in r["cells"]] for r in workbooks.workbook_rows(lines, "source_id").collect()}
    assert rows == {(s, n): cells for s in ("a", "b") for n, cells in EXPECTED_ROWS}
    titles = {r["source_id"]: tuple(r)[1:] for r in workbooks.workbook_titles(lines, "source_id").collect()}
    assert titles == {
        "a": (True, "Factory list - Data As Of December 2025", dt.date(2025, 12, 1), 3),
        "b": (True, "No date here", None, 3),
        "c": (False, None, None, None),
    }


def test_base64_payloads_in_either_alphabet(spark):
    raw = _report()
    std = base64.b64encode(raw).decode()
    url = base64.urlsafe_b64encode(raw).decode().rstrip("=")
    payloads = spark.createDataFrame(
        [("one.xlsx", None, 1, std, None), ("two.xlsx", None, 1, url, None), ("empty.xlsx", None, 0, "", None), ("none.xlsx", None, 0, None, None)],
        "filename string, type string, size long, data string, timeDate string",
    )
    decoded = {r["filename"]: r["content"] for r in workbooks.decode_payloads(payloads).collect()}
    assert bytes(decoded["one.xlsx"]) == raw
    assert bytes(decoded["two.xlsx"]) == raw
    assert decoded["empty.xlsx"] is None and decoded["none.xlsx"] is None
    assert workbooks.decode_payloads(payloads).filter(F.col("content").isNotNull()).count() == 2


def test_scan_reads_files_where_they_are(spark, data_root):
    for job in (workbook_jobs.workbook_scan, workbook_jobs.base64_workbook_scan):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan and "Exchange" not in plan
