import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loomstar.operators.conform import STAGING_COLUMNS, conform_rows, quarantine
from tests.rowwise_conform import conform_record

CELL_SCHEMA = "source_id string, row_no long, title string, cells array<struct<header:string,value:string>>"


def _conform(spark, cells_list):
    rows = [("s", i + 3, None, [{"header": h, "value": v} for h, v in cells]) for i, cells in enumerate(cells_list)]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    return {r["row_no"]: r for r in conform_rows(df).collect()}


def test_alias_priority_and_fallbacks(spark):
    out = _conform(
        spark,
        [
            [("Factory", "B"), ("Factory Name", "A")],
            [("Factory Name", "  "), ("Factory", "B")],
            [("FACTORY NAME", "A"), ("Factory", "B")],
            [("FACTORY NAME", "A"), ("factory-name", "B")],
            [("FACTORY NAME", "A"), ("factory-name", "")],
            [("Total Workers", "0"), ("Workers Total", "9")],
            [("Total Workers", "n/a"), ("Workers Total", "9")],
            [("Female Workers", "120")],
            [("TOTAL WORKERS", "5"), ("workers total", " ")],
            [("workers total", "4"), ("TOTAL WORKERS", "5"), ("total-workers", "6")],
            [("TOTAL WORKERS", "5"), ("total-workers", None), ("workers total", "4")],
        ],
    )
    assert out[3]["factory_name"] == "A"
    assert out[4]["factory_name"] == "B"
    assert out[5]["factory_name"] == "B"
    assert out[6]["factory_name"] == "B"
    assert out[7]["factory_name"] is None
    assert out[8]["total_workers"] == 0
    assert out[9]["total_workers"] is None
    assert out[10]["pct_female"] == Decimal("120.00")
    assert [out[i]["total_workers"] for i in (11, 12, 13)] == [5, 6, 4]


def test_value_cleaning(spark):
    cells = [
        [("Factory Name", "  a  b "), ("City", "Hanoi / Ha Noi"), ("Total Workers", "1,200"), ("% Female", "65%")],
        [("Factory Name", "\ta "), ("City", "a/b/c"), ("Total Workers", "12.9"), ("% Female", "65,5")],
        [("Factory Name", "﻿a\n"), ("City", "/Hanoi"), ("Total Workers", "501-1000"), ("% Female", "33.335")],
        [("Factory Name", "   "), ("City", "x"), ("Total Workers", "1e3"), ("% Female", ".5")],
        [("Factory Name", "0"), ("Total Workers", "<50"), ("% Female", "1e2")],
        [("Total Workers", "-7"), ("% Female", "12.5 est")],
        [("Total Workers", "1 200"), ("% Female", "0.65")],
    ]
    out = _conform(spark, cells)
    assert [out[i]["factory_name"] for i in range(3, 8)] == ["a  b", "a", "a", None, "0"]
    assert [out[i]["city"] for i in range(3, 7)] == ["HANOI", "A", None, "X"]
    assert [out[i]["total_workers"] for i in range(3, 10)] == [1200, 12, 501, 1, None, -7, 1]
    assert [out[i]["pct_female"] for i in range(3, 10)] == [
        Decimal("65.00"), Decimal("655.00"), Decimal("33.34"), Decimal("0.50"), Decimal("100.00"),
        Decimal("12.50"), Decimal("0.65"),
    ]


def test_out_of_range_numbers_are_quarantined(spark):
    cells = [[("Total Workers", "3000000000")], [("% Female", "1000")], [("% Female", "999.994")]]
    df = spark.createDataFrame(
        [("s", i + 3, None, [{"header": h, "value": v} for h, v in c]) for i, c in enumerate(cells)], CELL_SCHEMA
    )
    q = {(r["row_no"], r["column_name"], r["reason"]) for r in quarantine(conform_rows(df), numbers_only=True).collect()}
    assert q == {(3, "total_workers", "int_range"), (4, "pct_female", "decimal_range")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_matches_row_by_row_reading(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(base, "report_rows.parquet")).to_pylist()
    want = {}
    for rec in table:
        cells = [(c["header"], c["value"]) for c in rec["cells"]]
        want[(rec["source_id"], rec["row_no"])] = conform_record(cells)
    df = spark.read.parquet(os.path.join(base, "report_rows.parquet"))
    got = {(r["source_id"], r["row_no"]): r for r in conform_rows(df).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for col in STAGING_COLUMNS:
            assert g[col] == w[col], (key, col, g[col], w[col])
        for col in ("total_workers", "line_workers", "pct_female", "pct_migrant"):
            assert bool(g[f"_num_{col}"]["overflow"]) == w[f"{col}_overflow"], (key, col)


def test_records_delivered_once_are_not_shuffled(spark, tmp_path):
    row = lambda source, no, name: (source, no, [("Factory Name", name), ("Total Workers", "7")])
    schema = "source_id string, row_no long, cells array<struct<header: string, value: string>>"

    def conformed(name, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return conform_rows(spark.read.parquet(str(tmp_path / name)), ["source_id", "row_no"])

    once = [row("a", 1, "Acme"), row("a", 2, "Bolt"), row(None, 1, "Crux")]
    found = conformed("once", once)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    expected = [("None", 1, "Crux", 7), ("a", 1, "Acme", 7), ("a", 2, "Bolt", 7)]
    result = lambda df: sorted((str(r["source_id"]), r["row_no"], r["factory_name"], r["total_workers"]) for r in df.collect())
    assert result(found) == result(conformed("twice", once + once[1:])) == expected
