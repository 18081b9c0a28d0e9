"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "report_sources", "report_rows", "report_workbooks", "report_payloads", "staging_imap",
    "dim_time", "dim_product", "dim_factory", "dim_location", "fact_labor_metrics",
]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; extra={extra} missing={missing}")
    return len(g)
