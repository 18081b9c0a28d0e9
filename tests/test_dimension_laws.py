"""Laws of the dimension loads and the fact upsert, on the full test tables."""

import datetime as dt
import os

import pytest

from loomstar.jobs import warehouse
from loomstar.operators import facts as facts_sql
from tests.oracle import duck


def test_upsert_replaces_and_inserts(spark, sf001):
    p_date = dt.date(2026, 12, 1)
    before = {r["fact_id"]: tuple(r) for r in spark.read.parquet(os.path.join(sf001, "fact_labor_metrics.parquet")).collect()}
    after = {r["fact_id"]: tuple(r) for r in warehouse.upsert_facts(spark, sf001, p_date).collect()}
    grains = duck(sf001, f"""
        WITH g AS ({facts_sql.SNAPSHOT_MEASURES_SQL})
        SELECT t.time_id, l.location_id, f.factory_id, p.product_id,
          g.total_workers, g.line_workers, g.female_workers_count, g.migrant_workers_count
        FROM g JOIN dim_location l ON l.address = g.address AND l.city = g.city AND l.state = g.state
          AND l.postal_code = g.postal_code AND l.country = g.country AND l.region = g.region
        JOIN dim_factory f ON f.factory_name = g.factory_name
        JOIN dim_product p ON p.product_type = g.product_type
        JOIN dim_time t ON t.date = DATE '2026-12-01'""")
    def _v(x):
        return None if x != x else int(x)
    new = {tuple(int(x) for x in rec[:4]): tuple(_v(x) for x in rec[4:]) for rec in grains.itertuples(index=False)}
    by_grain_before = {v[1:5]: k for k, v in before.items() if None not in v[1:5]}
    max_before = max(before)
    for grain, measures in new.items():
        if grain in by_grain_before:
            fid = by_grain_before[grain]
            assert after[fid][1:5] == grain and after[fid][5:] == measures
        else:
            matches = [k for k, v in after.items() if v[1:5] == grain]
            assert len(matches) == 1 and matches[0] > max_before and after[matches[0]][5:] == measures
    for fid, row in before.items():
        if row[1:5] not in new:
            assert after[fid] == row
    assert len(after) == len(before) + sum(1 for g in new if g not in by_grain_before)
