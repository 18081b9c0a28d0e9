"""Merging duplicate members: collisions, re-keys, NULL keys, multi-way merges, idempotence."""

import datetime as dt

from loomstar.operators.repair import FACTORY_RULE, merge_members, repair_dimensions
from loomstar.sources.tables import SCHEMAS

T = dt.datetime(2026, 1, 1)


def _tables(spark):
    factories = spark.createDataFrame(
        [(1, "Acme", None, None, None, None, T), (2, "ACME", None, None, None, None, T),
         (3, "acme ", None, None, None, None, T), (4, "Bolt", None, None, None, None, T)],
        SCHEMAS["dim_factory"],
    )
    facts = spark.createDataFrame(
        [
            (10, 1, 1, 1, 1, 5, None, None, None), (11, 1, 1, 2, 1, 7, None, None, None),
            (12, 1, 2, 2, 1, 3, None, None, None),
            (13, 1, None, 1, 1, 1, 1, None, None), (14, 1, None, 2, 1, 2, 2, None, None),
            (15, 1, 3, 2, 1, 1, 1, None, None), (16, 1, 3, 1, 1, 2, 2, None, None),
            (17, 1, 1, 4, 1, None, None, None, None),
            (18, 1, 4, 1, 1, 1, 1, None, None), (19, 1, 4, 2, 1, 2, 2, None, None), (20, 1, 4, 3, 1, 4, 4, None, None),
            (21, 1, 5, 2, 1, 1, 1, None, None), (22, 1, 5, 3, 1, 2, 2, None, None),
        ],
        SCHEMAS["fact_labor_metrics"],
    )
    return factories, facts


def test_factory_merge_scenario(spark):
    factories, facts = _tables(spark)
    dim, merged = merge_members(factories, facts, FACTORY_RULE)
    assert sorted((r["factory_id"], r["factory_name"]) for r in dim.collect()) == [(1, "ACME"), (4, "BOLT")]
    got = {r["fact_id"]: (r["factory_id"], r["location_id"], r["total_workers"], r["line_workers"], r["female_workers_count"]) for r in merged.collect()}
    assert got == {
        10: (1, 1, 12, 0, 0),
        12: (1, 2, 3, None, None),
        13: (1, None, 3, 3, 0),
        16: (1, 3, 3, 3, 0),
        17: (4, 1, None, None, None),
        18: (1, 4, 7, 7, 0),
        21: (1, 5, 3, 3, 0),
    }
    dim2, merged2 = merge_members(dim, merged, FACTORY_RULE)
    assert sorted(map(tuple, merged2.collect())) == sorted(map(tuple, merged.collect()))
    assert sorted(map(tuple, dim2.collect())) == sorted(map(tuple, dim.collect()))


def test_repair_preserves_totals_and_is_idempotent(spark, sf001):
    import os

    from pyspark.sql import functions as F

    tables = {t: spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]}
    once = repair_dimensions(tables)
    once = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in once.items()}
    before = tables["fact_labor_metrics"].groupBy("time_id").agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in ["total_workers", "line_workers"]])
    after = once["fact_labor_metrics"].groupBy("time_id").agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in ["total_workers", "line_workers"]])
    assert {r[0]: tuple(r[1:]) for r in before.collect()} == {r[0]: tuple(r[1:]) for r in after.collect()}
    twice = repair_dimensions(once)
    assert {r["fact_id"]: tuple(r) for r in twice["fact_labor_metrics"].collect()} == {
        r["fact_id"]: tuple(r) for r in once["fact_labor_metrics"].collect()
    }
