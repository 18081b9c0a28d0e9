"""Surrogate keys and ordinals."""

from loomstar.operators.keys import assign_ordinals, assign_surrogate_keys
from loomstar.session import cut_lineage


def test_ordinals_follow_the_global_order(spark):
    df = spark.range(0, 5000).selectExpr("cast((id * 7919) % 5003 as string) as k", "id % 3 as g")
    rows = assign_ordinals(df, "n", ["g", "k"], 100).collect()
    ordered = sorted(rows, key=lambda r: (r["g"], r["k"]))
    assert [r["n"] for r in ordered] == list(range(101, 5101))


def test_surrogate_keys_are_dense_and_above_the_start(spark):
    df = spark.range(0, 3000).selectExpr("cast(id as string) as k")
    ids = sorted(r["kid"] for r in assign_surrogate_keys(df, "kid", ["k"], 42).collect())
    assert ids == list(range(43, 3043))


def test_materialized_rows_are_read_by_column(spark):
    rows = cut_lineage(spark.range(5).selectExpr("id", "repeat('x', 1000) AS text"))
    assert "ReadSchema: struct<id:bigint>" in rows.select("id")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert sorted(r["id"] for r in rows.collect()) == [0, 1, 2, 3, 4]
