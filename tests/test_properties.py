"""Property tests: the Spark cleaners agree with the row-wise reading on generated cell text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomstar.functions.numbers import parse_int_cell, parse_percent_cell
from loomstar.functions.text import clean_city, clean_text
from tests.rowwise_conform import city, parse_int, parse_pct, text

PIECES = st.sampled_from(["1", "0", "9", "12", ",", ".", "%", "-", "+", "e", "E", " ", "\t", " ", "　", "﻿", "/", "a", "n/a", "<", "1e3"])
CELLS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=8)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=CELLS)
def test_cleaners_agree_with_rowwise_reading(spark, values):
    joined = [None if v is None else "".join(v) for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(joined)], "i int, v string")
    rows = df.select(
        "i",
        parse_int_cell(F.col("v")).alias("n"),
        parse_percent_cell(F.col("v")).alias("p"),
        clean_text(F.col("v")).alias("t"),
        clean_city(F.col("v")).alias("c"),
    ).collect()
    for r in rows:
        v = joined[r["i"]]
        assert (r["n"]["value"], bool(r["n"]["overflow"])) == parse_int(v), v
        assert (r["p"]["value"], bool(r["p"]["overflow"])) == parse_pct(v), v
        assert r["t"] == text(v), v
        assert r["c"] == city(v), v


def test_results_do_not_depend_on_partitioning(spark, sf001):
    import os

    from loomstar.operators.facts import snapshot_measures

    staging = spark.read.parquet(os.path.join(sf001, "staging_imap.parquet"))
    one = sorted(tuple(r) for r in snapshot_measures(staging.coalesce(1)).collect())
    many = sorted(tuple(r) for r in snapshot_measures(staging.repartition(13, "staging_id")).collect())
    assert one == many
