"""The one-off first load: raw distinct dimensions, one fixed date, per-row headcounts.

Unlike the regular load it does no cleaning or conflict handling, matches locations on raw
address and city only (so a row can match several locations and yield several facts), and
rounds headcounts row by row. Rows that a NOT NULL or unique constraint would reject are kept
out of the dimensions, the first staged tuple standing for a repeated factory name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.dates import calendar_attributes
from loomstar.operators.canonical import DIM_LOCATION_FIELDS, FACTORY_ATTRIBUTES, MEASURES
from loomstar.operators.facts import row_headcounts
from loomstar.operators.keys import assign_surrogate_keys

BOOTSTRAP_DATE = _dt.date(2025, 12, 1)


def month_key_lookup(dim_time: DataFrame) -> DataFrame:
    """(year, month) -> the only time_id with them, NULL when several rows share them."""
    return dim_time.groupBy("year", "month").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("time_id")).alias("time_id"), F.count(F.lit(1)).alias("row_count")
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "time_id", "row_count")


def bootstrap_load(staging: DataFrame, snapshot: _dt.date = BOOTSTRAP_DATE, load_time=None) -> dict[str, DataFrame]:
    spark = staging.sparkSession
    dim_time = spark.createDataFrame([(1, snapshot)], "time_id long, date date").select(
        "time_id", "date", *calendar_attributes("date")
    )
    loc = (
        staging.select(*[F.col(c) for c in ["address", "city", "state", "postal_code"]], F.col("country_region").alias("country"), "region")
        .dropna()
        .distinct()
    )
    dim_location = assign_surrogate_keys(loc, "location_id", DIM_LOCATION_FIELDS, 0).select("location_id", *DIM_LOCATION_FIELDS)
    fac = (
        staging.filter(F.col("factory_name").isNotNull())
        .groupBy("factory_name")
        .agg(F.min_by(F.struct(*FACTORY_ATTRIBUTES), "staging_id").alias("_a"))
        .select("factory_name", *[F.col(f"_a.{a}").alias(a) for a in FACTORY_ATTRIBUTES])
    )
    created = F.lit(load_time) if load_time else F.current_timestamp()
    dim_factory = assign_surrogate_keys(fac, "factory_id", ["factory_name"], 0).select(
        "factory_id", "factory_name", *FACTORY_ATTRIBUTES, created.cast("timestamp").alias("created_at")
    )
    prod = staging.select("product_type").distinct()
    dim_product = assign_surrogate_keys(prod, "product_id", ["product_type"], 0).select("product_id", "product_type")
    heads = row_headcounts(staging)
    facts = (
        staging.select("staging_id", "address", "city", "factory_name", "product_type", "total_workers", "line_workers")
        .join(heads, "staging_id")
        .join(dim_location.select("location_id", "address", "city"), ["address", "city"])
        .join(dim_factory.select("factory_id", "factory_name"), "factory_name")
        .join(dim_product, "product_type")
        .withColumn("year", F.lit(snapshot.year))
        .withColumn("month", F.lit(snapshot.month))
        .join(F.broadcast(month_key_lookup(dim_time).select("year", "month", "time_id")), ["year", "month"], "left")
    )
    facts = assign_surrogate_keys(
        facts.select("staging_id", "location_id", "time_id", "factory_id", "product_id", *MEASURES),
        "fact_id",
        ["staging_id", "location_id"],
        0,
    ).select("fact_id", "time_id", "location_id", "factory_id", "product_id", *MEASURES)
    return {
        "dim_time": dim_time,
        "dim_location": dim_location,
        "dim_factory": dim_factory,
        "dim_product": dim_product,
        "fact_labor_metrics": facts,
    }


MONTH_KEY_LOOKUP_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CASE WHEN count(*) = 1 THEN min(time_id) END AS time_id, count(*) AS row_count
FROM dim_time GROUP BY year, month
"""
