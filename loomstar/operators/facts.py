"""Facts: per-grain measures from staged rows, natural-key lookups, and the fact upsert.

Headcounts follow the load's arithmetic: total x pct / 100 per row, exact in decimal, 0 where
either input is NULL, summed over the grain and only then rounded half away from zero. The
one-off loader instead rounds each row and keeps NULL (row_headcounts).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.canonical import (
    DIM_LOCATION_FIELDS,
    GRAIN_IDS,
    MEASURES,
    RuleSet,
    fact_eligible_rows,
)
from loomstar.operators.keys import assign_surrogate_keys, max_id
from loomstar.session import cut_lineage

GRAIN_TEXT = ["factory_name", "product_type"] + DIM_LOCATION_FIELDS
FACT_COLUMNS = ["fact_id"] + GRAIN_IDS + MEASURES


def _exact_share(total: Column, pct: Column) -> Column:
    return total.cast("decimal(12,0)") * pct * F.lit(Decimal("0.01"))


def measure_aggregates() -> list[Column]:
    """Aggregates over staged rows: sums of workers, headcounts rounded after summing."""
    return [
        F.sum("total_workers").cast("int").alias("total_workers"),
        F.sum("line_workers").cast("int").alias("line_workers"),
        F.round(F.sum(F.coalesce(_exact_share(F.col("total_workers"), F.col("pct_female")), F.lit(0))), 0)
        .cast("int")
        .alias("female_workers_count"),
        F.round(F.sum(F.coalesce(_exact_share(F.col("total_workers"), F.col("pct_migrant")), F.lit(0))), 0)
        .cast("int")
        .alias("migrant_workers_count"),
    ]


def snapshot_measures(staging: DataFrame, rules: str | RuleSet | None = None) -> DataFrame:
    """Workers, line workers, female and migrant workers per canonical grain of the staged rows.

    Aggregation is partial then final, so a hot factory is pre-summed on every map task
    before the shuffle.
    """
    return fact_eligible_rows(staging, rules).groupBy(*GRAIN_TEXT).agg(*measure_aggregates())


def row_headcounts(staging: DataFrame) -> DataFrame:
    """Female and migrant headcounts per staged row, rounded row by row; NULL stays NULL."""
    return staging.select(
        "staging_id",
        F.round(_exact_share(F.col("total_workers"), F.col("pct_female")), 0).cast("int").alias("female_workers_count"),
        F.round(_exact_share(F.col("total_workers"), F.col("pct_migrant")), 0).cast("int").alias("migrant_workers_count"),
    )


def attach_member_ids(
    rows: DataFrame,
    dim_location: DataFrame,
    dim_factory: DataFrame,
    dim_product: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Swap canonical text for the ids of members whose stored text equals it exactly.

    Natural keys are unique in each dimension, so the joins never multiply rows. The product
    joins are left to the optimizer, which broadcasts a side
    them when their measured size allows and otherwise splits skewed keys at run time.
    """
    loc = dim_location.select("location_id", *DIM_LOCATION_FIELDS)
    fac = dim_factory.select("factory_id", "factory_name")
    prod = dim_product.filter(F.col("product_type").isNotNull()).select("product_id", "product_type")
    return (
        rows.join(loc, DIM_LOCATION_FIELDS, how)
        .join(fac, "factory_name", how)
        .join(prod, "product_type", how)
    )


def star_key_lookup(staging, dim_location, dim_factory, dim_product, rules=None) -> DataFrame:
    """Eligible staged rows with the ids of existing members; NULL where no member matches."""
    rows = fact_eligible_rows(staging, rules)
    return attach_member_ids(rows, dim_location, dim_factory, dim_product, "left").select(
        "staging_id", "location_id", "factory_id", "product_id"
    )


def partial_key_lookup(staging: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Staged rows matched to stored locations on raw address and city only (one row per pair)."""
    s = staging.select("staging_id", "address", "city")
    d = dim_location.select("location_id", "address", "city")
    return s.join(d, ["address", "city"], "inner").select("staging_id", "location_id")


def keyed_grain_measures(
    grains: DataFrame,
    dim_time: DataFrame,
    dim_location: DataFrame,
    dim_factory: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """New facts keyed by member ids: grains(time_date, grain text, measures) -> ids + measures.

    Grains are aggregated before the joins (natural keys are unique, so this cannot double
    count). Grains whose text matches no stored member are left out. dim_time holds one row
    per snapshot date, a bound set by the calendar, so it is broadcast.
    """
    keyed = attach_member_ids(grains, dim_location, dim_factory, dim_product, "inner")
    times = dim_time.select("time_id", F.col("date").alias("time_date"))
    return keyed.join(F.broadcast(times), "time_date", "inner").select(*GRAIN_IDS, *MEASURES)


def upserted_dates(facts: DataFrame, new_facts: DataFrame) -> tuple[DataFrame, list[int]]:
    """All facts of the dates in new_facts after upserting these, and the time ids of the dates.

    new_facts has time_id, location_id, factory_id, product_id and the measures. A stored fact on
    the same grain keeps its fact_id and takes all four new measures, even NULL; other stored
    facts of those dates stay; new grains get fresh ids above the stored maximum.
    """
    # The batch is aggregated already, far smaller than its rows.
    new_facts = cut_lineage(new_facts)
    dates = [r[0] for r in new_facts.select("time_id").distinct().collect()]  # a bound set by the calendar
    old = facts.filter(F.col("time_id").isin(dates)).select("fact_id", *GRAIN_IDS, F.struct(*MEASURES).alias("_old"))
    new = new_facts.select(*GRAIN_IDS, F.struct(*MEASURES).alias("_new"))
    merged = old.join(new, GRAIN_IDS, "full_outer")
    measures = F.coalesce("_new", "_old")
    merged = cut_lineage(merged.select("fact_id", *GRAIN_IDS, *[measures[m].alias(m) for m in MEASURES]))
    fresh = merged.filter("fact_id IS NULL").drop("fact_id")
    fresh = assign_surrogate_keys(fresh, "fact_id", GRAIN_IDS, max_id(facts, "fact_id"))
    return merged.filter("fact_id IS NOT NULL").unionByName(fresh).select(*FACT_COLUMNS), dates


def upsert_facts(facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """The whole fact table after the upsert; see upserted_dates."""
    touched, dates = upserted_dates(facts, new_facts)
    others = facts.filter(F.col("time_id").isNull() | ~F.col("time_id").isin(dates))
    return others.select(*FACT_COLUMNS).unionByName(touched)


_LOC = """lower(trim(address, ' ')) AS address, upper(trim(split_part(city, '/', 1), ' ')) AS city,
  lower(trim(state, ' ')) AS state, trim(postal_code, ' ') AS postal_code,
  upper(trim(country_region, ' ')) AS country, upper(trim(region, ' ')) AS region"""
_ELIGIBLE = """coalesce(trim(factory_name, ' '), '') <> '' AND coalesce(trim(product_type, ' '), '') <> ''
  AND coalesce(trim(address, ' '), '') <> '' AND coalesce(trim(city, ' '), '') <> '' AND coalesce(trim(state, ' '), '') <> ''
  AND coalesce(trim(postal_code, ' '), '') <> '' AND coalesce(trim(country_region, ' '), '') <> '' AND coalesce(trim(region, ' '), '') <> ''"""

SNAPSHOT_MEASURES_SQL = f"""
WITH e AS (
  SELECT upper(trim(factory_name, ' ')) AS factory_name, lower(trim(product_type, ' ')) AS product_type, {_LOC},
    total_workers, line_workers, pct_female, pct_migrant
  FROM staging_imap WHERE {_ELIGIBLE}
)
SELECT factory_name, product_type, address, city, state, postal_code, country, region,
  CAST(sum(total_workers) AS INTEGER) AS total_workers,
  CAST(sum(line_workers) AS INTEGER) AS line_workers,
  CAST(round(sum(coalesce(CAST(total_workers AS DECIMAL(12,0)) * pct_female * 0.01, 0)), 0) AS INTEGER) AS female_workers_count,
  CAST(round(sum(coalesce(CAST(total_workers AS DECIMAL(12,0)) * pct_migrant * 0.01, 0)), 0) AS INTEGER) AS migrant_workers_count
FROM e GROUP BY ALL
"""

ROW_HEADCOUNTS_SQL = """
SELECT staging_id,
  CAST(round(CAST(total_workers AS DECIMAL(12,0)) * pct_female * 0.01, 0) AS INTEGER) AS female_workers_count,
  CAST(round(CAST(total_workers AS DECIMAL(12,0)) * pct_migrant * 0.01, 0) AS INTEGER) AS migrant_workers_count
FROM staging_imap
"""

PARTIAL_KEY_LOOKUP_SQL = """
SELECT s.staging_id, d.location_id FROM staging_imap s JOIN dim_location d ON s.address = d.address AND s.city = d.city
"""

STAR_KEY_LOOKUP_SQL = f"""
WITH e AS (
  SELECT staging_id, upper(trim(factory_name, ' ')) AS factory_name, lower(trim(product_type, ' ')) AS product_type, {_LOC}
  FROM staging_imap WHERE {_ELIGIBLE}
)
SELECT e.staging_id, l.location_id, f.factory_id, p.product_id
FROM e
LEFT JOIN dim_location l ON l.address = e.address AND l.city = e.city AND l.state = e.state
  AND l.postal_code = e.postal_code AND l.country = e.country AND l.region = e.region
LEFT JOIN dim_factory f ON f.factory_name = e.factory_name
LEFT JOIN dim_product p ON p.product_type = e.product_type
"""
