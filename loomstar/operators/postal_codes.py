"""Leading zeros that postal codes lost in number cells, found by comparing the codes of one site.

'01234' read as a number becomes '1234', and the load then takes one site for two locations. Codes of
digits only that are equal without their leading zeros belong together; the longest is the right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.canonical import DIM_LOCATION_FIELDS, canonical_location_columns

SITE = [c for c in DIM_LOCATION_FIELDS if c != "postal_code"]


def _numeric_locations(locations: DataFrame, country: str) -> DataFrame:
    """Canonical locations with all six texts and a code of digits only; other columns stay."""
    others = [c for c in locations.columns if c in ("source_id", "records", "sources")]
    found = locations.select(*others, *canonical_location_columns(country_from=country))
    whole = F.col("postal_code").rlike("^[0-9]+$")
    for c in SITE:
        whole = whole & (F.col(c) != "")
    return found.filter(whole)


def shortened_codes(rows: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each site and reported code that lacks leading zeros which another code of the site has.

    rows are conformed records with their source_id. Codes of dim_location serve for comparison only.
    """
    reported = _numeric_locations(rows, "country_region").groupBy(*DIM_LOCATION_FIELDS).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("source_id").alias("sources")
    )
    stored = _numeric_locations(dim_location, "country").distinct().withColumns({c: F.lit(0).cast("long") for c in ("records", "sources")})
    # A group holds one code of each length at most, and its copy in dim_location.
    same = Window.partitionBy(*SITE, F.ltrim("postal_code", F.lit("0")))
    longest = F.max_by("postal_code", F.length("postal_code")).over(same)
    codes = reported.unionByName(stored).withColumn("restored_postal_code", longest)
    short = codes.filter((F.col("records") > 0) & (F.length("postal_code") < F.length("restored_postal_code")))
    return short.select(*SITE, "postal_code", "restored_postal_code", "records", "sources")


def with_restored_codes(rows: DataFrame, shortened: DataFrame) -> DataFrame:
    """rows with the right postal code where shortened_codes found theirs to be short."""
    names = [f"_{c}" for c in DIM_LOCATION_FIELDS]
    right = shortened.select(*[F.col(c).alias(f"_{c}") for c in DIM_LOCATION_FIELDS], "restored_postal_code")
    keyed = rows.select("*", *[c.alias(n) for c, n in zip(canonical_location_columns(), names, strict=True)])
    restored = F.coalesce("restored_postal_code", "postal_code")
    return keyed.join(right, names, "left").withColumn("postal_code", restored).select(*rows.columns)
