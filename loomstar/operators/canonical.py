"""Canonical rule sets: how the warehouse spells stored text.

A load writes members in canonical form, so two spellings of one factory or place map to one
member. The rules tightened over four versions; each version is data, so loads and repairs
take the version as a parameter. Version 4 is the default. "trim" here is SQL's TRIM, which
removes plain spaces only.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.text import blank_to_null, nonblank_sql

LOCATION_FIELDS = ["address", "city", "state", "postal_code", "country_region", "region"]
DIM_LOCATION_FIELDS = ["address", "city", "state", "postal_code", "country", "region"]
FACT_KEY_FIELDS = ["factory_name", "product_type"] + LOCATION_FIELDS
FACTORY_ATTRIBUTES = ["factory_type", "supplier_group", "brand", "event"]
MEASURES = ["total_workers", "line_workers", "female_workers_count", "migrant_workers_count"]
GRAIN_IDS = ["time_id", "location_id", "factory_id", "product_id"]

Rule = Callable[[Column], Column]


def _trim(c: Column) -> Column:
    return F.trim(c)


def _lower(c: Column) -> Column:
    return F.lower(F.trim(c))


def _upper(c: Column) -> Column:
    return F.upper(F.trim(c))


def _city(c: Column) -> Column:
    return F.upper(F.trim(F.substring_index(c, "/", 1)))


def _attr_trim(c: Column) -> Column:
    return blank_to_null(c)


def _attr_upper(c: Column) -> Column:
    return F.upper(blank_to_null(c))


def _attr_lower(c: Column) -> Column:
    return F.lower(blank_to_null(c))


@dataclass(frozen=True)
class RuleSet:
    """One version of the canonical rules: a column rule per stored text column."""

    name: str
    rules: dict[str, Rule] = field(default_factory=dict)

    def apply(self, column: str, value: Column) -> Column:
        return self.rules[column](value)


_V1 = {
    "address": _trim,
    "city": _trim,
    "state": _trim,
    "postal_code": _trim,
    "country": _trim,
    "region": _trim,
    "factory_name": _trim,
    "factory_type": _attr_trim,
    "supplier_group": _attr_trim,
    "brand": _attr_trim,
    "event": _attr_trim,
    "product_type": _trim,
}
_V2 = {**_V1, "factory_name": _upper}
_V3 = {**_V2, "address": _lower, "city": _city, "state": _lower, "country": _upper}
_V4 = {
    **_V3,
    "region": _upper,
    "factory_type": _attr_upper,
    "supplier_group": _attr_upper,
    "brand": _attr_upper,
    "event": _attr_lower,
    "product_type": _lower,
}

RULES = {
    "v1": RuleSet("v1", _V1),
    "v2": RuleSet("v2", _V2),
    "v3": RuleSet("v3", _V3),
    "v4": RuleSet("v4", _V4),
}
DEFAULT_RULES = RULES["v4"]


def rules_for(version: str | RuleSet | None) -> RuleSet:
    if version is None:
        return DEFAULT_RULES
    if isinstance(version, RuleSet):
        return version
    return RULES[version]


def canonical_location_columns(rules: RuleSet = DEFAULT_RULES, country_from: str = "country_region") -> list[Column]:
    """The six canonical location columns, named as the location dimension names them."""
    out = []
    for dim_col, src_col in zip(DIM_LOCATION_FIELDS, LOCATION_FIELDS):
        source = country_from if dim_col == "country" else src_col
        out.append(rules.apply(dim_col, F.col(source)).alias(dim_col))
    return out


def complete_location() -> Column:
    """All six staged location fields non-blank after trimming spaces, before canonicalizing."""
    cond = F.lit(True)
    for c in LOCATION_FIELDS:
        cond = cond & nonblank_sql(c)
    return cond


def fact_eligible() -> Column:
    """All eight fact keys non-blank after trimming spaces, tested on the staged values."""
    cond = F.lit(True)
    for c in FACT_KEY_FIELDS:
        cond = cond & nonblank_sql(c)
    return cond


def canonical_staging(staging: DataFrame, rules: str | RuleSet | None = None) -> DataFrame:
    """Every staged row with its text in the canonical form the warehouse stores."""
    r = rules_for(rules)
    return staging.select(
        "staging_id",
        r.apply("factory_name", F.col("factory_name")).alias("factory_name"),
        r.apply("factory_type", F.col("factory_type")).alias("factory_type"),
        r.apply("product_type", F.col("product_type")).alias("product_type"),
        r.apply("brand", F.col("brand")).alias("brand"),
        r.apply("event", F.col("event")).alias("event"),
        r.apply("supplier_group", F.col("supplier_group")).alias("supplier_group"),
        r.apply("address", F.col("address")).alias("address"),
        r.apply("city", F.col("city")).alias("city"),
        r.apply("state", F.col("state")).alias("state"),
        r.apply("postal_code", F.col("postal_code")).alias("postal_code"),
        r.apply("country", F.col("country_region")).alias("country_region"),
        r.apply("region", F.col("region")).alias("region"),
    )


def complete_locations(staging: DataFrame, rules: str | RuleSet | None = None) -> DataFrame:
    """Staged rows whose six location fields are all present, with the canonical location."""
    r = rules_for(rules)
    return staging.filter(complete_location()).select("staging_id", *canonical_location_columns(r))


def fact_eligible_rows(staging: DataFrame, rules: str | RuleSet | None = None) -> DataFrame:
    """Staged rows carrying all eight fact keys, canonicalized, with their raw measures."""
    r = rules_for(rules)
    return staging.filter(fact_eligible()).select(
        "staging_id",
        r.apply("factory_name", F.col("factory_name")).alias("factory_name"),
        r.apply("product_type", F.col("product_type")).alias("product_type"),
        *canonical_location_columns(r),
        "total_workers",
        "line_workers",
        "pct_female",
        "pct_migrant",
    )


def dropped_rows(staging: DataFrame) -> DataFrame:
    """Staged rows that cannot become a fact, the key fields they lack, and whether they still
    add a member to some dimension."""
    missing = F.filter(
        F.array(*[F.when(~nonblank_sql(c), F.lit(c)) for c in FACT_KEY_FIELDS]),
        lambda x: x.isNotNull(),
    )
    makes_members = nonblank_sql("factory_name") | nonblank_sql("product_type") | complete_location()
    return (
        staging.filter(~fact_eligible())
        .select("staging_id", missing.alias("missing_columns"), makes_members.alias("makes_members"))
    )


CANONICAL_STAGING_SQL = """
SELECT staging_id,
  upper(trim(factory_name, ' ')) AS factory_name,
  upper(nullif(trim(factory_type, ' '), '')) AS factory_type,
  lower(trim(product_type, ' ')) AS product_type,
  upper(nullif(trim(brand, ' '), '')) AS brand,
  lower(nullif(trim(event, ' '), '')) AS event,
  upper(nullif(trim(supplier_group, ' '), '')) AS supplier_group,
  lower(trim(address, ' ')) AS address,
  upper(trim(split_part(city, '/', 1), ' ')) AS city,
  lower(trim(state, ' ')) AS state,
  trim(postal_code, ' ') AS postal_code,
  upper(trim(country_region, ' ')) AS country_region,
  upper(trim(region, ' ')) AS region
FROM staging_imap
"""

_COMPLETE_SQL = """coalesce(trim(address, ' '), '') <> '' AND coalesce(trim(city, ' '), '') <> ''
  AND coalesce(trim(state, ' '), '') <> '' AND coalesce(trim(postal_code, ' '), '') <> ''
  AND coalesce(trim(country_region, ' '), '') <> '' AND coalesce(trim(region, ' '), '') <> ''"""

_ELIGIBLE_SQL = (
    "coalesce(trim(factory_name, ' '), '') <> '' AND coalesce(trim(product_type, ' '), '') <> '' AND " + _COMPLETE_SQL
)

_LOCATION_SELECT_SQL = """lower(trim(address, ' ')) AS address, upper(trim(split_part(city, '/', 1), ' ')) AS city,
  lower(trim(state, ' ')) AS state, trim(postal_code, ' ') AS postal_code,
  upper(trim(country_region, ' ')) AS country, upper(trim(region, ' ')) AS region"""

COMPLETE_LOCATIONS_SQL = f"""
SELECT staging_id, {_LOCATION_SELECT_SQL}
FROM staging_imap WHERE {_COMPLETE_SQL}
"""

FACT_ELIGIBLE_ROWS_SQL = f"""
SELECT staging_id, upper(trim(factory_name, ' ')) AS factory_name, lower(trim(product_type, ' ')) AS product_type,
  {_LOCATION_SELECT_SQL}, total_workers, line_workers, pct_female, pct_migrant
FROM staging_imap WHERE {_ELIGIBLE_SQL}
"""

DROPPED_ROWS_SQL = f"""
SELECT staging_id,
  list_filter([
    CASE WHEN coalesce(trim(factory_name, ' '), '') = '' THEN 'factory_name' END,
    CASE WHEN coalesce(trim(product_type, ' '), '') = '' THEN 'product_type' END,
    CASE WHEN coalesce(trim(address, ' '), '') = '' THEN 'address' END,
    CASE WHEN coalesce(trim(city, ' '), '') = '' THEN 'city' END,
    CASE WHEN coalesce(trim(state, ' '), '') = '' THEN 'state' END,
    CASE WHEN coalesce(trim(postal_code, ' '), '') = '' THEN 'postal_code' END,
    CASE WHEN coalesce(trim(country_region, ' '), '') = '' THEN 'country_region' END,
    CASE WHEN coalesce(trim(region, ' '), '') = '' THEN 'region' END], lambda x: x IS NOT NULL) AS missing_columns,
  (coalesce(trim(factory_name, ' '), '') <> '' OR coalesce(trim(product_type, ' '), '') <> '' OR ({_COMPLETE_SQL})) AS makes_members
FROM staging_imap WHERE NOT ({_ELIGIBLE_SQL})
"""
