"""Missing fact keys filled in from grains that are known already.

A staged row that lacks one of the eight texts that identify a fact would be dropped by a load. Often
only one known combination of all eight has the texts that the row does have, and then the rest
follows. Every known grain is listed under each set of keys that some row has, so rows find their
grains by one equality join instead of comparing every row with every grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.canonical import DEFAULT_RULES, DIM_LOCATION_FIELDS, FACT_KEY_FIELDS
from loomstar.session import cut_lineage


def _canonical_keys(names: list[str]) -> Column:
    """The canonical texts of the eight keys, held by the columns names; a missing one is ''."""
    rules = [DEFAULT_RULES.apply("country" if key == "country_region" else key, F.col(name)) for key, name in zip(FACT_KEY_FIELDS, names, strict=True)]
    return F.array(*[F.coalesce(text, F.lit("")) for text in rules])


def _complete(keys: Column | str) -> Column:
    return ~F.array_contains(keys, "")


def _hashes(texts: str, name: str) -> dict[str, Column]:
    """Two hashes of an array of texts, 96 bits together, as columns called after name."""
    return {f"_{name}_long": F.xxhash64(texts), f"_{name}_int": F.hash(texts)}


def known_grains(staging: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each combination of eight present keys in staging or behind stored facts, once, as an array."""
    facts = tables["fact_labor_metrics"].select("location_id", "factory_id", "product_id").distinct()
    stored = facts.join(tables["dim_location"], "location_id").join(tables["dim_factory"], "factory_id").join(tables["dim_product"], "product_id")
    both = staging.select(_canonical_keys(FACT_KEY_FIELDS).alias("grain")).unionByName(
        stored.select(_canonical_keys(["factory_name", "product_type", *DIM_LOCATION_FIELDS]).alias("grain"))
    )
    return both.filter(_complete("grain")).distinct()


def rows_with_missing_keys(staging: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Staged rows that lack a key, with keys (canonical, '' if missing), matches (the known grains that
    have all keys of the row) and grain, which is the only one if there is one."""
    incomplete = staging.withColumn("keys", _canonical_keys(FACT_KEY_FIELDS)).filter(~_complete("keys"))
    has = F.transform("keys", lambda key: key != "")
    patterns = [row["has"] for row in incomplete.select(has.alias("has")).distinct().collect()]  # 255 at most
    if not patterns:
        return incomplete.withColumn("matches", F.lit(0).cast("long")).withColumn("grain", F.col("keys"))
    pattern = F.explode(F.array(*[F.array(*map(F.lit, p)) for p in patterns])).alias("pattern")
    # A grain is listed many times, so hashes stand for its texts until its row is found.
    grains = cut_lineage(known_grains(staging, tables).withColumns(_hashes("grain", "grain")))
    shown = F.zip_with("grain", "pattern", lambda key, there: F.when(there, key).otherwise(""))
    listed = grains.select("*", pattern).withColumn("shown", shown).withColumns(_hashes("shown", "keys"))
    one = [F.min(c).alias(c) for c in _hashes("grain", "grain")]
    found = listed.groupBy(*_hashes("shown", "keys")).agg(F.count(F.lit(1)).alias("matches"), *one)
    rows = incomplete.withColumns(_hashes("keys", "keys")).join(found, [*_hashes("keys", "keys")], "left")
    # Where several grains match, the least hashes may belong to different ones, and no grain is needed.
    rows = rows.join(grains, [*_hashes("grain", "grain")], "left").withColumn("matches", F.coalesce("matches", F.lit(0).cast("long")))
    return rows.select("keys", *staging.columns, "matches", F.when(F.col("matches") == 1, F.col("grain")).alias("grain"))


def filled_keys(rows: DataFrame) -> DataFrame:
    """Per row of rows_with_missing_keys its status and its keys, null where they stay missing."""
    status = F.when(F.col("matches") == 1, "filled").when(F.col("matches") == 0, "unknown").otherwise("ambiguous")
    keys = F.when(F.col("matches") == 1, F.col("grain")).otherwise(F.col("keys"))
    columns = [F.nullif(keys[i], F.lit("")).alias(name) for i, name in enumerate(FACT_KEY_FIELDS)]
    return rows.select("staging_id", status.alias("status"), "matches", *columns, "total_workers")


def completed_staging(staging: DataFrame, rows: DataFrame) -> DataFrame:
    """staging with the missing keys of rows_with_missing_keys put in; whatever was there stays as it is."""
    filled = {
        name: F.when((F.col("matches") == 1) & (F.col("keys")[i] == ""), F.col("grain")[i]).otherwise(F.col(name))
        for i, name in enumerate(FACT_KEY_FIELDS)
    }
    others = staging.filter(_complete(_canonical_keys(FACT_KEY_FIELDS)))
    return others.unionByName(rows.withColumns(filled).select(*staging.columns))


FILL_MISSING_KEYS_SQL = """
WITH staged AS (
  SELECT staging_id, total_workers, coalesce(upper(trim(factory_name, ' ')), '') AS k1, coalesce(lower(trim(product_type, ' ')), '') AS k2,
    coalesce(lower(trim(address, ' ')), '') AS k3, coalesce(upper(trim(split_part(city, '/', 1), ' ')), '') AS k4,
    coalesce(lower(trim(state, ' ')), '') AS k5, coalesce(trim(postal_code, ' '), '') AS k6,
    coalesce(upper(trim(country_region, ' ')), '') AS k7, coalesce(upper(trim(region, ' ')), '') AS k8
  FROM staging_imap
), known AS (
  SELECT k1, k2, k3, k4, k5, k6, k7, k8 FROM staged
  UNION
  SELECT upper(trim(factory_name, ' ')), lower(trim(product_type, ' ')), lower(trim(address, ' ')),
    upper(trim(split_part(city, '/', 1), ' ')), lower(trim(state, ' ')), trim(postal_code, ' '), upper(trim(country, ' ')), upper(trim(region, ' '))
  FROM fact_labor_metrics JOIN dim_location USING (location_id) JOIN dim_factory USING (factory_id) JOIN dim_product USING (product_id)
), whole AS (
  SELECT * FROM known WHERE k1 <> '' AND k2 <> '' AND k3 <> '' AND k4 <> '' AND k5 <> '' AND k6 <> '' AND k7 <> '' AND k8 <> ''
), counted AS (
  SELECT s.staging_id, count(w.k1) AS matches, min(w) AS w
  FROM staged s LEFT JOIN whole w ON s.k1 IN ('', w.k1) AND s.k2 IN ('', w.k2) AND s.k3 IN ('', w.k3) AND s.k4 IN ('', w.k4)
    AND s.k5 IN ('', w.k5) AND s.k6 IN ('', w.k6) AND s.k7 IN ('', w.k7) AND s.k8 IN ('', w.k8)
  WHERE '' IN (s.k1, s.k2, s.k3, s.k4, s.k5, s.k6, s.k7, s.k8) GROUP BY s.staging_id
)
SELECT staging_id, CASE matches WHEN 1 THEN 'filled' WHEN 0 THEN 'unknown' ELSE 'ambiguous' END AS status, matches,
  CASE WHEN matches = 1 THEN w.k1 ELSE nullif(k1, '') END AS factory_name, CASE WHEN matches = 1 THEN w.k2 ELSE nullif(k2, '') END AS product_type,
  CASE WHEN matches = 1 THEN w.k3 ELSE nullif(k3, '') END AS address, CASE WHEN matches = 1 THEN w.k4 ELSE nullif(k4, '') END AS city,
  CASE WHEN matches = 1 THEN w.k5 ELSE nullif(k5, '') END AS state, CASE WHEN matches = 1 THEN w.k6 ELSE nullif(k6, '') END AS postal_code,
  CASE WHEN matches = 1 THEN w.k7 ELSE nullif(k7, '') END AS country_region, CASE WHEN matches = 1 THEN w.k8 ELSE nullif(k8, '') END AS region,
  total_workers
FROM counted JOIN staged USING (staging_id)
"""
