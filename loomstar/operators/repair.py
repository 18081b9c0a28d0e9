"""Dimension repair: merge members that differ only in case or format, and re-key their facts.

One reusable job, merge_members, configured per dimension by a canonical key. The lowest id
sharing a key survives with its own attributes. Facts are pointed at the survivor; facts that
then share all four keys (NULL equal to NULL) merge into one when at least one of them moved,
summing measures with NULL as 0 and keeping the fact already on canonical members, else the
lowest fact_id. Any number of duplicates merge at once, so the job is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.canonical import FACTORY_ATTRIBUTES, GRAIN_IDS, MEASURES
from loomstar.operators.facts import FACT_COLUMNS


def _city_key(c: Column) -> Column:
    return F.upper(F.trim(F.substring_index(c, "/", 1)))


def _location_key(region_upper: bool) -> dict[str, Column]:
    return {
        "address": F.lower(F.trim(F.col("address"))),
        "city": _city_key(F.col("city")),
        "state": F.lower(F.trim(F.col("state"))),
        "postal_code": F.trim(F.col("postal_code")),
        "country": F.upper(F.trim(F.col("country"))),
        "region": F.upper(F.trim(F.col("region"))) if region_upper else F.trim(F.col("region")),
    }


@dataclass(frozen=True)
class MergeRule:
    """How one dimension is repaired: its table, id, canonical key and eligibility."""

    dim_name: str
    table: str
    id_col: str
    key: Callable[[], dict[str, Column]]
    eligible: Callable[[], Column] | None = None

    def key_columns(self) -> dict[str, Column]:
        return self.key()


FACTORY_RULE = MergeRule(
    "factory", "dim_factory", "factory_id", lambda: {"factory_name": F.upper(F.trim(F.col("factory_name")))}
)
PRODUCT_RULE = MergeRule(
    "product",
    "dim_product",
    "product_id",
    lambda: {"product_type": F.lower(F.trim(F.col("product_type")))},
    lambda: F.col("product_type").isNotNull() & (F.trim(F.col("product_type")) != F.lit("")),
)
LOCATION_V3_RULE = MergeRule("location_v3", "dim_location", "location_id", lambda: _location_key(False))
LOCATION_V4_RULE = MergeRule("location_v4", "dim_location", "location_id", lambda: _location_key(True))
RULES_BY_NAME = {r.dim_name: r for r in (FACTORY_RULE, PRODUCT_RULE, LOCATION_V3_RULE, LOCATION_V4_RULE)}


def canonical_ids(dim: DataFrame, rule: MergeRule) -> DataFrame:
    """(member_id, canonical_id, group_size) for every eligible member.

    A window over the canonical key: one shuffle of the dimension, no join back. Groups are
    the spellings of one member, so they stay small even for a hot factory.
    """
    key = rule.key_columns()
    rows = dim
    if rule.eligible is not None:
        rows = rows.filter(rule.eligible())
    keyed = rows.select(F.col(rule.id_col).alias("member_id"), *[v.alias(f"_k_{k}") for k, v in key.items()])
    w = Window.partitionBy(*[f"_k_{k}" for k in key])
    return keyed.select(
        "member_id",
        F.min("member_id").over(w).alias("canonical_id"),
        F.count(F.lit(1)).over(w).alias("group_size"),
    )


def canonical_id_map(dims: dict[str, DataFrame], rules=(FACTORY_RULE, PRODUCT_RULE, LOCATION_V3_RULE, LOCATION_V4_RULE)) -> DataFrame:
    """Every member's lowest same-key id, per rule, tagged with the rule's name."""
    out = None
    for rule in rules:
        part = canonical_ids(dims[rule.table], rule).select(
            F.lit(rule.dim_name).alias("dim_name"), "member_id", "canonical_id"
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_members(dims: dict[str, DataFrame], rules=(FACTORY_RULE, PRODUCT_RULE, LOCATION_V3_RULE, LOCATION_V4_RULE)) -> DataFrame:
    """Members a repair would absorb into a lower id with the same canonical key."""
    out = None
    for rule in rules:
        part = (
            canonical_ids(dims[rule.table], rule)
            .filter(F.col("member_id") != F.col("canonical_id"))
            .select(F.lit(rule.dim_name).alias("dim_name"), "member_id", "canonical_id", "group_size")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _fk(rule: MergeRule) -> str:
    return rule.id_col


def _moved_facts(facts: DataFrame, dim: DataFrame, rule: MergeRule) -> DataFrame:
    """Facts whose key of this dimension is a duplicate member, with the survivor's id."""
    dups = canonical_ids(dim, rule).filter(F.col("member_id") != F.col("canonical_id"))
    return facts.join(
        dups.select(F.col("member_id").alias(_fk(rule)), F.col("canonical_id").alias("_new_id")), _fk(rule), "inner"
    )


def _other_keys(rule: MergeRule) -> list[str]:
    return [k for k in GRAIN_IDS if k != _fk(rule)]


def _collision_pairs(facts: DataFrame, dim: DataFrame, rule: MergeRule) -> DataFrame:
    moved = _moved_facts(facts, dim, rule).select(
        F.col("fact_id").alias("source_fact_id"), F.col(_fk(rule)).alias("old_id"), "_new_id", *_other_keys(rule)
    )
    targets = facts.select(
        F.col("fact_id").alias("target_fact_id"), F.col(_fk(rule)).alias("_t_id"), *[F.col(k).alias(f"_t_{k}") for k in _other_keys(rule)]
    )
    cond = F.col("_new_id") == F.col("_t_id")
    for k in _other_keys(rule):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    return moved, targets, cond


def fact_collisions(facts: DataFrame, dims: dict[str, DataFrame], rules=(FACTORY_RULE, PRODUCT_RULE, LOCATION_V3_RULE, LOCATION_V4_RULE)) -> DataFrame:
    """(dim_name, source_fact_id, target_fact_id): a fact on a duplicate member and a fact on its
    survivor at the same grain, NULL keys matching each other."""
    out = None
    for rule in rules:
        moved, targets, cond = _collision_pairs(facts, dims[rule.table], rule)
        part = moved.join(targets, cond, "inner").select(
            F.lit(rule.dim_name).alias("dim_name"), "source_fact_id", "target_fact_id"
        )
        out = part if out is None else out.unionByName(part)
    return out


def rekeyed_facts(facts: DataFrame, dims: dict[str, DataFrame], rules=(FACTORY_RULE, PRODUCT_RULE, LOCATION_V3_RULE, LOCATION_V4_RULE)) -> DataFrame:
    """Facts on duplicate members that move to the survivor without colliding."""
    out = None
    for rule in rules:
        moved, targets, cond = _collision_pairs(facts, dims[rule.table], rule)
        part = moved.join(targets, cond, "left_anti").select(
            F.lit(rule.dim_name).alias("dim_name"),
            F.col("source_fact_id").alias("fact_id"),
            "old_id",
            F.col("_new_id").alias("new_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def merge_facts(facts: DataFrame, dim: DataFrame, rule: MergeRule) -> DataFrame:
    """The fact table after pointing every key of this dimension at its survivor and merging.

    One shuffle: a window over the grain finds groups holding a moved fact; the merge then
    aggregates within the same partitioning.
    """
    dups = canonical_ids(dim, rule).filter(F.col("member_id") != F.col("canonical_id"))
    fk = _fk(rule)
    rekeyed = (
        facts.join(dups.select(F.col("member_id").alias(fk), F.col("canonical_id").alias("_new_id")), fk, "left")
        .withColumn("_moved", F.col("_new_id").isNotNull())
        .withColumn(fk, F.coalesce(F.col("_new_id"), F.col(fk)))
        .drop("_new_id")
    )
    w = Window.partitionBy(*GRAIN_IDS)
    marked = rekeyed.withColumn("_group_moved", F.max(F.col("_moved").cast("int")).over(w)).withColumn(
        "_group_size", F.count(F.lit(1)).over(w)
    )
    merging = F.col("_group_moved") == 1
    plain = marked.filter(~merging | (F.col("_group_size") == 1)).select(*FACT_COLUMNS)
    merged = (
        marked.filter(merging & (F.col("_group_size") > 1))
        .groupBy(*GRAIN_IDS)
        .agg(
            F.min_by("fact_id", F.struct(F.col("_moved"), F.col("fact_id"))).alias("fact_id"),
            *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("int").alias(m) for m in MEASURES],
        )
        .select(*FACT_COLUMNS)
    )
    return plain.unionByName(merged)


def merged_dimension(dim: DataFrame, rule: MergeRule) -> DataFrame:
    """The dimension after a merge: absorbed members deleted, survivors rewritten to the key."""
    ids = canonical_ids(dim, rule)
    absorbed = ids.filter(F.col("member_id") != F.col("canonical_id")).select(F.col("member_id").alias(rule.id_col))
    kept = dim.join(absorbed, rule.id_col, "left_anti")
    key = rule.key_columns()
    rewrites = {}
    for col_name, expr in key.items():
        if rule.eligible is not None:
            expr = F.when(F.col(col_name).isNotNull(), expr).otherwise(F.col(col_name))
        rewrites[col_name] = expr
    return kept.withColumns(rewrites).select(*dim.columns)


def merge_members(dim: DataFrame, facts: DataFrame, rule: MergeRule) -> tuple[DataFrame, DataFrame]:
    """(dimension, facts) after merging equal members of one dimension."""
    return merged_dimension(dim, rule), merge_facts(facts, dim, rule)


def recanonicalize_attributes(dim_factory: DataFrame) -> DataFrame:
    """Stored factory attributes in canonical case; no rows merge."""
    rewrites = {a: F.upper(F.nullif(F.trim(F.col(a)), F.lit(""))) for a in FACTORY_ATTRIBUTES if a != "event"}
    rewrites["event"] = F.lower(F.nullif(F.trim(F.col("event")), F.lit("")))
    return dim_factory.withColumns(rewrites)


def merged_factory_members(dim_factory: DataFrame) -> DataFrame:
    """One survivor per canonical factory name, with its own stored attributes."""
    ids = canonical_ids(dim_factory, FACTORY_RULE).filter(F.col("member_id") == F.col("canonical_id"))
    return (
        dim_factory.join(ids.select(F.col("member_id").alias("factory_id")), "factory_id", "left_semi")
        .withColumn("factory_name", F.upper(F.trim(F.col("factory_name"))))
        .select("factory_id", "factory_name", *FACTORY_ATTRIBUTES, "created_at")
    )


REPAIR_ORDER = (FACTORY_RULE, LOCATION_V3_RULE, PRODUCT_RULE, LOCATION_V4_RULE)


def repair_dimensions(tables: dict[str, DataFrame], cut=None) -> dict[str, DataFrame]:
    """Factories, locations (v3), products, locations (v4), then factory attributes rewritten.

    cut, when given, materializes the tables between passes so each pass starts from a short
    plan.
    """
    out = dict(tables)
    for rule in REPAIR_ORDER:
        dim, facts = merge_members(out[rule.table], out["fact_labor_metrics"], rule)
        if cut is not None:
            dim, facts = cut(dim), cut(facts)
        out[rule.table], out["fact_labor_metrics"] = dim, facts
    out["dim_factory"] = recanonicalize_attributes(out["dim_factory"])
    return out


_LOC_V3 = "lower(trim(address, ' ')), upper(trim(split_part(city, '/', 1), ' ')), lower(trim(state, ' ')), trim(postal_code, ' '), upper(trim(country, ' ')), trim(region, ' ')"
_LOC_V4 = "lower(trim(address, ' ')), upper(trim(split_part(city, '/', 1), ' ')), lower(trim(state, ' ')), trim(postal_code, ' '), upper(trim(country, ' ')), upper(trim(region, ' '))"

_ID_MAPS_SQL = f"""
ids AS (
  SELECT 'factory' AS dim_name, factory_id AS member_id, min(factory_id) OVER (PARTITION BY upper(trim(factory_name, ' '))) AS canonical_id,
    count(*) OVER (PARTITION BY upper(trim(factory_name, ' '))) AS group_size FROM dim_factory
  UNION ALL
  SELECT 'product', product_id, min(product_id) OVER (PARTITION BY lower(trim(product_type, ' '))),
    count(*) OVER (PARTITION BY lower(trim(product_type, ' ')))
  FROM dim_product WHERE product_type IS NOT NULL AND trim(product_type, ' ') <> ''
  UNION ALL
  SELECT 'location_v3', location_id, min(location_id) OVER (PARTITION BY {_LOC_V3}), count(*) OVER (PARTITION BY {_LOC_V3}) FROM dim_location
  UNION ALL
  SELECT 'location_v4', location_id, min(location_id) OVER (PARTITION BY {_LOC_V4}), count(*) OVER (PARTITION BY {_LOC_V4}) FROM dim_location
)"""

CANONICAL_ID_MAP_SQL = f"WITH {_ID_MAPS_SQL} SELECT dim_name, member_id, canonical_id FROM ids"

DUPLICATE_MEMBERS_SQL = f"WITH {_ID_MAPS_SQL} SELECT dim_name, member_id, canonical_id, group_size FROM ids WHERE member_id <> canonical_id"

_MOVED_SQL = f"""WITH {_ID_MAPS_SQL},
dups AS (SELECT * FROM ids WHERE member_id <> canonical_id),
moved AS (
  SELECT d.dim_name, f.fact_id, d.member_id AS old_id, d.canonical_id AS new_id, f.time_id, f.location_id, f.factory_id, f.product_id
  FROM fact_labor_metrics f JOIN dups d ON d.dim_name = 'factory' AND f.factory_id = d.member_id
  UNION ALL
  SELECT d.dim_name, f.fact_id, d.member_id, d.canonical_id, f.time_id, f.location_id, f.factory_id, f.product_id
  FROM fact_labor_metrics f JOIN dups d ON d.dim_name = 'product' AND f.product_id = d.member_id
  UNION ALL
  SELECT d.dim_name, f.fact_id, d.member_id, d.canonical_id, f.time_id, f.location_id, f.factory_id, f.product_id
  FROM fact_labor_metrics f JOIN dups d ON d.dim_name IN ('location_v3', 'location_v4') AND f.location_id = d.member_id
),
pairs AS (
  SELECT m.dim_name, m.fact_id AS source_fact_id, t.fact_id AS target_fact_id, m.old_id, m.new_id
  FROM moved m JOIN fact_labor_metrics t ON t.time_id IS NOT DISTINCT FROM m.time_id
    AND (CASE WHEN m.dim_name = 'factory' THEN t.factory_id = m.new_id ELSE t.factory_id IS NOT DISTINCT FROM m.factory_id END)
    AND (CASE WHEN m.dim_name = 'product' THEN t.product_id = m.new_id ELSE t.product_id IS NOT DISTINCT FROM m.product_id END)
    AND (CASE WHEN m.dim_name LIKE 'location%' THEN t.location_id = m.new_id ELSE t.location_id IS NOT DISTINCT FROM m.location_id END)
)"""

FACT_COLLISIONS_SQL = _MOVED_SQL + " SELECT dim_name, source_fact_id, target_fact_id FROM pairs"

REKEYED_FACTS_SQL = _MOVED_SQL + """
SELECT m.dim_name, m.fact_id, m.old_id, m.new_id FROM moved m
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.dim_name = m.dim_name AND p.source_fact_id = m.fact_id)"""

RECANONICALIZE_ATTRIBUTES_SQL = """
SELECT factory_id, factory_name, upper(nullif(trim(factory_type, ' '), '')) AS factory_type,
  upper(nullif(trim(supplier_group, ' '), '')) AS supplier_group, upper(nullif(trim(brand, ' '), '')) AS brand,
  lower(nullif(trim(event, ' '), '')) AS event, created_at
FROM dim_factory
"""

MERGED_FACTORY_MEMBERS_SQL = """
SELECT factory_id, upper(trim(factory_name, ' ')) AS factory_name, factory_type, supplier_group, brand, event, created_at
FROM dim_factory f
WHERE factory_id = (SELECT min(g.factory_id) FROM dim_factory g WHERE upper(trim(g.factory_name, ' ')) = upper(trim(f.factory_name, ' ')))
"""


def _merge_sql(id_col: str, fk_table: str, key_sql: str, where: str = "") -> str:
    return f"""
WITH ids AS (
  SELECT {id_col} AS member_id, min({id_col}) OVER (PARTITION BY {key_sql}) AS canonical_id FROM {fk_table} {where}
),
r AS (
  SELECT f.fact_id, f.time_id, f.location_id, f.factory_id, f.product_id,
    f.total_workers, f.line_workers, f.female_workers_count, f.migrant_workers_count,
    ids.member_id IS NOT NULL AND ids.member_id <> ids.canonical_id AS moved,
    CASE WHEN ids.member_id IS NOT NULL THEN ids.canonical_id ELSE f.{id_col} END AS new_key
  FROM fact_labor_metrics f LEFT JOIN ids ON f.{id_col} = ids.member_id
),
g AS (
  SELECT *, max(moved::INT) OVER w AS gm, count(*) OVER w AS gs
  FROM (SELECT * EXCLUDE ({id_col}, new_key), new_key AS {id_col} FROM r)
  WINDOW w AS (PARTITION BY time_id, location_id, factory_id, product_id)
)
SELECT fact_id, time_id, location_id, factory_id, product_id, total_workers, line_workers, female_workers_count, migrant_workers_count
FROM g WHERE gm = 0 OR gs = 1
UNION ALL
SELECT arg_min(fact_id, (moved::INT, fact_id)), time_id, location_id, factory_id, product_id,
  CAST(sum(coalesce(total_workers, 0)) AS INTEGER), CAST(sum(coalesce(line_workers, 0)) AS INTEGER),
  CAST(sum(coalesce(female_workers_count, 0)) AS INTEGER), CAST(sum(coalesce(migrant_workers_count, 0)) AS INTEGER)
FROM g WHERE gm = 1 AND gs > 1
GROUP BY time_id, location_id, factory_id, product_id
"""


MERGE_FACTORIES_SQL = _merge_sql("factory_id", "dim_factory", "upper(trim(factory_name, ' '))")
MERGE_LOCATIONS_SQL = _merge_sql("location_id", "dim_location", _LOC_V3)
MERGE_LOCATION_REGIONS_SQL = _merge_sql("location_id", "dim_location", _LOC_V4)
MERGE_PRODUCTS_SQL = _merge_sql(
    "product_id", "dim_product", "lower(trim(product_type, ' '))", "WHERE product_type IS NOT NULL AND trim(product_type, ' ') <> ''"
)
