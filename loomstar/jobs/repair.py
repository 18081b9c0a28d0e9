"""Jobs that find and merge duplicate dimension members, writing dimension and facts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstar.operators import repair
from loomstar.plans.warehouse import WarehouseStore, read_tables
from loomstar.session import cut_lineage, scratch_path
from loomstar.sources.tables import read_table, table_path

_DIMS = ["dim_factory", "dim_product", "dim_location"]


def _dims(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in _DIMS}


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_labor_metrics")


def canonical_id_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member mapped to the lowest id sharing its canonical key, per rule."""
    return repair.canonical_id_map(_dims(spark, base_dir))


def duplicate_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members a repair would absorb, with their survivor and group size."""
    return repair.duplicate_members(_dims(spark, base_dir))


def fact_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of facts that a repair would merge, per rule."""
    return repair.fact_collisions(_facts(spark, base_dir), _dims(spark, base_dir))


def rekeyed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts a repair moves to a survivor without merging, per rule."""
    return repair.rekeyed_facts(_facts(spark, base_dir), _dims(spark, base_dir))


def _merge_job(spark: SparkSession, base_dir: str, rule: repair.MergeRule, out_dir: str | None) -> DataFrame:
    dim = read_table(spark, base_dir, rule.table)
    facts = _facts(spark, base_dir)
    new_dim, new_facts = repair.merge_members(dim, facts, rule)
    store = WarehouseStore(spark, out_dir or scratch_path(spark, f"merge-{rule.dim_name}"), {
        rule.table: table_path(base_dir, rule.table),
        "fact_labor_metrics": table_path(base_dir, "fact_labor_metrics"),
    })
    written = store.commit({rule.table: new_dim, "fact_labor_metrics": new_facts})
    return written["fact_labor_metrics"]


def merge_factories(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts after merging factories equal under upper(trim(name)); dim_factory written with them."""
    return _merge_job(spark, base_dir, repair.FACTORY_RULE, out_dir)


def merge_locations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts after merging locations equal under the v3 rules; dim_location written with them."""
    return _merge_job(spark, base_dir, repair.LOCATION_V3_RULE, out_dir)


def merge_location_regions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts after merging locations equal under the v4 rules; dim_location written with them."""
    return _merge_job(spark, base_dir, repair.LOCATION_V4_RULE, out_dir)


def merge_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts after merging product types equal under lower(trim); dim_product written with them."""
    return _merge_job(spark, base_dir, repair.PRODUCT_RULE, out_dir)


def recanonicalize_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_factory with its attributes in canonical case."""
    return repair.recanonicalize_attributes(read_table(spark, base_dir, "dim_factory"))


def merged_factory_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_factory after merging: one survivor per canonical name."""
    return repair.merged_factory_members(read_table(spark, base_dir, "dim_factory"))


def repair_dimensions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four merges in order plus the attribute rewrite; every table written together."""
    names = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]
    store = WarehouseStore(spark, out_dir or scratch_path(spark, "repair"), {t: table_path(base_dir, t) for t in names})
    tables = read_tables(spark, store.paths())
    repaired = repair.repair_dimensions(tables, cut=cut_lineage)
    written = store.commit({t: repaired[t] for t in ["dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]})
    return written["fact_labor_metrics"]


def factory_member_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factory members that are probably one factory, as connected components."""
    from loomstar.operators.clusters import factory_member_clusters as clusters

    return clusters(read_table(spark, base_dir, "dim_factory"), read_table(spark, base_dir, "dim_location"), _facts(spark, base_dir))
