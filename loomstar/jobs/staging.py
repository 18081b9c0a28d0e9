"""Jobs over the staging table and the dimensions: canonical text, candidates, measures, keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loomstar.operators import canonical, completion, facts, members, misspellings
from loomstar.plans.warehouse import WarehouseStore
from loomstar.session import cut_lineage, scratch_path
from loomstar.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def canonical_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row's text in the canonical form the warehouse stores."""
    return canonical.canonical_staging(_t(spark, base_dir, "staging_imap"))


def complete_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with all six location fields present, location canonicalized."""
    return canonical.complete_locations(_t(spark, base_dir, "staging_imap"))


def fact_eligible_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows carrying all eight fact keys, canonicalized, with raw measures."""
    return canonical.fact_eligible_rows(_t(spark, base_dir, "staging_imap"))


def dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows that cannot become facts, with the key fields they lack."""
    return canonical.dropped_rows(_t(spark, base_dir, "staging_imap"))


def distinct_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical locations, factory names and product types in staging."""
    return members.distinct_members(_t(spark, base_dir, "staging_imap"))


def first_factory_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One attribute tuple per canonical factory name, from its earliest staged row."""
    return members.first_factory_attributes(_t(spark, base_dir, "staging_imap"))


def new_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical members in staging that the dimensions do not hold yet."""
    return members.new_members(
        _t(spark, base_dir, "staging_imap"),
        _t(spark, base_dir, "dim_location"),
        _t(spark, base_dir, "dim_factory"),
        _t(spark, base_dir, "dim_product"),
    )


def snapshot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures per canonical grain of the staged snapshot."""
    return facts.snapshot_measures(_t(spark, base_dir, "staging_imap"))


def star_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible staged rows with the ids of the existing members their text names."""
    return facts.star_key_lookup(
        _t(spark, base_dir, "staging_imap"),
        _t(spark, base_dir, "dim_location"),
        _t(spark, base_dir, "dim_factory"),
        _t(spark, base_dir, "dim_product"),
    )


def partial_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows matched to stored locations on raw address and city only."""
    return facts.partial_key_lookup(_t(spark, base_dir, "staging_imap"), _t(spark, base_dir, "dim_location"))


def row_headcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and migrant headcounts per staged row, rounded per row."""
    return facts.row_headcounts(_t(spark, base_dir, "staging_imap"))


def load_dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_location after adding staging's new complete canonical locations."""
    return members.load_dim_location(_t(spark, base_dir, "staging_imap"), _t(spark, base_dir, "dim_location"))


def load_dim_factory(spark: SparkSession, base_dir: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """dim_factory after adding staging's new canonical factories."""
    return members.load_dim_factory(_t(spark, base_dir, "staging_imap"), _t(spark, base_dir, "dim_factory"), load_time=load_time)


def load_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_product after adding staging's new canonical product types."""
    return members.load_dim_product(_t(spark, base_dir, "staging_imap"), _t(spark, base_dir, "dim_product"))


def suspect_new_factories(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    """Staged factory names that are probably misspellings of stored ones and would become new members."""
    return misspellings.suspect_new_factories(_t(spark, base_dir, "staging_imap"), _t(spark, base_dir, "dim_factory"), max_distance)


def fill_missing_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete staged rows that lack a key of a fact, where only one known grain fits the keys they have.

    Writes the completed rows back to the staging table of the store in out_dir; returns every row that
    lacked a key, with what became of it.
    """
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "completed"), base_dir)
    version = store.begin()
    tables = version.tables()
    rows = cut_lineage(completion.rows_with_missing_keys(tables["staging_imap"], tables))
    version.put("staging_imap", completion.completed_staging(tables["staging_imap"], rows))
    version.commit()
    return completion.filled_keys(rows)
