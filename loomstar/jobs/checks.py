"""Integrity check jobs over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstar.operators import checks
from loomstar.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in names}


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    names = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics", "staging_imap"]
    return checks.check_unique(_tables(spark, base_dir, names))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys pointing at no dimension member."""
    names = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]
    return checks.check_foreign_keys(_tables(spark, base_dir, names))


def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key, reference, not-null and length violation in the warehouse tables."""
    names = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]
    return checks.integrity_audit(_tables(spark, base_dir, names))
