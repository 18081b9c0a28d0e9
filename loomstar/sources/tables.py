"""Table schemas and readers for the report tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The tables of the warehouse. NOT NULL marks what every row must have.
WAREHOUSE_TABLES = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics", "staging_imap"]

SCHEMAS = {
    "staging_imap": (
        "staging_id BIGINT NOT NULL, factory_name STRING, factory_type STRING, product_type STRING, brand STRING, "
        "event STRING, supplier_group STRING, address STRING, city STRING, state STRING, postal_code STRING, "
        "country_region STRING, region STRING, total_workers INT, line_workers INT, "
        "pct_female DECIMAL(5,2), pct_migrant DECIMAL(5,2)"
    ),
    "dim_factory": (
        "factory_id BIGINT NOT NULL, factory_name STRING NOT NULL, factory_type STRING, supplier_group STRING, "
        "brand STRING, event STRING, created_at TIMESTAMP NOT NULL"
    ),
    "dim_location": (
        "location_id BIGINT NOT NULL, address STRING NOT NULL, city STRING NOT NULL, state STRING NOT NULL, "
        "postal_code STRING NOT NULL, country STRING NOT NULL, region STRING NOT NULL"
    ),
    "dim_product": "product_id BIGINT NOT NULL, product_type STRING",
    "dim_time": (
        "time_id BIGINT NOT NULL, date DATE NOT NULL, month INT NOT NULL, month_name STRING NOT NULL, "
        "quarter INT NOT NULL, year INT NOT NULL"
    ),
    "fact_labor_metrics": (
        "fact_id BIGINT NOT NULL, time_id BIGINT, location_id BIGINT, factory_id BIGINT, product_id BIGINT, "
        "total_workers INT, line_workers INT, female_workers_count INT, migrant_workers_count INT"
    ),
    "loaded_imports": "job STRING, import_key STRING",
    "staging_receipts": (
        "source_id STRING, received_rows BIGINT, staged_rows BIGINT, quarantined_rows BIGINT, loaded_rows BIGINT, "
        "dropped_rows BIGINT"
    ),
    "report_sources": "source_id STRING, file_name STRING, title STRING, request_date STRING, received_at TIMESTAMP",
    "report_rows": "source_id STRING, row_no BIGINT, title STRING, cells ARRAY<STRUCT<header: STRING, value: STRING>>",
    "report_workbooks": "source_id STRING, content BINARY, request_date STRING",
    "report_payloads": "filename STRING, type STRING, size BIGINT, data STRING, timeDate STRING",
}


# Rows of reports that may not be staged, as conformed, with what is wrong in them.
SCHEMAS["quarantined_rows"] = "source_id STRING, row_no BIGINT, rejected ARRAY<STRUCT<column_name: STRING, reason: STRING>>, " + SCHEMAS[
    "staging_imap"
].removeprefix("staging_id BIGINT NOT NULL, ")


def column_names(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding <name>.parquet files."""
    return spark.read.parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
