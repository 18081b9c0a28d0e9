"""Warehouse load jobs: one import, a fact upsert, time-key lookups and the one-off bootstrap."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators.checks import LENGTH_LIMITS
from loomstar.operators.facts import keyed_grain_measures, snapshot_measures, upserted_dates
from loomstar.plans import bootstrap
from loomstar.plans.imports import DEFAULT_IMPORT_DATE, facts_with_member_text, load_staged, process_import as _process_import
from loomstar.plans.staging import stage_reports
from loomstar.plans.warehouse import WarehouseStore, create_tables
from loomstar.session import scratch_path
from loomstar.sources.tables import read_table, table_path

_STAR = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics"]


class LoadRejected(RuntimeError):
    """A load whose new rows break a column limit; nothing was written."""


def new_member_violations(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame | None:
    """Rows added by a load that break a length limit (keys are unique by construction)."""
    found = None
    for table, limits in LENGTH_LIMITS.items():
        id_col = {"dim_location": "location_id", "dim_product": "product_id", "dim_time": "time_id"}[table]
        added = after[table].join(before[table].select(id_col), id_col, "left_anti")
        cond = F.lit(False)
        for c, limit in limits.items():
            cond = cond | (F.length(F.col(c)) > limit)
        bad = added.filter(cond).select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"))
        found = bad if found is None else found.unionByName(bad)
    return found


def process_import(
    spark: SparkSession,
    base_dir: str,
    p_date: _dt.date = DEFAULT_IMPORT_DATE,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load everything staged as the snapshot of p_date and return that date's facts by member text.

    The new warehouse version (dimensions, facts and an emptied staging table) is committed
    as one version. With strict=True a load whose new members break a column limit is
    rejected and nothing is written, as a database with varchar limits would do.
    """
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "warehouse"), base_dir)
    pending = store.begin()
    before = pending.tables()
    after = _process_import(before, p_date, version=pending)
    if strict:
        bad = new_member_violations(before, after)
        if bad is not None and bad.limit(1).count() > 0:
            raise LoadRejected(f"load of {p_date} rejected: new members exceed column limits")
    written = pending.commit()
    return facts_with_member_text(written, p_date).drop("time_date")


def load_staged_reports(
    spark: SparkSession, base_dir: str, p_date: _dt.date = DEFAULT_IMPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Stage all reports behind the rows already waiting, then load everything staged as the snapshot
    of p_date; returns that date's facts by member text.

    Staging and loading are two commits. The load empties staging of exactly the rows it read.
    """
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "warehouse"), base_dir)
    version = store.begin()
    stage_reports(version, read_table(spark, base_dir, "report_rows"), read_table(spark, base_dir, "report_sources"))
    version.commit()
    return facts_with_member_text(load_staged(store, p_date), p_date).drop("time_date")


def warehouse_init(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop the six warehouse tables and create them empty, ready for a load.

    Returns per table its columns, those that may not be null, and how many rows were dropped. The
    tables in base_dir are what the store in out_dir shows until then; their files stay.
    """
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "warehouse"), base_dir)
    dropped = {name: table.count() for name, table in store.tables().items()}
    create_tables(store)
    created = [(name, store.declared(name), rows) for name, rows in dropped.items()]
    return spark.createDataFrame(
        [(name, schema.names, [f.name for f in schema if not f.nullable], rows) for name, schema, rows in created],
        "table_name string, column_names array<string>, required_columns array<string>, rows_dropped bigint",
    )


def upsert_facts(
    spark: SparkSession, base_dir: str, p_date: _dt.date = DEFAULT_IMPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Upsert staging's aggregated facts for p_date into the fact table using existing members only."""
    t = {n: read_table(spark, base_dir, n) for n in _STAR + ["staging_imap"]}
    if t["dim_time"].filter(F.col("date") == F.lit(p_date)).limit(1).count() == 0:
        raise ValueError(f"{p_date} is not in dim_time")
    grains = snapshot_measures(t["staging_imap"]).withColumn("time_date", F.lit(p_date))
    new_facts = keyed_grain_measures(grains, t["dim_time"], t["dim_location"], t["dim_factory"], t["dim_product"])
    store = WarehouseStore(spark, out_dir or scratch_path(spark, "upsert"), {"fact_labor_metrics": table_path(base_dir, "fact_labor_metrics")})
    pending = store.begin()
    pending.put("fact_labor_metrics", *upserted_dates(t["fact_labor_metrics"], new_facts))
    return pending.commit()["fact_labor_metrics"]


def month_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time id of each (year, month), NULL where the month is ambiguous."""
    return bootstrap.month_key_lookup(read_table(spark, base_dir, "dim_time"))


def bootstrap_load(
    spark: SparkSession, base_dir: str, snapshot: _dt.date = bootstrap.BOOTSTRAP_DATE, out_dir: str | None = None
) -> DataFrame:
    """The one-off first load of staging into an empty warehouse; returns its facts."""
    tables = bootstrap.bootstrap_load(read_table(spark, base_dir, "staging_imap"), snapshot)
    store = WarehouseStore(spark, out_dir or scratch_path(spark, "bootstrap"), {})
    return store.commit(tables)["fact_labor_metrics"]

