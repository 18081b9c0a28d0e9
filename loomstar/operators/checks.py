"""Integrity checks. Parquet enforces no constraints, so each constraint of the warehouse
schema is a query returning the rows that break it. A load runs them before it commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.canonical import DIM_LOCATION_FIELDS, GRAIN_IDS

# (table, id column) for every table's primary key.
PRIMARY_KEYS = [
    ("staging_imap", "staging_id"),
    ("dim_time", "time_id"),
    ("dim_location", "location_id"),
    ("dim_factory", "factory_id"),
    ("dim_product", "product_id"),
    ("fact_labor_metrics", "fact_id"),
]
# (table, key columns) for the unique keys besides ids.
UNIQUE_KEYS = [
    ("dim_time", ["date"]),
    ("dim_factory", ["factory_name"]),
    ("dim_product", ["product_type"]),
    ("dim_location", DIM_LOCATION_FIELDS),
    ("fact_labor_metrics", GRAIN_IDS),
]
# fact column -> (dimension, id column)
FOREIGN_KEYS = {
    "time_id": ("dim_time", "time_id"),
    "location_id": ("dim_location", "location_id"),
    "factory_id": ("dim_factory", "factory_id"),
    "product_id": ("dim_product", "product_id"),
}
# Columns declared NOT NULL, per table (ids included).
NOT_NULL = {
    "dim_time": ["time_id", "date", "month", "month_name", "quarter", "year"],
    "dim_location": ["location_id"] + DIM_LOCATION_FIELDS,
    "dim_factory": ["factory_id", "factory_name", "created_at"],
    "dim_product": ["product_id"],
    "fact_labor_metrics": ["fact_id"],
}
# Character limits of the varchar columns.
LENGTH_LIMITS = {
    "dim_location": {"address": 255, "city": 100, "state": 100, "country": 100, "postal_code": 50, "region": 50},
    "dim_product": {"product_type": 100},
    "dim_time": {"month_name": 20},
}
ID_COLUMNS = dict(PRIMARY_KEYS)


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, key_value, row_count) for key values held by several rows."""
    out = None
    keys = [(t, [c]) for t, c in PRIMARY_KEYS] + UNIQUE_KEYS
    for table, cols in keys:
        if table not in tables:
            continue
        part = (
            tables[table]
            .dropna(subset=cols)
            .groupBy(*cols)
            .count()
            .filter(F.col("count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                _key_text(cols).alias("key_value"),
                F.col("count").alias("row_count"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(fact_id, column_name, missing_id) for non-NULL fact keys with no member."""
    facts = tables["fact_labor_metrics"]
    out = None
    for col, (dim, id_col) in FOREIGN_KEYS.items():
        members = tables[dim].select(F.col(id_col).alias(col)).filter(F.col(col).isNotNull())
        part = (
            facts.filter(F.col(col).isNotNull())
            .join(members, col, "left_anti")
            .select("fact_id", F.lit(col).alias("column_name"), F.col(col).alias("missing_id"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and check, as the database constraints would reject them.

    For a repeated key the first row (lowest id) stands and the others are reported; a
    repeated id is reported once.
    """
    parts = []
    for table, id_col in PRIMARY_KEYS:
        if table == "staging_imap" or table not in tables:
            continue
        parts.append(
            tables[table]
            .filter(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .count()
            .filter(F.col("count") > 1)
            .select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"), F.lit(id_col).alias("column_name"),
                F.col(id_col).cast("long").alias("row_id"),
                F.concat(F.lit("id held by "), F.col("count").cast("string"), F.lit(" rows")).alias("detail"),
            )
        )
    for table, cols in UNIQUE_KEYS:
        id_col = ID_COLUMNS[table]
        w = Window.partitionBy(*cols).orderBy(F.col(id_col).asc_nulls_last())
        parts.append(
            tables[table]
            .dropna(subset=cols)
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_first", F.first(id_col).over(w))
            .filter(F.col("_rn") > 1)
            .select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"), F.lit(",".join(cols)).alias("column_name"),
                F.col(id_col).cast("long").alias("row_id"),
                F.concat(F.lit("duplicates "), F.coalesce(F.col("_first").cast("string"), F.lit("NULL")), F.lit(": "), _key_text(cols)).alias("detail"),
            )
        )
    facts = tables["fact_labor_metrics"]
    for col, (dim, id_col) in FOREIGN_KEYS.items():
        members = tables[dim].select(F.col(id_col).alias(col)).filter(F.col(col).isNotNull())
        parts.append(
            facts.filter(F.col(col).isNotNull())
            .join(members, col, "left_anti")
            .select(
                F.lit("fact_labor_metrics").alias("table_name"), F.lit("foreign_key").alias("check_name"),
                F.lit(col).alias("column_name"), F.col("fact_id").cast("long").alias("row_id"),
                F.concat(F.lit(f"no {dim} row with {id_col} "), F.col(col).cast("string")).alias("detail"),
            )
        )
    for table, cols in NOT_NULL.items():
        id_col = ID_COLUMNS[table]
        for c in cols:
            parts.append(
                tables[table]
                .filter(F.col(c).isNull())
                .select(
                    F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                    F.col(id_col).cast("long").alias("row_id"), F.lit(f"{c} is NULL").alias("detail"),
                )
            )
    for table, limits in LENGTH_LIMITS.items():
        id_col = ID_COLUMNS[table]
        for c, limit in limits.items():
            parts.append(
                tables[table]
                .filter(F.length(F.col(c)) > limit)
                .select(
                    F.lit(table).alias("table_name"), F.lit("length").alias("check_name"), F.lit(c).alias("column_name"),
                    F.col(id_col).cast("long").alias("row_id"),
                    F.concat(F.lit(f"{c} has "), F.length(F.col(c)).cast("string"), F.lit(f" characters, limit {limit}")).alias("detail"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_UNIQUE_PARTS = []
for _t, _c in [(t, [c]) for t, c in PRIMARY_KEYS] + UNIQUE_KEYS:
    _cols = ", ".join(_c)
    _notnull = " AND ".join(f"{c} IS NOT NULL" for c in _c)
    _text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in _c)
    _UNIQUE_PARTS.append(
        f"SELECT '{_t}' AS table_name, '{','.join(_c)}' AS key_columns, {_text} AS key_value, count(*) AS row_count "
        f"FROM {_t} WHERE {_notnull} GROUP BY {_cols} HAVING count(*) > 1"
    )
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_UNIQUE_PARTS)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.fact_id, '{col}' AS column_name, f.{col} AS missing_id FROM fact_labor_metrics f "
    f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{id_col} = f.{col})"
    for col, (dim, id_col) in FOREIGN_KEYS.items()
)
