"""Surrogate keys that are dense, deterministic and grow with each load.

A global row_number would run in one task. Instead new rows are spread over buckets by a hash
of their natural key, numbered inside each bucket in key order, and shifted by the row counts
of the buckets before them. Only one count per bucket reaches the driver. Because bucket and
order depend on the key alone, a recomputation gives every row the same id again. The rows are
checkpointed once before counting, so the plan that produced them (often joins and
aggregations over a whole import) runs once, not once for the counts and again for the ids.
Ids are not hashes: they are consecutive integers above the stored maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import cut_lineage


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest stored id, 0 for an empty table (one aggregate value to the driver)."""
    row = df.agg(F.max(id_col)).first()
    return int(row[0]) if row and row[0] is not None else 0


def assign_surrogate_keys(
    rows: DataFrame,
    id_col: str,
    order_cols: list[str],
    start_after: int,
    num_buckets: int | None = None,
) -> DataFrame:
    """Give every row an id start_after + 1, start_after + 2, ... (bucket by bucket, key order within).

    order_cols must identify a row; ties would make the numbering depend on arrival order.
    """
    spark = rows.sparkSession
    n = num_buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(n)).cast("int")
    bucketed = cut_lineage(rows.withColumn("_bucket", bucket))
    counts = sorted((r["_bucket"], r["count"]) for r in bucketed.groupBy("_bucket").count().collect())
    if not counts:
        return rows.withColumn(id_col, F.lit(None).cast("long"))
    offsets, running = [], start_after
    for b, cnt in counts:
        offsets.append((b, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets, "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (
        bucketed.join(F.broadcast(offset_df), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
        .drop("_bucket", "_offset")
    )


def assign_ordinals(rows: DataFrame, id_col: str, order_cols: list[str], start_after: int = 0) -> DataFrame:
    """Number rows start_after + 1, start_after + 2, ... in the global order of order_cols.

    Used where the number is an order, such as the sequence in which imports apply. Rows are
    range-partitioned on the order columns, so every partition holds a contiguous key range;
    each is numbered in order and shifted by the counts of the partitions before it. The
    ranged rows are checkpointed first, so a recomputation cannot move a row to another range.
    """
    spark = rows.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = cut_lineage(rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    counts = sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect())
    if not counts:
        return ranged.drop("_range").withColumn(id_col, F.lit(None).cast("long"))
    offsets, running = [], start_after
    for rng, cnt in counts:
        offsets.append((rng, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")
    w = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
        .drop("_range", "_offset")
    )
