"""Staging reports now and loading them later.

Conformed rows wait in the staging table of a warehouse store until a load takes them. A report with
a value that the warehouse types reject is kept apart as a whole, with the reasons, and nothing of it
is staged. Staged rows, quarantined rows and the counts for each report enter the store in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.canonical import FACT_KEY_FIELDS
from loomstar.operators.conform import STAGING_COLUMNS, conform_rows, rejected_cells
from loomstar.operators.keys import assign_ordinals, max_id
from loomstar.plans.warehouse import PendingVersion
from loomstar.session import cut_lineage


def examined_rows(report_rows: DataFrame, numbers_only: bool = True) -> DataFrame:
    """Conformed rows with rejected, the cells that may not enter the warehouse, and whether their
    source is quarantined because any of its rows has one."""
    conformed = conform_rows(report_rows, ["source_id", "row_no"])
    rows = cut_lineage(conformed.select("source_id", "row_no", rejected_cells(numbers_only).alias("rejected"), *STAGING_COLUMNS))
    bad = rows.filter(F.size("rejected") > 0).select("source_id").distinct().withColumn("quarantined", F.lit(True))
    return rows.join(bad, "source_id", "left").withColumn("quarantined", F.coalesce("quarantined", F.lit(False)))


def staging_receipts(rows: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Per source of examined rows, and of sources: rows received, staged, quarantined, loadable and not.

    A staged row can be loaded if none of the eight texts that identify a fact is null.
    """
    staged = ~F.col("quarantined")
    whole = F.lit(True)
    for c in FACT_KEY_FIELDS:
        whole = whole & F.col(c).isNotNull()
    counts = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("received_rows"), F.count_if(staged).alias("staged_rows"),
        F.count_if(~staged).alias("quarantined_rows"), F.count_if(staged & whole).alias("loaded_rows"),
    )
    if sources is not None:
        counts = counts.join(sources.select("source_id").distinct(), "source_id", "full").fillna(0)
    return counts.withColumn("dropped_rows", F.col("staged_rows") - F.col("loaded_rows"))


def stage_reports(
    version: PendingVersion, report_rows: DataFrame, sources: DataFrame | None = None, numbers_only: bool = True
) -> dict[str, DataFrame]:
    """Append report rows to the staging table of version; returns the three tables as written.

    Staged rows get ids above the highest one that waits already, in order of source and row. Their
    files also tell source_id and row_no. With numbers_only, too long texts are no reason to quarantine.
    """
    return stage_examined(version, examined_rows(report_rows, numbers_only), sources)


def stage_examined(version: PendingVersion, rows: DataFrame, sources: DataFrame | None = None) -> dict[str, DataFrame]:
    """stage_reports for rows that examined_rows gave."""
    start = max_id(version.tables()["staging_imap"], "staging_id")
    keyed = assign_ordinals(rows.filter("NOT quarantined"), "staging_id", ["source_id", "row_no"], start)
    return {
        "staging_imap": version.append("staging_imap", keyed, notes=["source_id", "row_no"]),
        "quarantined_rows": version.append("quarantined_rows", rows.filter("quarantined")),
        "staging_receipts": version.append("staging_receipts", staging_receipts(rows, sources)),
    }
