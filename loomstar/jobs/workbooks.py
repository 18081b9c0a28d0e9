"""Jobs reading uploaded workbooks and base64 payloads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions.dates import DEFAULT_TODAY
from loomstar.plans import ingest
from loomstar.plans.warehouse import WarehouseStore
from loomstar.session import cut_lineage, scratch_path
from loomstar.sources import workbooks
from loomstar.sources.tables import read_table

_STAR = ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics", "staging_imap"]


def _workbook_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.scan(workbooks.unnumbered(read_table(spark, base_dir, "report_workbooks")), "source_id")


def workbook_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data rows of every workbook file as raw header-value cells."""
    return workbooks.workbook_rows(_workbook_lines(spark, base_dir), "source_id")


def workbook_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per workbook file: readable, title, report month and data row count."""
    return workbooks.workbook_titles(_workbook_lines(spark, base_dir), "source_id")


def base64_workbook_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data rows of every base64 upload as raw header-value cells."""
    payloads = workbooks.decode_payloads(read_table(spark, base_dir, "report_payloads"))
    lines = workbooks.scan(workbooks.unnumbered(payloads.filter("content IS NOT NULL")), "filename")
    return workbooks.workbook_rows(lines, "filename")


def ingest_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None, imports_per_commit: int | None = None, today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Load every workbook into the star, one import per file in source_id order; one receipt per file."""
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "ingest-workbooks"), base_dir, _STAR)
    files = workbooks.number_files(read_table(spark, base_dir, "report_workbooks"), ["source_id"])
    lines = cut_lineage(workbooks.scan(files, "source_id"))
    receipts = ingest.ingest_files(store, lines, files, "source_id", "request_date", today=today, imports_per_commit=imports_per_commit)
    return receipts.select("source_id", "status", "time_date", "date_source", "title", "data_rows")


def ingest_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None, imports_per_commit: int | None = None, today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Decode base64 uploads and load each into the star in order of filename, then data."""
    store = WarehouseStore.over_folder(spark, out_dir or scratch_path(spark, "ingest-payloads"), base_dir, _STAR)
    payloads = workbooks.decode_payloads(read_table(spark, base_dir, "report_payloads"))
    files = cut_lineage(workbooks.number_files(payloads, ["filename", "data", "type", "size", "timeDate"]))
    present = files.filter(F.col("data").isNotNull() & (F.length(F.trim("data")) > 0))
    lines = cut_lineage(workbooks.scan(present.withColumn("content", F.coalesce("content", F.lit(b"").cast("binary"))), "filename"))
    # Different uploads may share a filename.
    identity = F.sha2(F.to_json(F.struct("filename", "data", "timeDate")), 256)
    receipts = ingest.ingest_files(
        store, lines, present, "filename", "timeDate", today=today, imports_per_commit=imports_per_commit, identity=identity, job="payloads"
    )
    first_row = (
        lines.filter(F.col("kind") == "row")
        .groupBy("file_no")
        .agg(F.min_by("cells", "row_no").alias("_cells"))
        .select("file_no", F.transform("_cells", lambda c: c["header"]).alias("_columns"))
    )
    answered = receipts.join(first_row, "file_no", "left").select(
        "file_no", "filename", "status", "time_date", "date_source", "data_rows",
        F.when(F.col("status") == "loaded", F.coalesce(F.col("_columns"), F.array().cast("array<string>"))).alias("column_list"),
    )
    rejected = files.join(present.select("file_no"), "file_no", "left_anti").select(
        "file_no", "filename", F.lit("rejected").alias("status"), F.lit(None).cast("date").alias("time_date"),
        F.lit(None).cast("string").alias("date_source"), F.lit(None).cast("long").alias("data_rows"),
        F.lit(None).cast("array<string>").alias("column_list"),
    )
    return answered.unionByName(rejected).orderBy("file_no").drop("file_no")
