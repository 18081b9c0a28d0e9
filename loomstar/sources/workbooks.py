"""Workbook files and base64 uploads as Spark sources.

Each file is parsed once by a Python task (mapInArrow over Arrow batches), giving one 'file'
line per input and one line per data row, so files are read in parallel and a file's rows
never pass through the driver.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.dates import report_date
from loomstar.operators.keys import assign_ordinals
from loomstar.sources import xlsx

# Executors get the reader by value, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(xlsx)

SCAN_SCHEMA = (
    "file_no long, {key} string, kind string, readable boolean, title string, data_rows long, "
    "row_no long, cells array<struct<header:string,value:string>>"
)


def number_files(files: DataFrame, order_cols: list[str]) -> DataFrame:
    """Give each file a dense file_no in order of order_cols (its import order)."""
    return assign_ordinals(files, "file_no", order_cols)


def unnumbered(files: DataFrame) -> DataFrame:
    """files for a scan that needs no import order, so that their content isn't moved before it is read."""
    return files.withColumn("file_no", F.lit(None).cast("long"))


def scan(files: DataFrame, key_col: str) -> DataFrame:
    """files(file_no, key_col, content) -> scan lines (see SCAN_SCHEMA)."""
    schema = SCAN_SCHEMA.format(key=key_col)

    def run(batches):
        return xlsx.scan_batches(batches, key_col)

    return files.select("file_no", F.col(key_col).cast("string").alias(key_col), "content").mapInArrow(run, schema)


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with content = the base64 data decoded; '-' and '_' read as '+' and '/'.

    Empty or NULL data gives NULL content; so does text that is not base64.
    """
    text = F.regexp_replace(F.translate(F.col("data"), "-_", "+/"), r"\s", "")
    padded = F.when(
        F.length(text) % 4 == 0, text
    ).otherwise(F.concat(text, F.expr("repeat('=', (4 - length(regexp_replace(translate(data, '-_', '+/'), '\\\\s', '')) % 4) % 4)")))
    content = F.when(F.col("data").isNull() | (F.length(text) == 0), F.lit(None).cast("binary")).otherwise(
        F.try_to_binary(padded, F.lit("base64"))
    )
    return payloads.withColumn("content", content)


def workbook_rows(lines: DataFrame, key_col: str) -> DataFrame:
    return lines.filter(F.col("kind") == "row").select(key_col, "row_no", "cells")


def workbook_titles(lines: DataFrame, key_col: str) -> DataFrame:
    return lines.filter(F.col("kind") == "file").select(
        key_col, "readable", "title", report_date(F.col("title")).alias("report_date"), "data_rows"
    )
