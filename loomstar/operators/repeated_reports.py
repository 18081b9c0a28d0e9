"""Reports that largely repeat another report, found without comparing every two reports.

Two reports that share the part min_share of all their lines share a line among the rarest ones of
each: if a report has n lines, among its n - min_share * n + 1 rarest. Only reports that meet there
are compared in full.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions.dates import DEFAULT_TODAY
from loomstar.operators.conform import STAGING_COLUMNS, conform_rows
from loomstar.operators.reports import report_dates
from loomstar.session import cut_lineage


def report_lines(rows: DataFrame) -> DataFrame:
    """(source_id, line): a digest of each different line of a report, whatever the order of rows and columns."""
    texts = {"factory_name": F.upper("factory_name")}
    line = F.struct(*[texts.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS])
    conformed = conform_rows(rows, ["source_id", "row_no"]).filter(F.coalesce(*[F.col(c).cast("string") for c in STAGING_COLUMNS]).isNotNull())
    # Without nulls, but with the names of the columns, JSON tells all lines apart.
    return conformed.select("source_id", F.unhex(F.md5(F.to_json(line))).alias("line")).distinct()


def _rarest(lines: DataFrame, sizes: DataFrame, min_share: float) -> DataFrame:
    """The lines of each report by which it can be found: its rarest ones, as many as needed or a few more.

    Lines are ranked in buckets, so no report has to be sorted in one task.
    """
    common = lines.groupBy("line").agg(F.count(F.lit(1)).alias("reports"))
    ranked = lines.join(common, "line").withColumn("bucket", F.struct("reports", F.substring("line", 1, 1).alias("part")))
    before = F.sum("lines").over(Window.partitionBy("source_id").orderBy("bucket")) - F.col("lines")
    buckets = ranked.groupBy("source_id", "bucket").agg(F.count(F.lit(1)).alias("lines")).withColumn("before", before)
    # The small addition keeps rounding errors from asking for one line too few.
    needed = F.col("size") - F.ceil(F.col("size") * min_share - 1e-6) + 1
    wanted = buckets.join(sizes, "source_id").filter(F.col("before") < needed).select("source_id", "bucket", "size")
    return ranked.filter("reports > 1").join(wanted, ["source_id", "bucket"]).select("source_id", "line", "size")


def repeated_reports(sources: DataFrame, rows: DataFrame, min_share: float = 0.5, today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Pairs of reports whose common lines are at least min_share (above 0) of the lines in either."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    lines = cut_lineage(report_lines(rows).join(sources.select("source_id"), "source_id", "left_semi"))
    sizes = lines.groupBy("source_id").agg(F.count(F.lit(1)).alias("size"))
    one = _rarest(lines, sizes, min_share)
    other = one.select("line", F.col("source_id").alias("other_id"), F.col("size").alias("other_size"))
    alike = F.least("size", "other_size") >= F.greatest("size", "other_size") * min_share - 1e-6
    pairs = one.join(other, "line").filter((F.col("source_id") < F.col("other_id")) & alike).drop("line").distinct()
    # Each report's lines travel once per candidate, and are counted where both have them.
    mine = pairs.join(lines, "source_id")
    shared = mine.join(lines.withColumnRenamed("source_id", "other_id"), ["other_id", "line"])
    counted = shared.groupBy("source_id", "other_id", "size", "other_size").agg(F.count(F.lit(1)).alias("shared_lines"))
    share = F.col("shared_lines") / (F.col("size") + F.col("other_size") - F.col("shared_lines"))
    found = counted.withColumn("share", share).filter(F.col("share") >= min_share)
    dated = sources.select("source_id", "received_at").join(report_dates(sources, today).select("source_id", "time_date"), "source_id")
    report = F.struct("received_at", "source_id", "time_date").alias("report")
    both = found.join(dated.select("source_id", report), "source_id").join(
        dated.select(F.col("source_id").alias("other_id"), report.alias("other")), "other_id"
    )
    later, earlier = F.greatest("report", "other"), F.least("report", "other")
    return both.select(
        later["source_id"].alias("source_id"), earlier["source_id"].alias("repeated_source_id"), "shared_lines", "share",
        later["time_date"].alias("time_date"), earlier["time_date"].alias("repeated_time_date"),
    )
