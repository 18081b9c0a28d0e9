"""A monthly series per factory without gaps, from snapshots that leave factories out now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.reporting import canonical_facts


def monthly_workforce_panel(tables: dict[str, DataFrame]) -> DataFrame:
    """One workforce figure per factory and month, from its first to its last reported month.

    A month has the figure of its latest snapshot date with one, else that of the month before.
    A snapshot whose facts all lack total_workers gives a factory no figure.
    """
    figures = canonical_facts(tables).groupBy("factory_name", "time_date").agg(F.sum("total_workers").alias("total_workers"))
    month = F.trunc("time_date", "month").alias("month")
    latest = F.max_by(F.struct("total_workers", "time_date"), "time_date").alias("latest")
    reported = figures.filter("total_workers is not null").groupBy("factory_name", month).agg(latest)
    following = F.lead("month").over(Window.partitionBy("factory_name").orderBy("month"))
    # A figure holds until the month before the next one; the last holds for its own month only.
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = reported.select("factory_name", F.col("month").alias("own_month"), "latest", until.alias("until"))
    months = months.withColumn("month", F.explode(F.expr("sequence(own_month, until, interval 1 month)")))
    return months.select(
        "factory_name", "month", F.col("latest.total_workers").alias("total_workers"),
        F.col("latest.time_date").alias("reported_date"), (F.col("month") > F.col("own_month")).alias("is_carried"),
    )


MONTHLY_WORKFORCE_PANEL_SQL = """
WITH figures AS (
  SELECT upper(trim(factory_name, ' ')) AS factory_name, d.date AS reported_date, sum(total_workers) AS total_workers
  FROM fact_labor_metrics f JOIN dim_time d USING (time_id) JOIN dim_factory USING (factory_id)
  JOIN dim_location USING (location_id) JOIN dim_product USING (product_id)
  GROUP BY ALL HAVING sum(total_workers) IS NOT NULL
), spans AS (
  SELECT factory_name, date_trunc('month', min(reported_date)) AS low, date_trunc('month', max(reported_date)) AS high
  FROM figures GROUP BY ALL
), months AS (
  SELECT factory_name, CAST(unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT m.factory_name, m.month, CAST(f.total_workers AS BIGINT) AS total_workers, f.reported_date,
  f.reported_date < m.month AS is_carried
FROM months m ASOF JOIN figures f ON m.factory_name = f.factory_name AND last_day(m.month) >= f.reported_date
"""
