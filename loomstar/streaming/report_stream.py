"""Continuous report ingestion with Structured Streaming.

Two streams share one warehouse store, and either may be first to bring something of a report:

1. report rows land as they arrive, in folders by the month that their title names, or 'none'. An
   index keeps which source has rows in which folder. A redelivered record is dropped when its
   source loads, since records are keyed by source and row number;
2. report sources are remembered as they arrive.

Whatever arrives last makes a source complete. Each micro-batch of either stream derives anew the
snapshot dates that it touches, from every source of those dates seen so far, in order of
received_at then source_id, and upserts them. So late rows, a late correction or a late-arriving
earlier report all end in the right order, and stored fact ids stay stable. A batch reads only the
folders that hold rows of those sources.

Each batch of sources commits the warehouse with its batch id as progress; a restarted stream skips
batches already committed. Deriving a date twice gives the same facts, so a repeated batch of rows
does no harm. Stream checkpoints live under the store's root, inside the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions.dates import DEFAULT_TODAY, report_date
from loomstar.operators.conform import STAGING_COLUMNS, conform_rows, quarantine
from loomstar.operators.keys import assign_ordinals
from loomstar.plans.imports import load_imports
from loomstar.plans.ingest import _import_dates
from loomstar.plans.warehouse import WarehouseStore
from loomstar.session import cut_lineage
from loomstar.sources.tables import SCHEMAS


def _title_month(title):
    return F.coalesce(F.date_format(report_date(title), "yyyy-MM"), F.lit("none"))


class ReportStream:
    """Wires the two streams to a warehouse store rooted at store.root."""

    def __init__(self, store: WarehouseStore, today: _dt.date = DEFAULT_TODAY):
        self.store = store
        self.spark: SparkSession = store.spark
        self.today = today
        root = store.root.rstrip("/")
        self.landing = f"{root}/stream/landing_rows"
        self.index = f"{root}/stream/landed_sources"
        self.seen = f"{root}/stream/seen_sources"
        self.checkpoints = f"{root}/stream/checkpoints"

    def _read(self, path: str, schema: str) -> DataFrame:
        from loomstar.session import path_exists

        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def land_rows(self, rows_path: str, trigger: dict | None = None):
        """Start the stream that lands report rows and loads those whose source was there before."""
        stream = self.spark.readStream.schema(SCHEMAS["report_rows"]).parquet(rows_path)
        writer = stream.writeStream.foreachBatch(self._land_batch).option("checkpointLocation", f"{self.checkpoints}/rows")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def load_sources(self, sources_path: str, trigger: dict | None = None):
        """Start the stream that loads each arriving batch of report sources."""
        stream = self.spark.readStream.schema(SCHEMAS["report_sources"]).parquet(sources_path)
        writer = stream.writeStream.foreachBatch(self._load_batch).option("checkpointLocation", f"{self.checkpoints}/sources")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _dated_sources(self) -> DataFrame:
        seen = self._read(self.seen, SCHEMAS["report_sources"] + ", batch_id BIGINT").dropDuplicates(["source_id"])
        return _import_dates(seen, "title", "request_date", self.today).select(
            "source_id", "received_at", F.col("_eff.time_date").alias("time_date"), "batch_id"
        )

    def _land_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("title_month", _title_month(F.col("title")))
        rows.write.mode("append").partitionBy("title_month").parquet(self.landing)
        arrived = cut_lineage(rows.select("source_id", "title_month").distinct())
        arrived.write.mode("append").parquet(self.index)
        waiting = self._dated_sources().join(arrived.select("source_id").distinct(), "source_id", "left_semi")
        touched = cut_lineage(waiting.select("time_date").filter("time_date IS NOT NULL").distinct())
        if not touched.isEmpty():
            self._derive(touched)

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.progress()
        if done is not None and int(done) >= batch_id:
            return
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.seen)
        touched = self._dated_sources().filter(F.col("batch_id") == batch_id).select("time_date")
        self._derive(touched.filter("time_date IS NOT NULL").distinct(), progress=batch_id)

    def _derive(self, touched: DataFrame, progress: int | None = None) -> None:
        """Load all sources of the touched dates again, in order, from the rows that have landed."""
        candidates = self._dated_sources().join(touched, "time_date", "left_semi")
        index = self._read(self.index, "source_id STRING, title_month STRING").join(candidates, "source_id", "left_semi")
        months = [r[0] for r in index.select("title_month").distinct().collect()]  # a bound set by the calendar
        landed = (
            self._read(self.landing, SCHEMAS["report_rows"] + ", title_month STRING")
            .filter(F.col("title_month").isin(months))
            .drop("title_month")
            .join(candidates.select("source_id"), "source_id", "left_semi")
        )
        conformed = cut_lineage(conform_rows(landed, ["source_id", "row_no"]))
        overflow = quarantine(conformed, numbers_only=True).select("source_id").distinct()
        loadable = candidates.join(overflow, "source_id", "left_anti")
        ordered = assign_ordinals(loadable, "import_seq", ["received_at", "source_id"])
        rows = conformed.join(ordered.select("source_id", "import_seq", "time_date"), "source_id").select(
            "import_seq", F.col("row_no").alias("row_order"), "time_date", *STAGING_COLUMNS
        )
        pending = self.store.begin()
        load_imports(pending.tables(), rows, ordered.select("import_seq", "time_date"), put=pending.put)
        pending.commit(progress=progress)


def run_available(store: WarehouseStore, rows_path: str, sources_path: str, today: _dt.date = DEFAULT_TODAY) -> dict[str, DataFrame]:
    """Process everything available now: land rows, then load sources; returns the tables."""
    rs = ReportStream(store, today)
    q = rs.land_rows(rows_path)
    q.awaitTermination()
    q = rs.load_sources(sources_path)
    q.awaitTermination()
    return store.tables()
