"""Shipping state: a ledger of shipped days and the watermark for incremental shipping.

Both are append-only logs with one small file per commit, so the state stays valid if a job is interrupted.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.schemas import LONG, SHIP_LEDGER, SHIP_WATERMARK, make_schema
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import ParquetTable


class ShipState:
    """The shipping state under ``root``, which need not exist yet. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._ledger = ParquetTable(
            HadoopFolder(spark, root) / "ledger",
            make_schema(SHIP_LEDGER, revision=LONG),
        )
        self._watermark = ParquetTable(
            HadoopFolder(spark, root) / "watermark", SHIP_WATERMARK
        )

    def ledger(self) -> DataFrame:
        """Return one row per shipped day, with the timestamp and event count of its latest shipment."""
        latest_cols = [
            F.max_by(name, "revision").alias(name)
            for name in ("shipped_at", "n_flussi")
        ]
        return self._ledger.read().groupBy("local_day").agg(*latest_cols)

    def shipped_days(self) -> set[date]:
        """Return the days recorded in the ledger."""
        return {row.local_day for row in self.ledger().select("local_day").collect()}

    def _next_revision(self) -> int:
        """Derive the next revision from the file count, which increases with every commit."""
        return self._ledger.folder.entries() + 1

    def upsert_ledger(self, updates_df: DataFrame) -> None:
        """Upsert ledger rows by day, leaving other days unchanged."""
        self._ledger.append(
            updates_df.withColumn("revision", F.lit(self._next_revision()).cast("long"))
        )

    def record_shipped(
        self, event_counts: Mapping[date, int], shipped_at: datetime | None = None
    ) -> None:
        """Record the given days in the ledger as fully shipped."""
        shipped_at, revision = shipped_at or datetime.now(UTC), self._next_revision()
        self._ledger.append_few(
            (day, shipped_at, count, revision) for day, count in event_counts.items()
        )

    def watermark(self) -> date | None:
        """Return the last day completed by incremental shipping, if any."""
        return self._watermark.read().agg(F.max("last_settled_day")).first()[0]

    def advance_watermark(self, day: date) -> None:
        """Advance the watermark to ``day``. An earlier day has no effect."""
        self._watermark.append_few([(day,)])

    def adopt(
        self, ledger_df: DataFrame, watermark_df: DataFrame | None = None
    ) -> None:
        """Import an external ledger and, optionally, its watermark."""
        self.upsert_ledger(ledger_df)
        if watermark_df is not None:
            self._watermark.append(watermark_df)
