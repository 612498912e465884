"""Storage for extracted actions, partitioned by local day, with a manifest that tracks which days are complete.

::

    <root>/actions/local_day=.../          extracted actions
    <root>/discovery/local_day=.../        discovered sessions and the origin of their actions
    <root>/manifest/                       one entry per extract, always written after its data
    <root>/chunk_manifest/                 manifest entries of imported staged chunks
    <root>/staged_rows/local_day=.../      rows of chunks fetched from the API, held until their day is extracted
    <root>/staged_entries/local_day=.../   one manifest entry per fetched chunk
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE
from flowloom.functions.times import date_in_days
from flowloom.operators.actions import (
    with_local_day,
    deduplicate_actions,
    deduplicate_by_time_range,
    of_days,
)
from flowloom.operators.manifests import (
    ACTIONS,
    INCOMPLETE,
    covers_day,
    day_status,
    has_source_tag,
)
from flowloom.schemas import (
    ACTION_SCHEMA,
    CHUNK_MANIFEST,
    DATE,
    DAY_MANIFEST,
    LONG,
    STAGED_ACTIONS_SCHEMA,
    TEXT,
    make_schema,
)
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import DayPartitionedTable, ParquetTable, read_actions

log = logging.getLogger(__name__)

DATED_ACTION = make_schema(ACTION_SCHEMA, local_day=DATE)


def count_by_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``local_day`` present in ``df``."""
    return dict(df.groupBy("local_day").count().collect())


@dataclass(frozen=True)
class ExtractedActions:
    """Extracted actions and the manifests that record their completeness, independent of storage location."""

    actions: DataFrame
    day_manifest: DataFrame
    chunk_manifest: DataFrame
    zone: str = DEFAULT_ZONE

    def status(self, days: Collection[date]) -> dict[date, str]:
        """Return the fetch status of each of ``days`` in date order; see ``operators.manifests.day_status``."""
        if not days:
            return {}
        status_df = day_status(
            self.day_manifest, self.chunk_manifest, min(days), max(days), self.zone
        )
        status_by_day = dict(status_df.select("local_day", "status").collect())
        return {day: status_by_day[day] for day in sorted(days)}

    def whole_days(self) -> list[date]:
        """Return the complete days, whose stored actions cover midnight to midnight."""
        complete_df = self.day_manifest.filter(
            has_source_tag() & covers_day(self.zone) & (F.col("kind") == ACTIONS)
        )
        return sorted(count_by_day(complete_df))

    def with_fallback(self, staged_df: DataFrame) -> DataFrame:
        """Return deduplicated actions with a ``tier``: ``consolidated`` for complete days, otherwise ``staging``."""
        days = self.whole_days()
        consolidated_df = of_days(self.actions, days, self.zone).withColumn(
            "tier", F.lit("consolidated")
        )
        fallback_df = (
            with_local_day(staged_df, self.zone)
            .filter(~date_in_days("local_day", days))
            .withColumn("tier", F.lit("staging"))
        )
        return deduplicate_actions(
            consolidated_df.unionByName(fallback_df, allowMissingColumns=True),
            ["local_day", "tier"],
        )


class DayStore:
    """The day-partitioned action store under ``root``, which need not exist yet."""

    def __init__(
        self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE
    ) -> None:
        folder = HadoopFolder(spark, root)
        self.spark = spark
        self.zone = zone
        self.actions = DayPartitionedTable(
            folder / "actions", DATED_ACTION, sort_by=("start_time",)
        )
        self.discovery = DayPartitionedTable(
            folder / "discovery",
            make_schema(session_id=TEXT, origin=TEXT, local_day=DATE),
        )
        self.manifest = ParquetTable(folder / "manifest", DAY_MANIFEST)
        self.chunk_manifest = ParquetTable(folder / "chunk_manifest", CHUNK_MANIFEST)
        self.staged_rows = DayPartitionedTable(
            folder / "staged_rows", make_schema(STAGED_ACTIONS_SCHEMA, local_day=DATE)
        )
        entry_schema = make_schema(CHUNK_MANIFEST, extracts_before=LONG, local_day=DATE)
        self.staged_entries = DayPartitionedTable(
            folder / "staged_entries", entry_schema
        )

    def extracts(self) -> ExtractedActions:
        """Return the store's current contents, excluding manifest entries whose day partition was deleted."""
        self.actions.finish_rewrite()
        is_orphaned = (
            (F.col("kind") == ACTIONS)
            & (F.col("row_count") > 0)
            & ~date_in_days("local_day", self.actions.days())
        )
        manifest_df = self.manifest.read().filter(~is_orphaned)
        return ExtractedActions(
            self.actions.read(), manifest_df, self.chunk_manifest.read(), self.zone
        )

    def adopt(self, extracts: ExtractedActions) -> None:
        """Import the complete days and the manifests of externally produced extracts."""
        days = extracts.whole_days()
        actions_df = deduplicate_by_time_range(
            of_days(extracts.actions, days, self.zone), ["local_day"]
        )
        self.actions.replace_partitions(actions_df, clustered=True)
        for empty_day in set(days) - set(self.actions.days()):
            self.actions.day_folder(empty_day).create()
        self.chunk_manifest.append(extracts.chunk_manifest)
        self.manifest.append(extracts.day_manifest)


def load_actions(
    spark: SparkSession, path: str, day: date | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Load actions from a Parquet folder or, if ``day`` is given, load that day from the day store at ``path``."""
    if day is None:
        return read_actions(spark, path)
    store = DayStore(spark, path, zone)
    if store.extracts().status([day])[day] == INCOMPLETE:
        if day not in store.actions.days():
            raise FileNotFoundError(f"the store at {path} does not hold {day}")
        log.warning("the store at %s holds only part of %s", path, day)
    return store.actions.read_days([day])
