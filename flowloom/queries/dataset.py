"""Input table access and insurance portal settings for the predefined queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from flowloom.days import DEFAULT_ZONE, MINUTE_MS, TimeRange, days_between
from flowloom.funnel import Funnel
from flowloom.operators.catalog import load_categories, load_funnel
from flowloom.operators.segmentation import assign_steps
from flowloom.operators.timed import idle_limits
from flowloom.plans.extract import days_with_actions
from flowloom.schemas import TABLES
from flowloom.scratch import ScratchDirectory
from flowloom.sources.day_store import ExtractedActions
from flowloom.sources.tables import read_actions

# Action name prefixes that identify the portal's form.
DISCOVERY_PREFIXES = (
    "/cover/new",
    "loading of page /cover/new",
    "Loading of page /Cover/New",
)

# Reporting period, job run time and first day of the model scoring period.
FIRST_DAY = date(2026, 10, 5)
LAST_DAY = date(2026, 11, 1)
NOW = datetime(2026, 11, 2, 5, tzinfo=ZoneInfo(DEFAULT_ZONE))
FIRST_SCORED_DAY = date(2026, 10, 26)

# Investigation settings: the lookup time range for the listed sessions, and an extra ID reported by phone.
LOOKUP_RANGE = TimeRange.between(
    "2026-10-07T00:00:00+02:00", "2026-11-01T00:00:00+01:00"
)
EXTRA_SESSION_IDS = ("CALLED-IN-0",)

# Portal timeouts: an attempt expires after an idle hour, and handover to another session needs a gap of at least five minutes.
IDLE_RULE = idle_limits(max_idle_ms=60 * MINUTE_MS, min_handover_ms=5 * MINUTE_MS)


class Dataset:
    """Access to the input tables at ``<data_dir>/<name>.parquet``, scoped to a single query."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._spark.read.schema(TABLES[name]).parquet(self.path(name))

    @cached_property
    def raw(self) -> DataFrame:
        """The raw actions, validated for required columns."""
        return read_actions(self._spark, self.path("raw_actions"))

    @cached_property
    def funnel(self) -> Funnel:
        """The funnel without goods categories, which most reports do not need."""
        return load_funnel(self.table("funnel_steps"))

    @cached_property
    def funnel_with_goods(self) -> Funnel:
        """The funnel with its goods categories."""
        return replace(
            self.funnel, categories=load_categories(self.table("category_keywords"))
        )

    @cached_property
    def assignments(self) -> DataFrame:
        """The step assignments produced by the built-in matcher."""
        return assign_steps(self.raw, self.funnel)

    @cached_property
    def extracts(self) -> ExtractedActions:
        """The raw actions with the day and chunk manifests."""
        return ExtractedActions(
            self.raw, self.table("day_manifest"), self.table("chunk_manifest")
        )

    @cached_property
    def all_days(self) -> list[date]:
        """The days in the reporting period, plus any other days on which an action starts."""
        return sorted(
            {
                *days_between(FIRST_DAY, LAST_DAY),
                *days_with_actions(self.raw, DEFAULT_ZONE),
            }
        )

    @cached_property
    def workspace(self) -> ScratchDirectory:
        """The scratch directory for the query's job output."""
        return ScratchDirectory(self._spark, "query")
