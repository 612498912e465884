"""Installation settings loaded from a TOML file. See ``installation.example.toml`` for the available options."""

from __future__ import annotations

import os
import pkgutil
import tomllib
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from flowloom.days import DEFAULT_ZONE, SETTLEMENT_LAG_HOURS
from flowloom.funnel import Funnel
from flowloom.operators.batching import BatchLimits
from flowloom.operators.catalog import load_funnel
from flowloom.operators.events import Envelope
from flowloom.operators.reconstruction import Matcher
from flowloom.plans.extract import Source
from flowloom.schemas import CATEGORY_KEYWORDS, FUNNEL_STEPS, USER_SESSIONS
from flowloom.sources.collector import FolderCollector, HttpCollector, CollectorClient
from flowloom.sources.day_store import DayStore
from flowloom.sources.files import HadoopFolder
from flowloom.sources.ship_state import ShipState
from flowloom.sources.table_api import HttpSource, TableApi
from flowloom.sources.tables import read_actions

# Secrets are read from environment variables so that the settings file can be shared.
SOURCE_AUTHORIZATION_ENV_VAR = "FLOWLOOM_SOURCE_AUTHORIZATION"
COLLECTOR_TOKEN_ENV_VAR = "FLOWLOOM_COLLECTOR_TOKEN"


class SettingsError(ValueError):
    """Raised when a required setting is missing."""


class Installation:
    """Job dependencies, initialized lazily so that each job requires only the settings it uses."""

    def __init__(self, spark: SparkSession, settings_file: str) -> None:
        self.spark = spark
        self._settings = tomllib.loads(Path(settings_file).read_text(encoding="utf-8"))
        self.zone = self._section("funnel").get("zone", DEFAULT_ZONE)
        self.lag_hours = self._section("source").get(
            "settlement_lag_hours", SETTLEMENT_LAG_HOURS
        )

    def _section(self, name: str) -> dict:
        return dict(self._settings.get(name, {}))

    def _required(self, section: str, key: str):
        if key not in self._section(section):
            raise SettingsError(f"the settings lack {section}.{key}")
        return self._section(section)[key]

    @cached_property
    def funnel(self) -> Funnel:
        """The funnel definition, loaded from its catalog tables."""
        steps = self.spark.read.schema(FUNNEL_STEPS).parquet(
            self._required("tables", "funnel_steps")
        )
        keywords_path = self._section("tables").get("category_keywords")
        keywords = (
            self.spark.read.schema(CATEGORY_KEYWORDS).parquet(keywords_path)
            if keywords_path
            else None
        )
        return load_funnel(steps, keywords, **self._section("funnel"))

    @cached_property
    def matcher(self) -> Matcher | None:
        """The optional matcher, built by calling ``matcher.factory`` with the funnel and the section's other settings."""
        if "matcher" not in self._settings:
            return None
        options = {
            key: value
            for key, value in self._section("matcher").items()
            if key != "factory"
        }
        return pkgutil.resolve_name(self._required("matcher", "factory"))(
            self.funnel, **options
        )

    @cached_property
    def prefixes(self) -> list[str]:
        """The action name prefixes used to select sessions for extraction."""
        return self._required("source", "prefixes")

    @cached_property
    def source(self) -> Source:
        """The action source: the table API if configured, otherwise the raw actions table."""
        api_config = self._section("source_api")
        if not api_config:
            return read_actions(self.spark, self._required("tables", "raw_actions"))
        pagination_options = {
            "by_session": "session_query" in api_config
        } | api_config.pop("walk", {})
        return TableApi(
            HttpSource(
                authorization=os.environ.get(SOURCE_AUTHORIZATION_ENV_VAR, ""),
                **api_config,
            ),
            **pagination_options,
        )

    @cached_property
    def sessions(self) -> Source:
        """The session source: the table API if a lookup query is configured, otherwise the user sessions table."""
        if "lookup_query" in self._section("source_api"):
            return self.source
        return self.spark.read.schema(USER_SESSIONS).parquet(
            self._required("tables", "user_sessions")
        )

    @cached_property
    def store(self) -> DayStore:
        """The store of daily extracts."""
        return DayStore(self.spark, self._required("folders", "store"), self.zone)

    @cached_property
    def state(self) -> ShipState:
        """The shipping ledger and watermark."""
        return ShipState(self.spark, self._required("folders", "state"))

    @cached_property
    def shipper(self) -> CollectorClient:
        """The collector client. Writes to the ``folders.rehearsal`` folder if set, otherwise sends over HTTP."""
        if output_path := self._section("folders").get("rehearsal"):
            connection = FolderCollector(HadoopFolder(self.spark, output_path).uri())
        else:
            connection = HttpCollector(
                **self._section("collector")
                | {"url": self._required("collector", "url")}
            )
        return CollectorClient(
            connection,
            token=os.environ.get(COLLECTOR_TOKEN_ENV_VAR, ""),
            envelope=Envelope(**self._section("envelope")),
            limits=BatchLimits(**self._section("batches")),
            **self._section("shipping"),
        )
