"""Jobs that build and write the flow tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowloom.days import TimeRange
from flowloom.functions.times import local_day
from flowloom.funnel import Funnel
from flowloom.operators.actions import aggregate_actions, deduplicate_actions
from flowloom.operators.census import take_census
from flowloom.operators.flows import aggregate_outcomes
from flowloom.operators.reconstruction import FlowTables, Matcher, match_flows
from flowloom.plans.extract import Source, extract_days
from flowloom.sources.day_store import DayStore, load_actions
from flowloom.sources.flow_tables import write_flow_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """The written tables, their deduplicated source actions with ``local_day``, and the count of untagged actions."""

    tables: FlowTables
    actions: DataFrame
    untagged_actions: int

    def day_totals(self) -> DataFrame:
        """Return counts of rows, sessions, users, dropped untagged rows and flows for each day with actions."""
        columns = ("local_day", "action_rows", "sessions", "users", "untagged_rows")
        action_totals_df = aggregate_actions(self.actions, "local_day").select(*columns)
        return action_totals_df.join(
            aggregate_outcomes(self.tables.flows, "local_day"), "local_day", "left"
        ).fillna(0)


def _build(
    raw_df: DataFrame,
    funnel: Funnel,
    output_dir: str,
    matcher: Matcher | None,
    across_days: bool,
) -> Build:
    input_stats = take_census(raw_df, funnel.zone, across_days=across_days)
    log.info("dropped %d untagged actions", input_stats.untagged_actions)
    assignments = match_flows(
        raw_df, funnel, matcher, across_days=across_days, heavy=input_stats.heavy_users
    )
    actions = deduplicate_actions(raw_df).withColumn(
        "local_day", local_day("start_time", funnel.zone)
    )
    return Build(
        write_flow_tables(assignments, funnel, output_dir),
        actions,
        input_stats.untagged_actions,
    )


def build_flow_tables(
    spark: SparkSession,
    actions_dir: str,
    output_dir: str,
    funnel: Funnel,
    *,
    day: date | None = None,
    across_days: bool = False,
    matcher: Matcher | None = None,
) -> Build:
    """Reconstruct flows from ``actions_dir``, or from one ``day`` of the day store there, and write the tables."""
    return _build(
        load_actions(spark, actions_dir, day, funnel.zone),
        funnel,
        output_dir,
        matcher,
        across_days,
    )


def extract_and_build(
    source: Source,
    store: DayStore,
    days: Collection[date] | TimeRange,
    prefixes: Sequence[str],
    output_dir: str,
    funnel: Funnel,
    *,
    force: bool = False,
    matcher: Matcher | None = None,
) -> Build:
    """Extract the given days or time range (e.g. ``TimeRange.between`` two ISO-8601 times) and write the flow tables.

    To skip extraction and start from an existing directory of actions, use ``build_flow_tables``.
    """
    extract_days(source, store, days, prefixes, force=force)
    actions = store.actions.read_days(
        days.days(store.zone) if isinstance(days, TimeRange) else days
    )
    return replace(
        _build(actions, funnel, output_dir, matcher, across_days=False), actions=actions
    )
