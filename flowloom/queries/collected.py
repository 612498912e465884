"""Queries on the event lines stored by the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.analytics import cohorts, collected, continuity
from flowloom.functions.columns import alias_columns
from flowloom.functions.identifiers import flow_id_day
from flowloom.functions.times import local_day
from flowloom.operators.batching import pack_batches
from flowloom.plans import history
from flowloom.plans.intake import store_collector_lines
from flowloom.queries.dataset import Dataset
from flowloom.schemas import TIMING_COLUMNS
from flowloom.sources.collector_lines import (
    parse_unique_events,
    deduplicate_events,
    parse_valid_lines,
)


def _load_collector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("collector_lines")


def parse_collector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed events, quarantine the rest, and return each line's status and main fields."""
    data = Dataset(spark, data_dir)
    events_df, rejected_df = store_collector_lines(
        data.table("collector_lines"), data.workspace.path("intake")
    )
    summary_df = events_df.select(
        "receipt_id",
        "verdict",
        "event_id",
        "version",
        "local_day",
        *alias_columns(
            user_id=F.col("event.userId"),
            block_start_time=F.col("event.blockStartTime"),
            max_step=F.col("event.maxStep"),
            completed=F.col("event.completed"),
            duration_seconds=F.col("event.durationSeconds"),
            salva_elapsed=F.col("event.salva.elapsedSeconds"),
            n_steps=F.col("n_steps"),
            id_day=flow_id_day("event.flussoId"),
        ),
    )
    return summary_df.unionByName(
        rejected_df.select("receipt_id", "verdict"), allowMissingColumns=True
    )


def dedup_collector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event, with its delivery count and number of distinct payloads."""
    deduplicated_df = deduplicate_events(
        parse_valid_lines(
            _load_collector_lines(spark, data_dir), ["maxStep", "totalErrors"]
        ),
        distinct_bodies=F.count_distinct(F.sha2("line_text", 256)),
        first_received_at=F.min("received_at"),
    )
    return deduplicated_df.select(
        "event_id",
        "receipt_id",
        "version",
        "local_day",
        *alias_columns(
            max_step=F.col("event.maxStep"), total_errors=F.col("event.totalErrors")
        ),
        "deliveries",
        "distinct_bodies",
        "first_received_at",
    )


def pack_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each day's lines into ordered batches for resending, within the collector's batch limits."""
    batching_columns = alias_columns(
        local_day=local_day(F.unix_millis("received_at")),
        size=F.octet_length("line_text") + 1,
    )
    return pack_batches(
        _load_collector_lines(spark, data_dir).select("receipt_id", *batching_columns)
    )


def reconcile_ship_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shipping ledger with the collector's events and flag the days that need a backfill."""
    data = Dataset(spark, data_dir)
    return collected.reconcile_ledger(
        parse_unique_events(data.table("collector_lines")), data.table("ship_ledger")
    )


def replay_shipped_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each event's actions through the built-in matcher and count the reproduced events per shipped day."""
    data = Dataset(spark, data_dir)
    return continuity.replay_shipped_flows(
        parse_unique_events(data.table("collector_lines"), "steps"), data.funnel
    )


def target_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for the save, print and sign targets: flows reaching each target and time taken."""
    return collected.compute_target_kpis(
        parse_unique_events(_load_collector_lines(spark, data_dir), *collected.TARGETS)
    )


def target_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of time spent on the save, print and sign pages, per goods category."""
    events_df = parse_unique_events(
        _load_collector_lines(spark, data_dir), "categories", *collected.TARGETS
    )
    return collected.compute_target_duration_histogram(events_df)


def collector_page_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page timings from the events' nested actions, including event versions without target objects."""
    return collected.compute_page_timings(
        parse_unique_events(_load_collector_lines(spark, data_dir), "steps")
    )


def restore_flow_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flow tables from shipped events and return them joined: one row per action, empty step or empty flow."""
    data = Dataset(spark, data_dir)
    tables = history.restore_flow_tables(
        data.table("collector_lines"), data.workspace.path("tables")
    )
    flow_columns = (
        "flusso_id",
        "user_id",
        "local_day",
        "categorie_beni",
        "max_step",
        "completed",
        "total_errors",
        "n_actions",
    )
    step_columns = ("step_index", "step_label", "pagina", "matched_actions")
    action_columns = (
        "seq",
        "session_id",
        "action_key",
        "action_type",
        "start_time",
        "end_time",
        "duration",
        *TIMING_COLUMNS,
    )
    key_columns = ["event_id", "step_place", "action_place"]
    return (
        tables.flows.select("event_id", *flow_columns)
        .join(
            tables.step_breakdown.select(*key_columns[:2], *step_columns),
            "event_id",
            "left",
        )
        .join(
            tables.matched_actions.select(*key_columns, *action_columns),
            key_columns[:2],
            "left",
        )
        .select(*key_columns, *flow_columns, *step_columns, *action_columns)
    )


def weekly_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and completion for user cohorts, grouped by week of first attempt (shipped or current)."""
    data = Dataset(spark, data_dir)
    events_df = parse_unique_events(data.table("collector_lines"), "userId", "maxStep")
    return cohorts.compute_weekly_cohorts(
        cohorts.combine_attempts(data.assignments, events_df, data.funnel)
    )
