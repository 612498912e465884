"""Queries on sessions and on the manually maintained list of sessions to investigate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators import sessions
from flowloom.plans import export, investigate
from flowloom.queries.dataset import (
    DISCOVERY_PREFIXES,
    EXTRA_SESSION_IDS,
    LOOKUP_RANGE,
    Dataset,
)
from flowloom.sources.id_lists import parse_id_list
from flowloom.sources.session_table import SessionTable
from flowloom.streaming.base import split_by_time


def _load_session_ids(data: Dataset) -> DataFrame:
    return parse_id_list(data.table("session_id_lines"), EXTRA_SESSION_IDS)


def _lookup_listed_sessions(data: Dataset) -> DataFrame:
    return sessions.lookup_sessions(
        _load_session_ids(data), data.table("user_sessions"), LOOKUP_RANGE
    )


def export_discovered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export identified users' sessions with funnel activity to CSV and return the exported IDs."""
    data = Dataset(spark, data_dir)
    return export.export_discovered_sessions(
        data.raw, DISCOVERY_PREFIXES, data.workspace.path("export")
    )


def parse_session_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained list into cleaned, deduplicated session IDs."""
    return _load_session_ids(Dataset(spark, data_dir))


def lookup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sessions of identified users that overlap the lookup range, each with a valid end time."""
    return _lookup_listed_sessions(Dataset(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sessions that the lookup did not find, with the reason for each."""
    data = Dataset(spark, data_dir)
    return sessions.missing_sessions(
        _load_session_ids(data),
        data.table("user_sessions"),
        _lookup_listed_sessions(data),
    )


def session_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one padded fetch window per day with a matched session, to avoid scanning empty weeks."""
    return sessions.session_day_windows(
        _lookup_listed_sessions(Dataset(spark, data_dir))
    )


def windowed_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions of matched sessions that fall within their day's fetch window."""
    data = Dataset(spark, data_dir)
    actions_df = sessions.windowed_session_actions(
        data.raw, _lookup_listed_sessions(data)
    )
    return actions_df.select(
        "window_day",
        "session_id",
        "user_id",
        "action_name",
        "start_time",
        "end_time",
        "duration",
    )


def investigate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the listed sessions' actions, rebuild their flows over the full range and return the stored flows."""
    data = Dataset(spark, data_dir)
    result = investigate.investigate_sessions(
        data.table("session_id_lines"),
        data.table("user_sessions"),
        data.raw,
        LOOKUP_RANGE,
        data.workspace.path("investigation"),
        data.funnel_with_goods,
        extra_ids=EXTRA_SESSION_IDS,
    )
    duration_columns = ("duration_s", "active_s", "dead_time_s")
    outcome_columns = ("max_step", "completed", "total_errors", "categorie_beni")
    return result.tables.flows.select(
        "flusso_id",
        "user_id",
        "session_ids",
        "n_actions",
        *duration_columns,
        *outcome_columns,
    )


def upsert_current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the session records into a table in two batches, split by arrival time, and return the table."""
    data = Dataset(spark, data_dir)
    table = SessionTable(spark, data.workspace.path("sessions"))
    for (batch_df,) in split_by_time("arrived_at", 2, data.table("user_sessions")):
        table.upsert(batch_df)
    return table.read()


def denormalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized action rows using the latest attributes of their sessions."""
    data = Dataset(spark, data_dir)
    return sessions.denormalize_actions(data.raw, data.table("user_sessions"))


def session_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browser, location and bounce flag per session and day."""
    return sessions.session_attributes(Dataset(spark, data_dir).raw)


def reconcile_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each session's received action count with the count reported by the source."""
    data = Dataset(spark, data_dir)
    return sessions.reconcile_session_counts(data.raw, data.table("user_sessions"))
