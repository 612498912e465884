"""Queries that replay stored input through the streaming jobs and return their final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import sum_or_zero
from flowloom.queries.dataset import Dataset
from flowloom.queries.flows import OUTCOME_COLUMNS
from flowloom.streaming.actions import ActionIngestJob, SettledFlowsJob
from flowloom.streaming.base import replay
from flowloom.streaming.completeness import SessionCompletenessJob
from flowloom.streaming.events import (
    EventDedupJob,
    WindowedEventDedupJob,
    TargetTotalsJob,
)
from flowloom.streaming.health import StepHealthJob
from flowloom.streaming.progress import UserProgressJob


def stream_settled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each local day's flows, emitted once when the day settles."""
    data = Dataset(spark, data_dir)
    job = SettledFlowsJob(
        spark,
        data.workspace.path("stream"),
        data.funnel_with_goods,
        remove=data.workspace.remove,
    )
    flows_df = replay(job, "arrived_at", data.raw)
    id_cols = ("flusso_id", "user_id", "local_day", "session_ids")
    return flows_df.select(*id_cols, *OUTCOME_COLUMNS, "total_errors", "categorie_beni")


def stream_actions_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest normalised, deduplicated actions into the store and aggregate them by day and action type."""
    data = Dataset(spark, data_dir)
    stored_df = replay(
        ActionIngestJob(spark, data.workspace.path("stream")), "arrived_at", data.raw
    )
    return stored_df.groupBy("local_day", "action_type").agg(
        *alias_columns(
            actions=F.count("*"),
            users=F.count_distinct("user_id"),
            action_keys=F.count_distinct("action_key"),
            duration_ms=sum_or_zero("duration"),
        )
    )


def stream_user_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel progress of each user's latest attempt, updated for late-arriving actions."""
    data = Dataset(spark, data_dir)
    return replay(
        UserProgressJob(spark, data.workspace.path("stream"), data.funnel),
        "arrived_at",
        data.raw,
    )


def stream_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate, server time and alerts per funnel step over sliding windows."""
    data = Dataset(spark, data_dir)
    return replay(
        StepHealthJob(spark, data.workspace.path("stream"), data.funnel),
        "arrived_at",
        data.raw,
    )


def stream_session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the actions of each session in ``user_sessions`` arrived on time."""
    data = Dataset(spark, data_dir)
    job = SessionCompletenessJob(spark, data.workspace.path("stream"))
    return replay(job, "arrived_at", data.table("user_sessions"), data.raw)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id and version, keeping the first delivery."""
    data = Dataset(spark, data_dir)
    deduplicated_df = replay(
        EventDedupJob(spark, data.workspace.path("stream")),
        "received_at",
        data.table("collector_lines"),
    )
    return deduplicated_df.select(
        "event_id", "version", "receipt_id", "received_at", "local_day", "max_step"
    )


def stream_recent_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, dropping duplicates received within 48 hours of an emitted copy."""
    data = Dataset(spark, data_dir)
    job = WindowedEventDedupJob(spark, data.workspace.path("stream"))
    deduplicated_df = replay(job, "received_at", data.table("collector_lines"))
    return deduplicated_df.select(
        "receipt_id", "event_id", "version", "received_at", "local_day", "max_step"
    )


def stream_target_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dashboard totals, with resent events replacing their earlier copies."""
    data = Dataset(spark, data_dir)
    return replay(
        TargetTotalsJob(spark, data.workspace.path("stream")),
        "received_at",
        data.table("collector_lines"),
    )
