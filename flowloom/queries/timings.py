"""Queries that report timing metrics for funnel actions, steps and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.analytics import timings
from flowloom.functions.columns import alias_columns
from flowloom.operators.flows import step_dwell
from flowloom.plans.report import write_metrics_report, write_traces
from flowloom.queries.dataset import Dataset
from flowloom.sources.flow_tables import write_flow_tables


def step_dwell_and_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell time and the wait time until the next step, per flow and step."""
    steps_df = step_dwell(Dataset(spark, data_dir).assignments)
    time_cols = ("step_start", "step_end", "dwell_s", "wait_to_next_step_s")
    return steps_df.select("flusso_id", "step_index", "n_actions", *time_cols)


def action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format assignments for reporting: ISO timestamps, timings in seconds and milliseconds, non-null error counts."""
    return Dataset(spark, data_dir).assignments.select(
        "flusso_id", "step_index", *timings.get_action_record_columns()
    )


def stats_by_action_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the four timing metrics by funnel action type."""
    return timings.compute_action_statistics(
        Dataset(spark, data_dir).assignments, "action_type"
    )


def top_action_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 funnel action keys with the highest mean duration."""
    return timings.get_top_action_keys(Dataset(spark, data_dir).assignments)


def slowest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 slowest funnel actions by duration and the 20 slowest by server time."""
    return timings.get_slowest_actions(Dataset(spark, data_dir).assignments)


def step_latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a step's server time rose well above its recent baseline."""
    return timings.detect_step_latency_regressions(Dataset(spark, data_dir).assignments)


def action_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow tables, generate the timing report from them and return the report's statistics."""
    data = Dataset(spark, data_dir)
    funnel = data.funnel_with_goods
    tables_dir = data.workspace.path("tables")
    write_flow_tables(data.assignments, funnel, tables_dir)
    return write_metrics_report(
        spark, tables_dir, data.workspace.path("report"), funnel, compression="gzip"
    )


def flow_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a diagnostic JSON trace per flow and return one row per action with its step and flow metrics."""
    data = Dataset(spark, data_dir)
    traces_df = write_traces(
        data.assignments,
        data.funnel_with_goods,
        data.workspace.path("report"),
        compression="gzip",
    )
    steps_df = traces_df.select(
        "flusso_id", "completed", "server_ms", F.explode("steps").alias("step")
    )
    return steps_df.select(
        "*", F.posexplode("step.actions").alias("position", "action")
    ).select(
        "flusso_id",
        "step.step_index",
        *alias_columns(
            place=F.col("position") + 1,
            start_iso=F.col("action.start"),
            end_iso=F.col("action.end"),
        ),
        "action.duration_s",
        "action.server_ms",
        *alias_columns(
            session_id=F.col("action.sessionId"),
            action_name=F.col("action.actionName"),
            action_key=F.col("action.actionKey"),
        ),
        "action.request_errors",
        "action.js_errors",
        "step.dwell_s",
        "step.wait_to_next_step_s",
        *alias_columns(
            step_max_server_ms=F.col("step.server_ms.max").cast("long"),
            flow_max_server_ms=F.col("server_ms.max").cast("long"),
        ),
        "completed",
    )
