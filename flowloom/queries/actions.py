"""Queries on raw actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.analytics import navigation, sharing, timings
from flowloom.operators import actions
from flowloom.plans.intake import validate_actions
from flowloom.queries.dataset import Dataset
from flowloom.schemas import TIMING_COLUMNS


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per action of an identified user. The observed metric ``dropped`` counts the rest."""
    raw_df = Dataset(spark, data_dir).raw
    identity_columns = (
        "session_id",
        "user_id",
        "action_name",
        "action_key",
        "action_type",
        "target_url",
    )
    time_columns = (
        "start_time",
        "end_time",
        "local_day",
        "started_at",
        "ended_at",
        "duration_s",
    )
    return actions.normalize_actions(raw_df, report="dropped").select(
        *identity_columns, *time_columns, *TIMING_COLUMNS
    )


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions in global time order, with their per-user sequence number and preceding idle time."""
    return actions.action_timeline(Dataset(spark, data_dir).raw)


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, untagged, invalid-timing and late-arriving actions per day. Unusable rows are quarantined."""
    data = Dataset(spark, data_dir)
    return validate_actions(data.raw, data.workspace.path("intake"))


def apdex_by_action_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Apdex score per day and action key, for both funnel and non-funnel actions."""
    return timings.compute_apdex_by_action_key(
        actions.normalize_timed_actions(Dataset(spark, data_dir).raw)
    )


def link_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user tags that share sessions, since a tag change splits one attempt across users."""
    return navigation.link_user_tags(Dataset(spark, data_dir).raw)


def find_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each user tag has concurrent sessions and how many of its flows mix those sessions."""
    data = Dataset(spark, data_dir)
    return sharing.detect_shared_accounts(data.raw, data.assignments)


def completion_chance_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches the save step from each action key, from observed transitions."""
    data = Dataset(spark, data_dir)
    return navigation.compute_completion_probability_by_action(data.raw, data.funnel)
