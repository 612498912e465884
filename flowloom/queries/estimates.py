"""Approximate and ML queries, whose results are defined by quality bounds rather than exact values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.analytics import estimates
from flowloom.models import (
    clusters,
    completion,
    durations,
    forecast,
    next_action,
    step_mining,
)
from flowloom.operators.flows import flow_outcomes, compute_flow_metrics
from flowloom.plans.summaries import DailySummaries
from flowloom.queries.dataset import FIRST_SCORED_DAY, Dataset


def approx_timing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate timing percentiles per action key using only the stored daily sketches."""
    data = Dataset(spark, data_dir)
    summaries = DailySummaries(spark, data.workspace.path("summaries"))
    summaries.add_timings(data.raw)
    return summaries.timing_percentiles()


def approx_step_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per step for each day and trailing week using only the stored daily sketches."""
    data = Dataset(spark, data_dir)
    summaries = DailySummaries(spark, data.workspace.path("summaries"))
    summaries.add_users(data.raw, data.funnel)
    return summaries.step_users()


def sampled_funnel_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flow counts per step from a weighted sample of whole user-days, as a low-cost preview."""
    data = Dataset(spark, data_dir)
    sample_df = data.workspace.keep(
        estimates.sample_user_days(data.raw, data.funnel.zone), "sampled_user_days"
    )
    return estimates.estimate_funnel(data.raw, sample_df, data.funnel)


def predict_flow_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of each attempt in the last week, as of its first action."""
    data = Dataset(spark, data_dir)
    output_dir = data.workspace.path("model")
    return completion.predict_completion(
        data.assignments, data.funnel, FIRST_SCORED_DAY, output_dir
    ).rows


def predict_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next action key for each action in the last week."""
    data = Dataset(spark, data_dir)
    return next_action.predict_next_action(
        data.raw, FIRST_SCORED_DAY, data.workspace.path("model")
    ).rows


def learn_duration_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected duration of each action in the last week and flag slow outliers."""
    data = Dataset(spark, data_dir)
    return durations.learn_duration_baseline(
        data.raw, FIRST_SCORED_DAY, data.workspace.path("model")
    ).rows


def cluster_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attempt to one of five behavioural clusters."""
    data = Dataset(spark, data_dir)
    return clusters.cluster_flows(
        compute_flow_metrics(data.assignments, data.funnel),
        data.workspace.path("model"),
    )


def forecast_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly attempts for the last week from the preceding weeks, alongside the actual counts."""
    data = Dataset(spark, data_dir)
    flows_df = flow_outcomes(data.assignments, data.funnel)
    return forecast.forecast_hourly_flows(
        flows_df, FIRST_SCORED_DAY, data.workspace.path("model"), data.funnel.zone
    ).rows


def suggest_funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a draft step catalogue using only the action sequences."""
    return step_mining.suggest_funnel_steps(Dataset(spark, data_dir).raw)
