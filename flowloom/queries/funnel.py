"""Funnel reporting queries: conversion, paths, load and catalogue coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.analytics import catalog, conversion, load, paths
from flowloom.operators.events import enrich_flows
from flowloom.operators.flows import flow_outcomes, compute_flow_metrics
from flowloom.queries.dataset import Dataset


def funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel's overall totals and completion rate."""
    data = Dataset(spark, data_dir)
    return conversion.compute_funnel_overview(data.assignments, data.funnel)


def funnel_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow count and dwell time for each step."""
    return conversion.compute_funnel_by_step(Dataset(spark, data_dir).assignments)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off points for abandoned attempts by highest step and last action."""
    data = Dataset(spark, data_dir)
    return conversion.compute_funnel_dropoff(data.assignments, data.funnel)


def error_impact_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of flows with and without an error at each step."""
    data = Dataset(spark, data_dir)
    return conversion.compute_error_impact_by_step(data.assignments, data.funnel)


def completion_by_entry_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate by load time of the funnel's entry page."""
    data = Dataset(spark, data_dir)
    return conversion.compute_completion_by_entry_latency(data.assignments, data.funnel)


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and duration by browser, country and goods category, with all subtotals."""
    data = Dataset(spark, data_dir)
    flows_df = compute_flow_metrics(data.assignments, data.funnel_with_goods)
    return conversion.compute_conversion_by_segment(
        enrich_flows(flows_df, data.raw, data.funnel.zone)
    )


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between steps, including repeats, skips, backward transitions and exits."""
    return paths.compute_step_transitions(Dataset(spark, data_dir).assignments)


def top_flow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common paths through the funnel."""
    return paths.get_top_flow_paths(Dataset(spark, data_dir).assignments)


def retries_until_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of attempts and the time users need to complete the funnel."""
    data = Dataset(spark, data_dir)
    return paths.compute_retries_until_completion(data.assignments, data.funnel)


def hourly_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by local start hour, including all 24 hours of each day with at least one attempt."""
    data = Dataset(spark, data_dir)
    return load.count_flows_by_hour(
        flow_outcomes(data.assignments, data.funnel), data.funnel.zone
    )


def peak_concurrent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent attempts per day."""
    data = Dataset(spark, data_dir)
    return load.compute_peak_concurrent_flows(
        flow_outcomes(data.assignments, data.funnel)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all actions by key to find traffic that the catalogue misses or the matcher drops."""
    data = Dataset(spark, data_dir)
    return catalog.compute_catalog_coverage(data.raw, data.funnel)


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the daily funnel results would change if each step kept only its first variant."""
    data = Dataset(spark, data_dir)
    return catalog.compute_catalog_change_impact(
        data.raw, data.funnel, data.funnel.with_first_variants()
    )
