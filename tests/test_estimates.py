"""Tests for estimates against exact results, and for models on held-out days."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from flowloom import assign_steps
from flowloom.models.clusters import cluster_flows
from flowloom.models.completion import predict_completion
from flowloom.models.durations import learn_duration_baseline
from flowloom.models.forecast import forecast_hourly_flows
from flowloom.models.next_action import predict_next_action
from flowloom.models.step_mining import suggest_funnel_steps
from flowloom.operators.flows import compute_flow_metrics
from flowloom.queries import sql
from tests.builders import (
    SHOP_FUNNEL,
    make_action,
    make_attempt,
    day,
    make_df,
    generate_edge_case_actions,
)
from tests.comparing import assert_same_rows, collect_dicts, run_sql


@pytest.fixture(scope="module")
def data_dir(tables):
    return tables("sf0.1")


def compute_exact_result(table_name: str, query: str, data_dir: str) -> pd.DataFrame:
    """Run ``query`` with the SQL statement for ``table_name`` available as the CTE ``part``."""
    return pd.DataFrame(
        run_sql(f"WITH part AS ({sql.build_statement(table_name)}) {query}", data_dir)
    )


def test_suggested_steps_distinguish_nested_paths_and_ignore_unrelated_traffic(
    either_spark,
):
    steps = [
        "loading of page /shop",
        *(f"/api/v1/shop/form/{stage}" for stage in ("basket", "address", "pay")),
    ]
    sequences = [
        [steps[0], f"{steps[1]}/item-{n % 7}", *steps[2 : 4 - n % 3 // 2]]
        for n in range(60)
    ]
    sequences += [["loading of page /news", f"/api/news/{n}"] for n in range(2400)]
    rows = [
        make_action(name, offset_ms, session_id=f"s{n}")
        for n, sequence in enumerate(sequences)
        for offset_ms, name in enumerate(sequence)
    ]
    assert [
        row.patterns
        for row in sorted(suggest_funnel_steps(make_df(either_spark, rows)).collect())
    ] == [[step] for step in steps]


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    raw_df = make_df(spark, make_attempt(0))
    output_dir = str(tmp_path)
    assignments_df = assign_steps(raw_df, SHOP_FUNNEL)
    flows_df = compute_flow_metrics(assignments_df, SHOP_FUNNEL)
    assert (
        predict_completion(assignments_df, SHOP_FUNNEL, day(0), output_dir)
        .rows.first()
        .probability
        == 0.5
    )
    assert (
        predict_next_action(raw_df, day(0), output_dir).rows.first().predicted_key
        is None
    )
    assert {
        row.expected_ms
        for row in learn_duration_baseline(raw_df, day(0), output_dir).rows.collect()
    } == {1000}
    forecast_df = forecast_hourly_flows(
        flows_df, day(0), output_dir, SHOP_FUNNEL.zone
    ).rows
    assert {row.forecast_flussi for row in forecast_df.collect()} == {0}
    assert [row[3:] for row in cluster_flows(flows_df, output_dir).collect()] == [
        (0, 0.0)
    ]
    assert (
        cluster_flows(flows_df.limit(0), output_dir).isEmpty()
        and suggest_funnel_steps(raw_df.limit(0)).isEmpty()
    )


def test_models_score_edge_case_rows_deterministically(spark, tmp_path):
    raw_df = make_df(spark, generate_edge_case_actions(seed=9))
    assignments_df = assign_steps(raw_df, SHOP_FUNNEL)
    first_run, second_run = (
        collect_dicts(
            predict_completion(assignments_df, SHOP_FUNNEL, day(1), str(tmp_path)).rows
        )
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert (
        len(first_run)
        == compute_flow_metrics(assignments_df, SHOP_FUNNEL)
        .where(f"local_day >= '{day(1)}'")
        .count()
    )
    assert all(0 < row["probability"] < 1 for row in first_run)
    assert all(
        row.expected_ms > 0
        for row in learn_duration_baseline(raw_df, day(1), str(tmp_path)).rows.collect()
    )
