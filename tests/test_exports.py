"""Tests for exported events, traces, reports and tables."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from flowloom.plans.build import build_flow_tables
from flowloom.plans.report import write_metrics_report
from flowloom.sources.tables import API_NAMES
from tests.builders import ENTRY, SHOP_FUNNEL, make_action, make_df, make_worked_example


def read_part_files(directory: Path) -> list[str]:
    return [
        path.read_text(encoding="utf-8") for path in sorted(directory.rglob("part-*"))
    ]


def read_json_elements(directory: Path) -> list[dict]:
    return [
        element for text in read_part_files(directory) for element in json.loads(text)
    ]


@pytest.fixture(scope="module")
def actions_dir(spark, tmp_path_factory):
    """Write the worked example and an untagged action to Parquet with the API's column names, and return the path."""
    path = str(tmp_path_factory.mktemp("input") / "actions")
    make_df(
        spark, [*make_worked_example(), make_action(ENTRY, 0, user_id=None)]
    ).withColumnsRenamed(API_NAMES).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def no_actions_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("input") / "actions")
    make_df(spark, []).write.parquet(path)
    return path


def test_report_without_flows(spark, no_actions_dir, tmp_path):
    build_flow_tables(spark, no_actions_dir, str(tmp_path), SHOP_FUNNEL)
    assert write_metrics_report(
        spark, str(tmp_path), str(tmp_path), SHOP_FUNNEL
    ).isEmpty()
    (report,) = map(json.loads, read_part_files(tmp_path / "report"))
    assert report["overview"]["n_flussi"] == 0 and report["flusso_timings"][
        "active_s"
    ] == {"count": 0}
