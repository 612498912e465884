"""Tests for restoring, upgrading and erasing previously shipped or stored data."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from flowloom.days import DAY_MS
from flowloom.functions.times import local_day
from flowloom.plans.erasure import erase_users
from flowloom.plans.history import restore_flow_tables, upgrade_events
from flowloom.plans.intake import store_collector_lines
from flowloom.schemas import COLLECTOR_LINES
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import ParquetTable
from tests.builders import (
    ENTRY,
    make_action,
    make_collector_lines,
    day,
    make_event_line,
    make_df,
)
from tests.stand_ins import SimulatedCrash, crash_on_call


def make_collector_lines_df(spark, *raw_lines: str):
    return make_df(spark, make_collector_lines(*raw_lines), COLLECTOR_LINES)


def test_rejects_year_zero_and_counts_steps_of_any_type(spark, tmp_path):
    lines_df = make_collector_lines_df(
        spark,
        make_event_line("a", day="0000-01-01"),
        make_event_line("b", day="0001-01-01", steps=[1, 2]),
    )
    events_df, rejected_df = store_collector_lines(lines_df, str(tmp_path))
    assert events_df.select("event_id", "n_steps").collect() == [("b", 2)]
    assert rejected_df.select("receipt_id", "verdict").collect() == [(0, "invalid")]


def test_erasure_matches_sessions_across_stores_and_resumes_after_crash(
    spark, tmp_path
):
    tagged_rows = [
        make_action(ENTRY, 0, user_id=" ann_b\t"),
        make_action(ENTRY, 0, user_id="Ann_b"),
    ]
    tagged_rows += [make_action(ENTRY, DAY_MS, user_id="bo")]
    untagged_rows = [
        make_action(ENTRY, 0, user_id=" ", start_time=None),
        make_action(ENTRY, 0, user_id=None, session_id=None),
    ]
    # The second line is truncated on purpose.
    lines_df = make_collector_lines_df(
        spark,
        make_event_line("a", userId="ann_b"),
        '{"event":{"userId":"ann_b","da',
        make_event_line("b"),
    )
    dfs_by_store = {
        "actions": make_df(spark, tagged_rows).withColumn(
            "local_day", local_day("start_time")
        ),
        "staged": make_df(spark, untagged_rows).withColumn(
            "local_day", local_day("start_time")
        ),
        "lines": lines_df.withColumn("local_day", F.lit(day(5))),
    }
    stores = {
        name: ParquetTable(
            HadoopFolder(spark, str(tmp_path / name)),
            dfs_by_store[name].schema,
            ("local_day",),
        )
        for name in dfs_by_store
    }
    for name, df in dfs_by_store.items():
        stores[name].append(df)
    unaffected_files = set(tmp_path.glob(f"actions/local_day={day(1)}/*"))

    def run_erasure(**options) -> set[tuple]:
        return set(
            erase_users(
                make_df(spark, [make_action(ENTRY, 0)]),
                stores,
                str(tmp_path / "state"),
                **options,
            ).collect()
        )

    remaining_partitions = {
        ("actions", day(0)),
        ("actions", day(1)),
        ("staged", day(0)),
        ("lines", day(5)),
    }
    assert run_erasure(dry_run=True) - {
        (*key, 1, 0, 0, 1) for key in remaining_partitions
    } == {
        ("actions", day(0), 2, 1, 0, 1),
        ("staged", None, 1, 0, 1, 0),
        ("lines", day(5), 3, 2, 0, 1),
    }
    with crash_on_call(ParquetTable, "empty_partition"), pytest.raises(SimulatedCrash):
        run_erasure()
    assert ("staged", None, 1, 0, 1, 0) in run_erasure()
    assert run_erasure() == {(*key, 1, 0, 0, 1) for key in remaining_partitions}
    assert set(tmp_path.glob(f"actions/local_day={day(1)}/*")) == unaffected_files
