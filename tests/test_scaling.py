"""Tests that compute and memory costs grow at most linearly with input size. All test data is synthetic."""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from flowloom.analytics.report import build_flow_traces
from flowloom.days import DAY_MS
from flowloom.operators import actions, sessions
from flowloom.operators.reconstruction import normalize_actions_with_id
from flowloom.operators.segmentation import assign_steps
from flowloom.operators.skew import HeavyKeys
from flowloom.operators.spreading import TASK_BYTES_CONF, prefilter_by_key_hash
from flowloom.plans import shipping
from flowloom.plans.extract import extract_days
from flowloom.sources.day_store import DayStore, count_by_day
from flowloom.sources.tables import ParquetTable
from flowloom.streaming.actions import ActionIngestJob
from flowloom.streaming.base import BatchLog
from flowloom.streaming.progress import UserProgressJob
from tests.builders import (
    ENTRY,
    PREFIXES,
    SHOP_FUNNEL,
    SIGN,
    T0,
    make_action,
    make_attempt,
    day,
    make_df,
    make_timestamp,
    generate_edge_case_actions,
    make_worked_example,
)


def get_plan_lines(df, capsys) -> list[str]:
    df.explain()
    return [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]


@pytest.fixture(scope="module")
def stored_raw(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw") / "with space")
    make_df(spark, generate_edge_case_actions(3)).write.parquet(path)
    return spark.read.parquet(path)


def assert_same_rows_unordered(actual_df, expected_df) -> None:
    assert Counter(
        map(str, actual_df.select(*expected_df.columns).collect())
    ) == Counter(map(str, expected_df.collect()))


def test_action_ids_are_computed_after_deduplication_shuffle(stored_raw, capsys):
    with_ids_df = normalize_actions_with_id(stored_raw, SHOP_FUNNEL)
    plan = get_plan_lines(with_ids_df, capsys)
    shuffle_index = next(
        index for index, line in enumerate(plan) if line.startswith("Exchange")
    )
    assert not any("sha2" in line for line in plan[shuffle_index:])
    assert_same_rows_unordered(
        with_ids_df,
        actions.normalize_actions(
            actions.with_action_id(stored_raw), carry=["action_id"]
        ),
    )


def test_traces_for_skewed_users_do_not_shuffle_collected_lists(spark, capsys):
    raw_df = make_df(spark, make_worked_example())
    traces_df = build_flow_traces(
        assign_steps(
            raw_df, SHOP_FUNNEL, heavy=HeavyKeys("user_id", frozenset(["ann_b"]))
        ),
        SHOP_FUNNEL,
    )
    shuffle_inputs = [
        child
        for line, child in pairwise(get_plan_lines(traces_df, capsys))
        if line.startswith("Exchange")
    ]
    assert not any(
        "partial_percentile" in line or "partial_collect_list(step" in line
        for line in shuffle_inputs
    )
    assert sorted(traces_df.collect()) == sorted(
        build_flow_traces(assign_steps(raw_df, SHOP_FUNNEL), SHOP_FUNNEL).collect()
    )


@pytest.mark.parametrize(("buckets", "most_doubtful"), [(2, 1000), (1 << 22, 20)])
def test_hash_prefilter_preserves_all_rows_and_has_no_false_negatives(
    spark, buckets, most_doubtful
):
    split_dfs = prefilter_by_key_hash(
        spark.range(1000), spark.range(0, 1000, 100), buckets
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert (
        set(range(0, 1000, 100)) <= set(candidate_ids)
        and len(candidate_ids) <= most_doubtful
    )


def test_deduplicates_and_range_partitions_by_time_in_one_shuffle(stored_raw, capsys):
    deduplicated_df = actions.deduplicate_by_time_range(stored_raw)
    (shuffle,) = [
        line
        for line in get_plan_lines(deduplicated_df, capsys)
        if line.startswith("Exchange")
    ]
    assert shuffle.startswith("Exchange rangepartitioning(start_time")
    assert_same_rows_unordered(
        deduplicated_df, stored_raw.drop("arrived_at").distinct()
    )


def test_late_data_check_compares_only_sessions_with_late_rows(spark):
    late_arrival = {"arrived_at": make_timestamp(9 * DAY_MS)}
    rows = [
        *make_attempt(0),
        *make_attempt(1),
        *make_attempt(1, **late_arrival),
        *make_attempt(2, session_id=None, **late_arrival),
        *make_attempt(3),
    ]
    with mock.patch.object(
        shipping, "first_arrivals", wraps=shipping.first_arrivals
    ) as first_arrivals_spy:
        assert shipping.find_late_days(make_df(spark, rows), SHOP_FUNNEL.zone) == [
            day(2)
        ]
    assert first_arrivals_spy.call_args.args[0].count() == 6


@pytest.fixture
def reshuffled():
    """Yield a function that returns the names of tables that needed an extra shuffle on write."""
    with mock.patch.object(
        ParquetTable, "_writer", autospec=True, side_effect=ParquetTable._writer
    ) as writer_spy:
        yield lambda: {
            Path(call.args[0].folder.path).name
            for call in writer_spy.call_args_list
            if not any(call.args[2:])
        }


def test_streamed_actions_are_deduplicated_around_latest_stored_start_time(
    spark, tmp_path, reshuffled
):
    job = ActionIngestJob(spark, str(tmp_path))
    first_batch = make_attempt(0)
    second_batch = [
        *first_batch,
        *[make_action(SIGN, offset_ms) for offset_ms in (4999, 5000, 5001)] * 2,
    ]
    for batch_id, rows in ((0, first_batch), (1, second_batch), (1, second_batch)):
        job.apply(make_df(spark, rows), batch_id)
    assert sorted(row.start_time - T0 for row in job.result().collect()) == [
        0,
        4999,
        5000,
        5000,
        5001,
    ]
    assert "actions" not in reshuffled()


def test_full_row_tiebreak_runs_only_for_sessions_with_tied_first_actions(either_spark):
    untied_rows = [
        make_action(ENTRY, offset_ms, city=city)
        for offset_ms, city in enumerate([None, "Roma", "Asti"])
    ]
    tied_rows = [
        make_action(ENTRY, 0, duration_ms, session_id="s2", city=city)
        for duration_ms, city in enumerate(["Pisa", "Asti", "Roma"])
    ]
    with mock.patch.object(
        sessions, "_firsts_by_action_order", wraps=sessions._firsts_by_action_order
    ) as tiebreak_spy:
        actual = sessions.session_attributes(
            make_df(either_spark, untied_rows + tied_rows)
        ).collect()
    assert sorted((row.session_id, row.city) for row in actual) == [
        ("s1", "Roma"),
        ("s2", "Pisa"),
    ]
    assert tiebreak_spy.call_args.args[0].count() == len(tied_rows)


def assert_tasks_scale_with_input(spark, directory: Path, transform) -> None:
    session = spark.newSession()
    path = str(directory / "with space")
    task_counts = []
    session.conf.set(TASK_BYTES_CONF, 1000)
    for _ in range(2):
        make_df(session, generate_edge_case_actions(3)).coalesce(1).write.mode(
            "append"
        ).parquet(path)
        task_counts.append(transform(session.read.parquet(path)).rdd.getNumPartitions())
    assert task_counts[0] > 4 and task_counts[1] >= 2 * task_counts[0]


def test_segmentation_task_count_scales_with_input(spark, tmp_path):
    assert_tasks_scale_with_input(
        spark, tmp_path, lambda raw_df: assign_steps(raw_df, SHOP_FUNNEL)
    )


def assert_shuffle_precedes_aggregation(df, capsys) -> None:
    """Assert that full action rows are not aggregated map-side, where the hash table would hold an entire input split."""
    shuffle_inputs = [
        child
        for line, child in pairwise(get_plan_lines(df, capsys))
        if line.startswith("Exchange")
    ]
    assert shuffle_inputs and not any(
        "Aggregate" in line and "dom_interactive_time" in line
        for line in shuffle_inputs
    )


def test_session_actions_avoids_map_side_aggregation(stored_raw, capsys):
    actions_df = actions.with_local_day(stored_raw)
    selected_df = sessions.session_actions(
        actions_df,
        actions_df.filter("session_id = 's1'").select("local_day", "session_id"),
    )
    assert_shuffle_precedes_aggregation(selected_df, capsys)
    assert_same_rows_unordered(
        selected_df,
        actions_df.filter("session_id = 's1'").drop("arrived_at").distinct(),
    )


def make_populated_store(spark, root: Path) -> DayStore:
    store = DayStore(spark, str(root))
    extract_days(
        make_df(spark, [*make_attempt(0), *make_attempt(1)] * 2),
        store,
        [day(0), day(1)],
        PREFIXES,
    )
    return store


def test_extract_write_reuses_deduplication_shuffle(spark, tmp_path, reshuffled):
    assert count_by_day(make_populated_store(spark, tmp_path).actions.read()) == {
        day(0): 2,
        day(1): 2,
    }
    assert "actions" not in reshuffled()


def test_finds_affected_user_days_without_rematching_batch(spark, tmp_path, capsys):
    job = UserProgressJob(spark, str(tmp_path), SHOP_FUNNEL)
    with mock.patch.object(
        BatchLog, "read_near", autospec=True, side_effect=BatchLog.read_near
    ) as read_near_spy:
        for batch_id, rows in enumerate(
            [[make_action(None, 0)], [*make_attempt(0), *make_attempt(1)]]
        ):
            job.apply(make_df(spark, rows), batch_id)
    assert not any(
        "action_name" in line
        for line in get_plan_lines(read_near_spy.call_args.args[1], capsys)
    )
    assert read_near_spy.call_args.args[1].columns == ["user_id", "local_day"]
    assert [(row.user_id, row.total_flussi) for row in job.result().collect()] == [
        ("ann_b", 2)
    ]


def test_normalize_timed_actions_avoids_map_side_aggregation(stored_raw, capsys):
    assert_shuffle_precedes_aggregation(
        actions.normalize_timed_actions(stored_raw), capsys
    )


def test_filter_and_projection_do_not_introduce_map_side_aggregation(
    stored_raw, capsys
):
    assert_shuffle_precedes_aggregation(
        actions.normalize_timed_actions(stored_raw)
        .filter("duration > 0")
        .select("city"),
        capsys,
    )


def test_normalize_actions_with_id_avoids_map_side_aggregation(stored_raw, capsys):
    assert_shuffle_precedes_aggregation(
        normalize_actions_with_id(stored_raw, SHOP_FUNNEL), capsys
    )


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return make_populated_store(spark, tmp_path_factory.mktemp("store")).extracts()


def test_extracts_with_fallback_avoids_map_side_aggregation(
    extracts, stored_raw, capsys
):
    assert_shuffle_precedes_aggregation(extracts.with_fallback(stored_raw), capsys)


def test_adopt_write_reuses_deduplication_shuffle(
    spark, tmp_path, extracts, reshuffled
):
    store = DayStore(spark, str(tmp_path))
    store.adopt(extracts)
    assert_same_rows_unordered(store.actions.read(), extracts.actions)
    assert "actions" not in reshuffled()


def test_merge_chunks_avoids_map_side_aggregation(stored_raw, capsys):
    merged_df = actions.merge_chunks(stored_raw, stored_raw.filter("duration > 0"))
    assert_shuffle_precedes_aggregation(merged_df, capsys)
    assert_same_rows_unordered(merged_df, stored_raw.drop("arrived_at").distinct())


def test_deduplication_task_count_scales_with_input(spark, tmp_path):
    assert_tasks_scale_with_input(spark, tmp_path, actions.normalize_actions)
