"""Tests that per-task memory in an extract does not grow with input size. All test data is synthetic."""

from __future__ import annotations

from flowloom.operators.actions import with_local_day
from flowloom.operators.sessions import session_actions
from tests.builders import make_df, generate_edge_case_actions
from tests.test_scaling import assert_same_rows_unordered, get_plan_lines

DAY_SESSION_KEYS = ["local_day", "session_id"]


def test_session_filter_and_deduplication_share_one_shuffle(spark, capsys):
    actions_df = with_local_day(make_df(spark, generate_edge_case_actions(5)))
    plan = get_plan_lines(
        session_actions(
            actions_df, actions_df.filter("session_id = 's1'").select(*DAY_SESSION_KEYS)
        ),
        capsys,
    )
    (shuffle,) = [line for line in plan if "Exchange" in line]
    assert shuffle.startswith("Exchange rangepartitioning(local_day")
    assert not any("Join" in line or "HashAggregate" in line for line in plan)


def test_session_filter_matches_semi_join_for_duplicate_null_and_unmatched_keys(
    any_spark,
):
    actions_df = with_local_day(make_df(any_spark, generate_edge_case_actions(5)))
    keys_df = actions_df.filter("session_id IS DISTINCT FROM 's2'").select(
        *DAY_SESSION_KEYS
    )
    input_df = actions_df.filter("session_id IS DISTINCT FROM ' '")
    expected_df = (
        input_df.join(keys_df, DAY_SESSION_KEYS, "left_semi")
        .drop("arrived_at")
        .distinct()
    )
    assert 0 < expected_df.count() < input_df.count()
    assert_same_rows_unordered(session_actions(input_df, keys_df), expected_df)
