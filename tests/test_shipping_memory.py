"""Tests that per-task memory for counting, enriching and sending stays bounded as input grows. All data is synthetic."""

from __future__ import annotations

from itertools import pairwise
from unittest import mock

import pytest
from flowloom.operators.skew import HeavyKeys
from flowloom.plans.shipping import backfill_days
from flowloom.sources.collector import DeliveryResult, CollectorClient
from flowloom.sources.ship_state import ShipState
from tests.builders import SHOP_FUNNEL, day
from tests.test_scaling import (
    assert_tasks_scale_with_input,
    make_populated_store,
    get_plan_lines,
)


@pytest.mark.parametrize("heavy", [[], ["s1"]])
def test_salted_join_task_count_scales_with_input(spark, tmp_path, heavy):
    def join_with_lookup(raw_df):
        lookup_df = raw_df.sparkSession.createDataFrame(
            [("s1", 1), ("s2", 2)], "session_id string, mark int"
        )
        return HeavyKeys("session_id", frozenset(heavy)).salted_join(
            raw_df, lookup_df, ["session_id"], "left", ["user_id"]
        )

    assert_tasks_scale_with_input(spark, tmp_path, join_with_lookup)


def test_single_day_is_sent_without_sorting(spark, tmp_path, capsys):
    extracts = make_populated_store(spark, tmp_path / "store").extracts()
    state = ShipState(spark, str(tmp_path / "state"))
    with mock.patch.object(
        CollectorClient,
        "send_lines",
        side_effect=lambda lines_df: {day(0): DeliveryResult(lines_df.count())},
    ) as mock_send:
        (result,) = backfill_days(
            extracts,
            state,
            SHOP_FUNNEL,
            CollectorClient(lambda body, headers: 200),
            day(0),
            day(0),
        )
    assert result.n_flussi == 1
    sorted_df = mock_send.call_args.args[0].sortWithinPartitions("local_day")
    assert not any("Sort" in line for line in get_plan_lines(sorted_df, capsys))
