"""Tests that per-task memory with a custom matcher does not grow with input size. All test data is synthetic."""

from __future__ import annotations

import re

from flowloom.operators.reconstruction import reconstruct_flows
from flowloom.operators.sequential import SequentialMatcher, strict_order_rule
from flowloom.operators.spreading import TASK_BYTES_CONF
from tests.builders import SHOP_FUNNEL, make_df, generate_edge_case_actions
from tests.test_scaling import get_plan_lines


def test_reconstruction_shuffle_partition_counts_scale_with_input(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    path = str(tmp_path / "raw")
    min_partition_counts = []
    session.conf.set(TASK_BYTES_CONF, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    matcher = SequentialMatcher(SHOP_FUNNEL, strict_order_rule(SHOP_FUNNEL))
    for _ in range(2):
        make_df(session, generate_edge_case_actions(3)).coalesce(1).write.mode(
            "append"
        ).parquet(path)
        plan = "\n".join(
            get_plan_lines(
                reconstruct_flows(
                    session.read.parquet(path), SHOP_FUNNEL, matcher=matcher
                ).flows,
                capsys,
            )
        )
        min_partition_counts.append(
            min(
                map(
                    int,
                    re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan),
                )
            )
        )
    assert (
        min_partition_counts[0] > 4
        and min_partition_counts[1] >= 2 * min_partition_counts[0]
    )
