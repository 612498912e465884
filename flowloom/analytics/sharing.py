"""Detect shared accounts: user tags used concurrently by several people, whom flows cannot distinguish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.operators.actions import conform_actions, is_tagged
from flowloom.operators.ordered import with_running_total
from flowloom.operators.segmentation import FLOW_KEY
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import checkpoint_eagerly


def _count_overlaps(
    intervals: DataFrame, keys: Sequence[str], heavy_keys: HeavyKeys
) -> DataFrame:
    """Count, per group, the closed intervals, those that overlap another, and the overlapping pairs.

    A sweep line counts pairs without materializing them: each interval overlaps those that are open when it starts.
    """
    starts = F.col("starts")
    ends = F.col("ends")
    open_before = F.col("open_after") - F.col("starts") + F.col("ends")
    endpoints = (
        intervals.select(
            *keys,
            F.posexplode(F.array("first_start", "last_start")).alias("side", "at"),
        )
        .groupBy(*keys, "at")
        .agg(
            *alias_columns(
                starts=F.count_if(F.col("side") == 0),
                ends=F.count_if(F.col("side") == 1),
            )
        )
    )
    open_counts = with_running_total(
        heavy_keys.sliced(endpoints, "at"), keys, ["at"], "open_after", starts - ends
    )
    new_pairs = starts * open_before + F.shiftright(starts * (starts - 1), 1)
    return (
        with_running_total(
            open_counts, keys, ["at"], "busy_spell", (open_before == 0).cast("int")
        )
        .groupBy(*keys, "busy_spell")
        .agg(*alias_columns(starts=F.sum(starts), pairs=F.sum(new_pairs)))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                sessions=F.sum(starts),
                overlapping_sessions=F.sum(starts) - F.count_if(starts == 1),
                overlapping_pairs=F.sum("pairs"),
            )
        )
    )


def detect_shared_accounts(raw_actions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count each user's sessions, sessions that overlap in time, and flows that contain overlapping sessions.

    A user's session interval runs from the earliest to the latest start time of their actions in that session.
    """
    user_session_key = ["user_id", "session_id"]
    actions = (
        conform_actions(raw_actions)
        .filter(is_tagged())
        .dropna(subset=["session_id", "start_time"])
    )
    interval_bounds = alias_columns(
        first_start=F.min("start_time"), last_start=F.max("start_time")
    )
    intervals = checkpoint_eagerly(
        actions.groupBy(user_session_key).agg(*interval_bounds)
    )
    heavy_keys = HeavyKeys.find(intervals, "user_id")
    flow_sessions = checkpoint_eagerly(
        assignments.select(*FLOW_KEY, "session_id").distinct()
    )
    flow_counts = (
        flow_sessions.select(*FLOW_KEY)
        .distinct()
        .join(
            _count_overlaps(
                flow_sessions.join(intervals, user_session_key), FLOW_KEY, heavy_keys
            ),
            list(FLOW_KEY),
            "left",
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                n_flussi=F.count("*"),
                mixed_flussi=F.count_if(F.col("overlapping_pairs") > 0),
            )
        )
    )
    return (
        _count_overlaps(intervals, ["user_id"], heavy_keys)
        .join(flow_counts, "user_id", "left")
        .fillna(0)
    )
