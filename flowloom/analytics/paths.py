"""Path analysis: step transitions, common paths and retries across attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import collect_in_order, alias_columns
from flowloom.funnel import Funnel
from flowloom.operators.flows import flow_outcomes
from flowloom.operators.ordered import (
    frame_through_current,
    with_lead,
    with_lag,
    with_running_total,
)
from flowloom.operators.quantiles import summarize_distribution
from flowloom.operators.segmentation import FLOW_KEY
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import checkpoint_eagerly

_ASSIGNMENT_ORDER = ("action_no", "step_index")


def compute_step_transitions(assignments: DataFrame) -> DataFrame:
    """Compute the frequency and median time gap of each step transition. A null ``to_step`` marks the end of a flow."""
    with_next = with_lead(
        assignments,
        FLOW_KEY,
        _ASSIGNMENT_ORDER,
        "next",
        F.struct("step_index", "start_time"),
    )
    transition_key = ["from_step", "to_step"]
    gap = F.col("next.start_time") - F.col("start_time")
    transition_columns = alias_columns(
        from_step=F.col("step_index"), to_step=F.col("next.step_index"), gap_ms=gap
    )
    # The window stays small: gaps sum to the flow's duration, so even a day-long flow has only thousands of distinct ones.
    is_first_in_flow = (
        F.row_number().over(
            Window.partitionBy(*FLOW_KEY, *transition_key).orderBy("gap_ms")
        )
        == 1
    )
    gap_counts = (
        with_next.groupBy(*FLOW_KEY, *transition_columns)
        .count()
        .withColumn("once_per_flow", is_first_in_flow)
    )
    gap_stats = summarize_distribution(
        gap_counts,
        transition_key,
        "gap_ms",
        {"median_gap_ms": 0.5},
        "count",
        n_flussi=F.count_if("once_per_flow"),
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("from_step"))
    return gap_stats.select(
        *transition_key,
        F.col("n_rows").alias("moves"),
        "n_flussi",
        share.alias("share"),
        "median_gap_ms",
    )


def build_flow_paths(assignments: DataFrame) -> DataFrame:
    """Build each flow's step sequence as a string like ``1>2>4>5>4>6``, collapsing consecutive duplicates."""
    with_previous = with_lag(
        assignments, FLOW_KEY, _ASSIGNMENT_ORDER, "previous_step", "step_index"
    )
    steps = collect_in_order(
        F.struct(*_ASSIGNMENT_ORDER), F.col("step_index").cast("string")
    )
    step_changes = with_previous.filter(
        ~F.col("step_index").eqNullSafe(F.col("previous_step"))
    )
    return step_changes.groupBy(*FLOW_KEY).agg(F.array_join(steps, ">").alias("path"))


def get_top_flow_paths(assignments: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most common paths with their share of all flows."""
    paths = checkpoint_eagerly(
        build_flow_paths(assignments)
        .groupBy("path")
        .agg(*alias_columns(n_flussi=F.count("*"), users=F.count_distinct("user_id")))
    )
    order_by = (F.desc("n_flussi"), "path")
    rank_window = Window.orderBy(*order_by)
    top_paths = (
        paths.orderBy(*order_by)
        .limit(limit)
        .withColumn("all_flows", paths.agg(F.sum("n_flussi")).scalar())
    )
    return top_paths.select(
        F.row_number().over(rank_window).alias("place"),
        *paths.columns,
        *alias_columns(
            share=F.col("n_flussi") / F.col("all_flows"),
            cumulative_share=F.sum("n_flussi").over(frame_through_current(rank_window))
            / F.col("all_flows"),
        ),
    )


def compute_retries_until_completion(
    assignments: DataFrame, funnel: Funnel
) -> DataFrame:
    """Group each user's flows into runs of attempts that end in a completion. Only the last run can be incomplete."""
    flows = checkpoint_eagerly(
        flow_outcomes(assignments, funnel, last_start=F.max("start_time"))
    )
    order_by = ("local_day", "flusso_number")
    success_flag = F.col("completed").cast("int")
    sliced = HeavyKeys.find(flows, "user_id").sliced(flows, "block_start")
    with_successes = with_running_total(
        sliced, ["user_id"], order_by, "successes", success_flag
    )
    return with_successes.groupBy(
        "user_id", (F.col("successes") - success_flag + 1).cast("int").alias("run_no")
    ).agg(
        *alias_columns(
            attempts=F.count("*"),
            first_flusso_id=F.min_by("flusso_id", F.struct(*order_by)),
            last_flusso_id=F.max_by("flusso_id", F.struct(*order_by)),
            succeeded=F.bool_or("completed"),
            n_days=F.array_size(F.collect_set("local_day")),
            span_ms=F.max("last_start") - F.min("block_start"),
        )
    )
