"""Funnel conversion metrics and the factors associated with drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import error_count, rounded_rate, sum_or_zero
from flowloom.funnel import Funnel
from flowloom.operators.flows import flow_outcomes, step_dwell
from flowloom.operators.quantiles import summarize_distribution, ranked_values
from flowloom.operators.segmentation import FLOW_KEY
from flowloom.scratch import checkpoint_eagerly

SEGMENT_DIMENSIONS = ("browser_type", "country", "categorie_beni")


def compute_funnel_overview(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Return a single row with the funnel's totals and completion rate."""
    flows_and_keys = assignments.groupingSets(
        [FLOW_KEY, ["action_key"]], *FLOW_KEY, "action_key"
    ).agg(*alias_columns(n_actions=F.count("*"), steps=F.collect_set("step_index")))
    is_flow = F.isnotnull("flusso_number")
    n_flows = F.count_if(is_flow)
    n_completed = F.count_if(is_flow & (F.array_max("steps") >= funnel.completion_step))
    return flows_and_keys.agg(
        *alias_columns(
            n_flussi=n_flows,
            completed=n_completed,
            abandoned=n_flows - n_completed,
            completion_rate=rounded_rate(n_completed, n_flows),
            n_matched_actions=sum_or_zero(F.when(is_flow, F.col("n_actions"))),
            n_unique_action_keys=F.count("action_key"),
            n_step_breakdown_rows=sum_or_zero(F.when(is_flow, F.array_size("steps"))),
        )
    )


def compute_funnel_by_step(assignments: DataFrame) -> DataFrame:
    """Compute each step's flow count, reach rate and dwell time in seconds, over flows with an action on that step."""
    is_highest = F.col("step_index") == F.max("step_index").over(
        Window.partitionBy(*FLOW_KEY)
    )
    step_stats = summarize_distribution(
        step_dwell(assignments).withColumn("is_highest", is_highest),
        ["step_index", "step_label"],
        F.col("step_end") - F.col("step_start"),
        n_actions=F.sum("n_actions"),
        ended_here=F.count_if("is_highest"),
    )
    # Each flow has one highest step, so this sums to the flow count. The unpartitioned window has one row per step.
    total_flows = F.sum("ended_here").over(Window.partitionBy())
    dwell_columns = {
        "min": "min_value",
        "max": "max_value",
        "mean": "mean",
        "median": "median",
        "p90": "p90",
        "p95": "p95",
    }
    return step_stats.select(
        "step_index",
        "step_label",
        F.col("n_rows").alias("n_flussi"),
        "n_actions",
        *alias_columns(
            reach_rate=rounded_rate("n_rows", total_flows),
            dwell_count=F.col("n_values"),
        ),
        *[
            (F.col(ms_column) / 1000).alias(f"dwell_{name}")
            for name, ms_column in (dwell_columns | {"sum": "total"}).items()
        ],
    )


def compute_funnel_dropoff(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Count abandoned flows by highest step and last action key."""
    last_action = F.max_by(
        F.struct("action_key", (error_count() > 0).alias("failed")), "action_no"
    )
    exits = checkpoint_eagerly(
        flow_outcomes(assignments, funnel, last=last_action)
        .filter(~F.col("completed"))
        .groupBy("max_step", F.col("last.action_key").alias("last_action_key"))
        .agg(
            *alias_columns(
                n_flussi=F.count("*"),
                users=F.count_distinct("user_id"),
                ended_on_error=F.count_if("last.failed"),
            )
        )
    )
    return exits.withColumn(
        "share", F.col("n_flussi") / exits.agg(F.sum("n_flussi")).scalar()
    )


def compute_error_impact_by_step(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Compute each step's stop rate with and without an error on that step, and the lift (ratio of the two rates)."""
    max_step = F.max("step_index").over(Window.partitionBy(*FLOW_KEY))
    outcomes = (
        assignments.groupBy(*FLOW_KEY, "step_index")
        .agg((F.sum(error_count()) > 0).alias("had_error"))
        .withColumn("max_step", max_step)
        .groupBy("step_index", "had_error")
        .agg(
            *alias_columns(
                n_flussi=F.count("*"),
                stopped_here=F.count_if(F.col("max_step") == F.col("step_index")),
                completed=F.count_if(F.col("max_step") >= funnel.completion_step),
            )
        )
        .withColumn("stop_rate", F.col("stopped_here") / F.col("n_flussi"))
    )
    baseline_rate = F.max(F.when(~F.col("had_error"), F.col("stop_rate"))).over(
        Window.partitionBy("step_index")
    )
    return outcomes.withColumn(
        "stop_rate_lift", F.try_divide("stop_rate", baseline_rate)
    )


def compute_completion_by_entry_latency(
    assignments: DataFrame, funnel: Funnel
) -> DataFrame:
    """Compute the completion rate per decile of the first action's duration. Ties fall in the same decile."""
    flows = flow_outcomes(
        assignments, funnel, opening_ms=F.min_by("duration", "action_no")
    )
    ranked = ranked_values(
        flows.filter(F.col("opening_ms") >= 0),
        [],
        "opening_ms",
        completed=F.count_if("completed"),
    )
    decile = F.call_function("div", 10 * F.col("n_below"), F.col("n_all")) + 1
    return (
        ranked.groupBy(decile.cast("int").alias("decile"))
        .agg(
            *alias_columns(
                n_flussi=F.sum("n"),
                min_duration=F.min("value"),
                max_duration=F.max("value"),
                completed=F.sum("completed"),
            )
        )
        .withColumn("completion_rate", F.col("completed") / F.col("n_flussi"))
    )


def compute_conversion_by_segment(
    enriched_flows: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute completion, distinct users and median duration over the cube of ``dimensions``, including subtotals.

    ``rolled_up`` is a grouping id with one bit set per rolled-up dimension. It distinguishes subtotals from nulls.
    """
    flows = checkpoint_eagerly(
        enriched_flows.select(*dimensions, "user_id", "completed", "duration_s")
    )
    grouping_columns = [
        F.when(
            F.col("rolled_up").bitwiseAND(1 << (len(dimensions) - position)) == 0,
            F.col(name),
        ).alias(name)
        for position, name in enumerate(dimensions, start=1)
    ]
    segments = flows.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    ).withColumn("segment", F.struct("rolled_up", *grouping_columns))
    durations = summarize_distribution(
        segments,
        ["segment"],
        "duration_s",
        {"median": 0.5},
        completed=F.count_if("completed"),
    )
    user_counts = segments.groupBy("segment").agg(
        F.count_distinct("user_id").alias("users")
    )
    return durations.join(user_counts, "segment").select(
        "segment.*",
        F.col("n_rows").alias("n_flussi"),
        "completed",
        "users",
        *alias_columns(
            completion_rate=F.col("completed") / F.col("n_rows"),
            median_duration_s=F.col("median"),
        ),
    )
