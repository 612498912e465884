"""Step catalog coverage and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import any_of, alias_columns
from flowloom.functions.numbers import sum_or_zero
from flowloom.funnel import Funnel
from flowloom.operators.actions import normalize_timed_actions
from flowloom.operators.flows import flow_outcomes, aggregate_outcomes
from flowloom.operators.matching import with_step_mask
from flowloom.operators.segmentation import (
    USER_DAY,
    assign_steps,
    heavy_users,
    assign_actions_to_flows,
)


def compute_catalog_coverage(raw_actions: DataFrame, funnel: Funnel) -> DataFrame:
    """Count actions per action key by status: ``unmatched``, ``before_entry``, ``assigned`` or dropped ``repeats``."""
    in_flow_status = F.when(F.col("kept_steps") != 0, "assigned").otherwise("repeats")
    status = F.when(F.isnull("flusso_number"), "before_entry").otherwise(in_flow_status)
    matched = assign_actions_to_flows(raw_actions, funnel).select(
        "action_key", "user_id", status.alias("fate")
    )
    unmatched = normalize_timed_actions(
        with_step_mask(raw_actions, funnel).filter(F.col("steps") == 0), funnel.zone
    )
    statuses = ("unmatched", "before_entry", "assigned", "repeats")
    return (
        matched.unionByName(
            unmatched.select("action_key", "user_id", F.lit("unmatched").alias("fate"))
        )
        .groupBy("action_key")
        .agg(
            *alias_columns(actions=F.count("*"), users=F.count_distinct("user_id")),
            *[F.count_if(F.col("fate") == name).alias(name) for name in statuses],
        )
    )


def compute_catalog_change_impact(
    raw_actions: DataFrame, old_funnel: Funnel, new_funnel: Funnel
) -> DataFrame:
    """Compare daily flow, completion and assignment counts under two funnels, and count the affected users."""
    metrics = {
        "flussi": "n_flussi",
        "completed": "completed",
        "assignments": "matched_rows",
    }
    heavy_keys = heavy_users(raw_actions, old_funnel.zone)

    def aggregate_by_user_day(prefix: str, funnel: Funnel) -> DataFrame:
        totals = aggregate_outcomes(
            flow_outcomes(assign_steps(raw_actions, funnel, heavy=heavy_keys), funnel),
            *USER_DAY,
        )
        return totals.select(
            *USER_DAY,
            *[
                F.col(column).alias(f"{prefix}_{name}")
                for name, column in metrics.items()
            ],
        )

    joined = aggregate_by_user_day("old", old_funnel).join(
        aggregate_by_user_day("new", new_funnel), list(USER_DAY), "full"
    )
    has_changed = any_of(
        ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in metrics
    )
    return joined.groupBy("local_day").agg(
        *[
            sum_or_zero(f"{prefix}_{name}").alias(f"{prefix}_{name}")
            for name in metrics
            for prefix in ("old", "new")
        ],
        F.count_if(has_changed).alias("users_affected"),
    )
