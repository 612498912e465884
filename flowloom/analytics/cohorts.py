"""Cohort analysis, with users grouped by the week of their first attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import null_to_zero
from flowloom.functions.text import stripped_or_null
from flowloom.funnel import Funnel
from flowloom.operators.flows import flow_outcomes
from flowloom.operators.ordered import frame_through_current
from flowloom.scratch import checkpoint_eagerly


def combine_attempts(
    assignments: DataFrame, events: DataFrame, funnel: Funnel
) -> DataFrame:
    """Union reconstructed flows with shipped events for days that have no flows.

    Events require ``userId`` and ``maxStep``. Their user ids are already trimmed, so all ids are trimmed to match.
    """
    flows = checkpoint_eagerly(
        flow_outcomes(assignments, funnel).select("user_id", "local_day", "completed")
    )
    days_with_flows = F.broadcast(flows.select("local_day").distinct())
    event_columns = alias_columns(
        user_id=F.col("event.userId"),
        completed=null_to_zero("event.maxStep") >= funnel.completion_step,
    )
    shipped = events.join(days_with_flows, "local_day", "left_anti").select(
        "local_day", *event_columns
    )
    return (
        flows.unionByName(shipped)
        .withColumn("user_id", stripped_or_null("user_id"))
        .filter(F.isnotnull("user_id"))
    )


def compute_weekly_cohorts(attempts: DataFrame) -> DataFrame:
    """Compute retention and cumulative converted users per cohort, for each week in which it has an attempt."""
    week = F.col("week")
    user_window = Window.partitionBy("user_id")
    cumulative_window = frame_through_current(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    cohort_users = F.first("active_users").over(cumulative_window)
    first_weeks = {
        "cohort_week": F.min(week),
        "converted_in": F.min(F.when(F.col("completed"), week)),
    }
    new_conversions = F.count_if(F.col("converted_in") == week)
    return (
        attempts.groupBy(
            "user_id", F.date_sub("local_day", F.weekday("local_day")).alias("week")
        )
        .agg(*alias_columns(attempts=F.count("*"), completed=F.bool_or("completed")))
        .withColumns(
            {
                name: first_week.over(user_window)
                for name, first_week in first_weeks.items()
            }
        )
        .groupBy("cohort_week", "week")
        .agg(
            *alias_columns(
                active_users=F.count("*"),
                n_flussi=F.sum("attempts"),
                won=new_conversions,
            )
        )
        .select(
            "cohort_week",
            *alias_columns(
                week_no=(F.datediff(week, "cohort_week") / 7).cast("int"),
                cohort_users=cohort_users,
            ),
            *("active_users", "n_flussi"),
            *alias_columns(
                converted_users=F.sum("won").over(cumulative_window),
                return_rate=F.col("active_users") / cohort_users,
            ),
        )
    )
