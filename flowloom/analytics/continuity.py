"""Check whether the current rules segment previously shipped events into the same flows.

Run this before migrating a deployment to a new matcher or catalog. The original raw actions are no longer retained,
so the check replays those embedded in the shipped events. A match shows that the new rules retain and segment these
actions the same way; it says nothing about actions that the old rules filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.identifiers import (
    EVENT_ID_PREFIX,
    event_id,
    extract_flow_id_user,
)
from flowloom.funnel import Funnel
from flowloom.operators.segmentation import USER_DAY, flusso_id, segment_flows
from flowloom.operators.skew import HeavyKeys, slice_columns
from flowloom.scratch import checkpoint_eagerly


def _explode_shipped_occurrences(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per event and action occurrence, with its ``steps`` bitmask and a flag for unknown steps."""
    user_id = extract_flow_id_user(
        F.substr("event_id", F.lit(len(EVENT_ID_PREFIX) + 1))
    )
    step_bits = [
        F.when(F.col("step.stepIndex") == step.index, funnel.bit(step))
        for step in funnel.steps
    ]
    return (
        events.select(
            "event_id",
            user_id.alias("user_id"),
            "local_day",
            F.explode("event.steps").alias("step"),
        )
        .withColumns(
            {
                "bit": F.coalesce(*step_bits, F.lit(0)).cast("long"),
                "action": F.explode("step.actions"),
            }
        )
        .filter(F.isnotnull("action.startTime"))
        .groupBy(
            *USER_DAY,
            "event_id",
            "action.seq",
            F.col("action.startTime").alias("start_time"),
        )
        .agg(*alias_columns(steps=F.bit_or("bit"), has_unknown_step=F.min("bit") == 0))
    )


def replay_shipped_flows(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Count, per day, the shipped events that the built-in rules reproduce. Requires the events' ``steps``.

    Each event with an action gets the first status that applies: ``trimmed`` if the rules drop one of its actions or
    steps, ``split`` if they divide it into multiple flows, ``renumbered`` if its id changes, otherwise ``unchanged``.
    """
    occurrences = checkpoint_eagerly(_explode_shipped_occurrences(events, funnel))
    order_by = ["start_time", "event_id", "seq"]
    sliced = HeavyKeys.find(occurrences, *USER_DAY).sliced_in_order(
        occurrences, [*USER_DAY, *order_by]
    )
    window = Window.partitionBy(*USER_DAY, *slice_columns(sliced)).orderBy(*order_by)
    sequenced = sliced.withColumns(
        {
            "position": F.row_number().over(window),
            "previous_steps": F.lag("steps").over(window),
        }
    )
    is_dropped = (
        F.isnull("flusso_number")
        | (F.col("kept_steps") != F.col("steps"))
        | F.col("has_unknown_step")
    )
    status = (
        F.when(F.bool_or(is_dropped), "trimmed")
        .when(F.min("flusso_number") < F.max("flusso_number"), "split")
        .when(F.bool_or(event_id(flusso_id()) != F.col("event_id")), "renumbered")
        .otherwise("unchanged")
    )
    event_statuses = (
        segment_flows(sequenced, funnel)
        .groupBy(*USER_DAY, "event_id")
        .agg(status.alias("verdict"))
    )
    counts = {
        name: F.count_if(F.col("verdict") == name)
        for name in ("unchanged", "renumbered", "split", "trimmed")
    }
    return event_statuses.groupBy("local_day").agg(
        *alias_columns(events=F.count("*"), **counts)
    )
