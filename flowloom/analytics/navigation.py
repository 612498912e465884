"""Action transitions within sessions, inside and outside the funnel, and linking of user tags by shared session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.funnel import Funnel
from flowloom.operators.absorption import solve_absorbing_chain
from flowloom.operators.actions import conform_actions, is_tagged, sequence_actions
from flowloom.operators.components import connected_components
from flowloom.operators.matching import has_any_step, with_step_mask
from flowloom.operators.ordered import with_lead, with_running_total
from flowloom.operators.sessions import find_heavy_sessions
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import checkpoint_eagerly


def build_session_sequences(
    raw_actions: DataFrame,
    keys: Sequence[str],
    zone: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``sequence_actions`` to rows with a session id, partitioned by ``keys``, which must include that id."""
    session_actions = raw_actions.filter(F.isnotnull("session_id"))
    return sequence_actions(
        session_actions,
        keys,
        find_heavy_sessions(session_actions),
        zone,
        passthrough_columns,
    )


def count_navigation_transitions(raw_actions: DataFrame, funnel: Funnel) -> DataFrame:
    """Count transitions between action keys, as input for ``solve_absorbing_chain``.

    A session converts at its first completing action; later transitions are ignored.
    """
    completion_mask = funnel.bits(
        step for step in funnel.steps if step.index >= funnel.completion_step
    )
    session_key = ["session_id"]
    order_by = ["position"]
    actions = build_session_sequences(
        with_step_mask(raw_actions, funnel), session_key, funnel.zone, ["steps"]
    )
    actions = actions.withColumn("completes", has_any_step("steps", completion_mask))
    with_next = with_lead(
        actions, session_key, order_by, "next", F.struct("action_key", "completes")
    )
    with_completions = with_running_total(
        with_next, session_key, order_by, "completions", F.col("completes").cast("int")
    )
    next_completes = F.col("next.completes").eqNullSafe(True)
    return (
        with_completions.filter(F.col("completions") == 0)
        .groupBy(
            *alias_columns(
                state=F.col("action_key"),
                next_state=F.when(~next_completes, F.col("next.action_key")),
                wins=next_completes,
            )
        )
        .agg(F.count("*").alias("n"))
    )


def compute_completion_probability_by_action(
    raw_actions: DataFrame, funnel: Funnel
) -> DataFrame:
    """Estimate completion probability and expected transitions per action key, modelling sessions as a Markov chain."""
    solution = solve_absorbing_chain(count_navigation_transitions(raw_actions, funnel))
    return solution.toDF("action_key", "visits", "completion_chance", "expected_moves")


def link_user_tags(raw_actions: DataFrame) -> DataFrame:
    """Group user tags into connected components linked by shared sessions. Returns one row per tag."""
    session_tags = checkpoint_eagerly(
        conform_actions(raw_actions)
        .filter(is_tagged())
        .select("session_id", "user_id")
        .distinct()
    )
    # Linking each tag to its session's minimum tag yields the same components as linking all pairs.
    tags_with_session = session_tags.filter(F.isnotnull("session_id"))
    session_owners = tags_with_session.groupBy("session_id").agg(
        F.min("user_id").alias("parent")
    )
    edges = (
        find_heavy_sessions(tags_with_session)
        .join(tags_with_session, session_owners, ["session_id"])
        .withColumnRenamed("user_id", "node")
    )
    components = connected_components(edges.filter(F.col("node") != F.col("parent")))

    tag_records = (
        session_tags.select("user_id")
        .unionByName(
            session_owners.select(F.col("parent").alias("user_id"), "session_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            components.withColumnRenamed("node", "user_id"), allowMissingColumns=True
        )
    )
    tag_aggregates = alias_columns(
        group_id=F.coalesce(F.min("parent"), "user_id"),
        owned_sessions=F.count("session_id"),
    )
    tags = checkpoint_eagerly(tag_records.groupBy("user_id").agg(*tag_aggregates))
    group_sizes = tags.groupBy("group_id").agg(
        *alias_columns(group_size=F.count("*"), group_sessions=F.sum("owned_sessions"))
    )
    return (
        HeavyKeys.find(tags, "group_id")
        .join(tags, group_sizes, ["group_id"])
        .select("user_id", *group_sizes.columns)
    )
