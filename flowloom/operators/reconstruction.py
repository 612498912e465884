"""The one call from raw actions to flow tables, with the built-in matcher or the caller's own."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import with_pushdown_barrier
from flowloom.functions.text import stripped_or_null
from flowloom.funnel import Funnel
from flowloom.operators.actions import (
    action_sort_columns,
    clean_actions,
    deduplicate_actions,
    with_action_id,
)
from flowloom.operators.flows import (
    ASSIGNMENT_COLUMNS,
    build_flows,
    matcher_override_columns,
    step_breakdown,
    with_target_page_overrides,
)
from flowloom.operators.matching import step_names
from flowloom.operators.segmentation import (
    FLOW_KEY,
    USER_DAY,
    assign_steps,
    flusso_id,
    heavy_users,
)
from flowloom.operators.skew import (
    RANGE_SLICED_COL,
    SLICE_COL,
    HeavyKeys,
    slice_columns,
)
from flowloom.operators.spreading import repartition_by_keys, repartition_for_join
from flowloom.scratch import ZSTD_WRITE_OPTIONS, ScratchDirectory

Matcher = Callable[[DataFrame], tuple[DataFrame, DataFrame]]
"""Takes normalised actions, each with an ``action_id``, and returns a step breakdown and assignments.

Assignments need ``MATCHER_COLUMNS``. They may also have a ``step_label`` and a ``pagina``, which override the
funnel's unless blank and must be the same throughout a flow's step, and the flow's ``categorie_beni``.
Heavy users' actions come cut into slices, as ``operators.ordered`` expects them.
"""

MATCHER_COLUMNS = ("action_id", *FLOW_KEY, "action_no", "step_index")


@dataclass(frozen=True)
class FlowTables:
    """One row per flow, per assignment of an action to a step, and per flow and step.

    Pass ``matched_actions`` through ``by_user_day`` before running further flow operators on a large table.
    """

    flows: DataFrame
    matched_actions: DataFrame
    step_breakdown: DataFrame


@dataclass(frozen=True)
class Reconstruction(FlowTables):
    """The flow tables with all normalised ``actions`` and the bare ``assignments``, linked by ``action_id``."""

    actions: DataFrame
    assignments: DataFrame


def normalize_actions_with_id(raw: DataFrame, funnel: Funnel) -> DataFrame:
    """The normalised actions, each with its ``action_id``."""
    return clean_actions(with_action_id(deduplicate_actions(raw)), funnel.zone)


def slice_for_matching(actions: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Normalised actions as a matcher gets them."""
    return heavy.sliced_in_order(
        actions, [*USER_DAY, *action_sort_columns(actions), "action_id"]
    )


def _join_actions(
    assignments: DataFrame, actions: DataFrame, funnel: Funnel
) -> DataFrame:
    missing = [name for name in MATCHER_COLUMNS if name not in assignments.columns]
    if missing:
        raise ValueError(
            f"the matcher's assignments lack columns: {', '.join(missing)}"
        )
    names = [
        (
            F.coalesce(stripped_or_null(name), default)
            if name in assignments.columns
            else default
        ).alias(name)
        for name, default in step_names(funnel).items()
    ]
    labelled = assignments.select(
        *MATCHER_COLUMNS, *names, *({"categorie_beni"} & set(assignments.columns))
    )
    unknown = F.raise_error(
        F.concat_ws(
            " ", F.lit("the matcher assigned the unknown action_id"), F.hex("action_id")
        )
    )
    known = repartition_for_join(actions.drop(*FLOW_KEY), ["action_id"]).withColumn(
        "_known", F.lit(True)
    )
    return (
        labelled.join(known, "action_id", "left")
        # As a generator the check runs whichever columns are read, and cannot be mistaken for a join condition.
        .withColumn("_known", with_pushdown_barrier(F.coalesce("_known", unknown)))
        .withColumn("flusso_id", flusso_id())
        .drop("_known")
    )


def attach_actions(
    assignments: DataFrame, actions: DataFrame, funnel: Funnel
) -> DataFrame:
    """Join a matcher's assignments back to their actions, giving what ``assign_steps`` gives.

    A flow, or each slice of it, ends up in one task, so that one shuffle serves all measures. An assignment whose
    ``action_id`` names no action fails the job.
    """
    matched = repartition_by_keys(
        _join_actions(assignments, actions, funnel),
        [*FLOW_KEY, *slice_columns(actions)],
    )
    return (
        with_target_page_overrides(matched, funnel)
        if "pagina" in assignments.columns
        else matched
    )


def match_flows(
    raw: DataFrame,
    funnel: Funnel,
    matcher: Matcher | None = None,
    *,
    across_days: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """The assignments, with their actions' columns, of ``matcher`` or else of the built-in rules.

    A matcher sees all of ``raw`` at once and decides itself what midnight means, so it ignores ``across_days``.
    """
    if matcher is None:
        return assign_steps(raw, funnel, across_days=across_days, heavy=heavy)
    actions = slice_for_matching(
        normalize_actions_with_id(raw, funnel), heavy or heavy_users(raw, funnel.zone)
    )
    return attach_actions(matcher(actions)[1], actions, funnel)


def materialize_assignments(
    raw: DataFrame,
    funnel: Funnel,
    matcher: Matcher,
    workspace: ScratchDirectory,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """The columns of a matcher's ``match_flows`` that flows and events are made of, kept in ``workspace``.

    Matching reads the actions several times, and the flow operators do so with the assignments. Once both are stored,
    none of those readings repeats the shuffles that came before.
    """
    actions = workspace.keep(
        normalize_actions_with_id(raw, funnel), "actions", ZSTD_WRITE_OPTIONS
    )
    sliced = slice_for_matching(actions, heavy or heavy_users(raw, funnel.zone))
    assignments = matcher(sliced)[1]
    matched = _join_actions(assignments, sliced, funnel)
    needed = matched.select(
        *ASSIGNMENT_COLUMNS,
        "pagina",
        *matcher_override_columns(matched),
        *slice_columns(matched),
    )
    stored = workspace.keep(needed, "assignments", ZSTD_WRITE_OPTIONS)
    return (
        with_target_page_overrides(stored, funnel)
        if "pagina" in assignments.columns
        else stored
    )


def reconstruct_flows(
    raw: DataFrame,
    funnel: Funnel,
    *,
    across_days: bool = False,
    matcher: Matcher | None = None,
) -> Reconstruction:
    """Rebuild every funnel attempt in ``raw``.

    Midnight ends an attempt unless ``across_days`` is set. A ``matcher`` replaces the built-in rules; flows are
    measured in the same way whoever cut them.
    """
    actions = normalize_actions_with_id(raw, funnel)
    if matcher is None:
        matched = assign_steps(
            with_action_id(raw), funnel, across_days=across_days, carry=["action_id"]
        )
        breakdown = step_breakdown(matched)
        assignments = matched.select(*MATCHER_COLUMNS)
    elif across_days:
        raise ValueError("across_days applies to the built-in matcher only")
    else:
        sliced = slice_for_matching(actions, heavy_users(raw, funnel.zone))
        breakdown, assignments = matcher(sliced)
        matched = attach_actions(assignments, sliced, funnel)
    return Reconstruction(
        build_flows(matched, funnel),
        matched.drop(SLICE_COL, RANGE_SLICED_COL),
        breakdown,
        actions,
        assignments,
    )
