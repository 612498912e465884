"""Matchers defined by a Python rule that processes a user's day one match at a time.

The rule is a finite state machine, which lets it scale: it is compiled to a transition table once, matches are
evaluated in vectorised batches, and a heavy user's day can be split into slices. Each slice is first run from every
possible state; chaining those outcomes gives each slice its actual initial state. For rules that need an action's
time, session, name or URL, see ``operators.timed``.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowloom.funnel import Funnel
from flowloom.operators.actions import action_sort_columns
from flowloom.operators.flows import step_breakdown
from flowloom.operators.matching import filter_funnel_actions, step_names
from flowloom.operators.segmentation import USER_DAY
from flowloom.operators.skew import SLICE_COL, is_split, slice_columns
from flowloom.operators.spreading import repartition_by_keys
from flowloom.schemas import INT, LONG, make_schema, drop_fields

MAX_STATES = 256


class MatchDecision(IntEnum):
    """A rule's decision for a match. ``ASSIGN`` has no effect before the day's first ``OPEN``."""

    IGNORE = 0
    ASSIGN = 1
    OPEN = 2


Rule = Callable[[Hashable, int], tuple[Hashable, MatchDecision]]
"""Takes the current state and the next match's step index; returns the new state and the decision for that match."""


def strict_order_rule(funnel: Funnel) -> Rule:
    """Return a rule in which every entry opens a flow, and a flow may only repeat its step or advance by one."""

    def rule(highest_step: int | None, step: int) -> tuple[int | None, MatchDecision]:
        if step == funnel.steps[0].index:
            return step, MatchDecision.OPEN
        if highest_step is not None and step in (highest_step, highest_step + 1):
            return step, MatchDecision.ASSIGN
        return highest_step, MatchDecision.IGNORE

    return rule


def _count_since(flags: np.ndarray, start_indexes: np.ndarray) -> np.ndarray:
    """Count the set flags in each column from the row in ``start_indexes`` to the current row, inclusive."""
    counts = np.cumsum(flags, axis=0, dtype=np.int32)
    return counts - np.take_along_axis(counts - flags, start_indexes, axis=0)


class _StateMachine:
    """A rule compiled to transition tables over its reachable states, with the initial state numbered 0.

    A run's *progress* is a triple: its state, the number of flows opened, and the action count of the latest flow.
    """

    def __init__(self, rule: Rule, initial: Hashable, step_indexes: list[int]) -> None:
        states, transitions = [initial], []
        for state in states:
            outcomes = [rule(state, step) for step in step_indexes]
            states.extend(
                dict.fromkeys(target for target, _ in outcomes if target not in states)
            )
            if len(states) > MAX_STATES:
                raise ValueError(f"the rule reaches more than {MAX_STATES} states")
            transitions += [
                (states.index(target), int(decision)) for target, decision in outcomes
            ]
        self.step_indexes = np.array(step_indexes, np.int32)
        self.targets, self.verdicts = (
            np.array(transitions, np.uint8).reshape(len(states), len(step_indexes), 2).T
        )

    def read(self, batch: pa.RecordBatch, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run each slice in the batch from several starts; ``starts[0]`` is for a slice begun in an earlier batch.

        Returns each match's row and step and, per start, its decision and the resulting progress. Each match is a
        state transition function; a prefix scan by recursive doubling composes them for all slices in a few passes.
        """
        row, step = np.nonzero(
            batch["steps"].to_numpy()[:, None] >> np.arange(len(self.step_indexes)) & 1
        )
        slice_id = np.cumsum(batch["_first"].to_numpy(zero_copy_only=False))[row]
        position = np.arange(len(row))
        slice_start = np.searchsorted(slice_id, slice_id)
        composed, stride = self.targets[step], 1
        while len(pending := np.flatnonzero(position - slice_start >= stride)):
            composed[pending] = np.take_along_axis(
                composed[pending], composed[pending - stride], axis=1
            )
            stride *= 2

        initial_state, flows_before, actions_before = starts[slice_id].transpose(
            2, 0, 1
        )
        state = np.take_along_axis(composed, initial_state, axis=1)
        state_before = np.where(
            (position == slice_start)[:, None], initial_state, np.roll(state, 1, axis=0)
        )
        decision = self.verdicts[step[:, None], state_before]
        opens_flow = decision == MatchDecision.OPEN
        is_accepted = decision != MatchDecision.IGNORE
        adds_action = opens_flow | (
            is_accepted
            & (_count_since(is_accepted, np.searchsorted(row, row)[:, None]) == 1)
        )
        flows_opened = _count_since(opens_flow, slice_start[:, None])
        action_count = _count_since(
            adds_action,
            np.maximum.accumulate(
                np.where(opens_flow, position[:, None], slice_start[:, None])
            ),
        )
        progress = np.stack(
            [
                state,
                flows_before + flows_opened,
                action_count + actions_before * (flows_opened == 0),
            ],
            axis=2,
        )
        return row, step, decision, progress

    def explore(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run every slice from every state and emit its last row with the final progress for each initial state."""
        initial_progress = current_progress = np.arange(self.targets.shape[1])[
            :, None
        ] * np.array([1, 0, 0])
        for batch in batches:
            row, _, _, progress = self.read(
                batch,
                np.array(
                    [current_progress, *[initial_progress] * batch["_first"].true_count]
                ),
            )
            current_progress = progress[-1]
            last_rows = np.flatnonzero(batch["_last"].to_numpy(zero_copy_only=False))
            outcomes = progress[np.searchsorted(row, last_rows, "right") - 1].tolist()
            yield batch.take(last_rows).append_column(
                "outcomes", pa.array(outcomes, pa.list_(pa.list_(pa.int64())))
            )

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run every slice from the ``_start`` on its first row and emit one row per match assigned to a flow."""
        current_progress = np.zeros(3, np.int64)
        for batch in batches:
            starts = np.append(
                current_progress, batch["_start"].flatten().to_numpy()
            ).reshape(-1, 1, 3)
            row, step, decision, progress = self.read(batch, starts)
            current_progress = progress[-1]
            _, flow_numbers, action_numbers = progress[:, 0].T.astype(np.int32)
            is_assigned = (decision[:, 0] != MatchDecision.IGNORE) & (flow_numbers > 0)
            yield (
                batch.drop_columns(["steps", "_first", "_start"])
                .take(row[is_assigned])
                .append_column("flusso_number", pa.array(flow_numbers[is_assigned]))
                .append_column("action_no", pa.array(action_numbers[is_assigned]))
                .append_column(
                    "step_index", pa.array(self.step_indexes[step[is_assigned]])
                )
            )


def _propagate_slice_state(slices: pd.DataFrame) -> pd.DataFrame:
    """Compute the initial progress of each slice of one user's day."""
    slices = slices.sort_values(SLICE_COL)
    starts = []
    state = flow_count = action_count = 0
    for outcomes in slices["outcomes"]:
        starts.append([state, flow_count, action_count])
        state, flows_opened, latest_action_count = outcomes[state]
        flow_count = flow_count + flows_opened
        action_count = latest_action_count + (0 if flows_opened else action_count)
    return slices.drop(columns="outcomes").assign(_start=starts)


def _sort_within_slices(matched_df: DataFrame, slice_keys: list[str]) -> DataFrame:
    """Make each slice contiguous within one partition, in action order, and flag its ``_first`` and ``_last`` rows."""
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        *action_sort_columns(matched_df), "action_id"
    )
    position = F.row_number().over(slice_window)
    position_cols = {
        "_position": position,
        "_first": position == 1,
        "_last": F.lead("steps").over(slice_window).isNull(),
    }
    return matched_df.withColumns(position_cols).sortWithinPartitions(
        *slice_keys, "_position"
    )


def _slice_initial_states(
    split_df: DataFrame, machine: _StateMachine, slice_keys: list[str]
) -> DataFrame:
    sorted_df = _sort_within_slices(split_df, slice_keys).select(
        *slice_keys, "steps", "_first", "_last"
    )
    outcomes_df = sorted_df.mapInArrow(
        machine.explore,
        make_schema(sorted_df.schema, outcomes=ArrayType(ArrayType(LONG))),
    )
    schema = make_schema(
        drop_fields(sorted_df.schema, "steps", "_first", "_last"),
        _start=ArrayType(LONG),
    )
    return (
        outcomes_df.select(*slice_keys, "outcomes")
        .groupBy(*USER_DAY)
        .applyInPandas(_propagate_slice_state, schema)
    )


@dataclass(frozen=True)
class SequentialMatcher:
    """A matcher for ``reconstruct_flows`` that applies ``rule`` to each user's day, starting from ``initial``."""

    funnel: Funnel
    rule: Rule
    initial: Hashable = None

    def __call__(self, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
        machine = _StateMachine(
            self.rule, self.initial, [step.index for step in self.funnel.steps]
        )
        slice_keys = [*USER_DAY, *slice_columns(actions)]
        matched_df = repartition_by_keys(
            filter_funnel_actions(
                actions.where(F.isnotnull("start_time")), self.funnel
            ),
            slice_keys,
        )
        initial_progress = F.array_repeat(F.lit(0).cast("long"), 3)
        if SLICE_COL in slice_keys:
            matched_df = matched_df.join(
                _slice_initial_states(
                    matched_df.where(is_split()), machine, slice_keys
                ),
                slice_keys,
                "left",
            )
            initial_progress = F.coalesce("_start", initial_progress)
        action_cols = (*USER_DAY, "action_id", "session_id", "start_time")
        initial_progress = F.when(F.col("_first"), initial_progress).alias("_start")
        sorted_df = _sort_within_slices(matched_df, slice_keys).select(
            *action_cols, "steps", "_first", initial_progress
        )
        schema = make_schema(
            sorted_df.select(*action_cols).schema,
            flusso_number=INT,
            action_no=INT,
            step_index=INT,
        )
        assignments = sorted_df.mapInArrow(machine.assign, schema)
        return (
            step_breakdown(assignments.withColumns(step_names(self.funnel))),
            assignments,
        )
