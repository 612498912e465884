"""The built-in matcher, which segments each user's matched actions into flows.

The rules, applied in action order and across sessions:

* an entry action opens a flow, unless it directly follows another entry action (a reload);
* other actions are assigned to the latest flow, or to no flow if none has opened yet;
* a non-repeatable step keeps only its first action in each flow.

Window functions apply the rules within a *slice*: one user's day or, for a heavy user, part of it. Where a flow can
span slices, each slice is aggregated to one row, and state is propagated across those rows to give each slice the
flow it inherits and that flow's state. Neither a user nor a flow therefore has to fit in one task. If flows span
days and there are no heavy users, a slice is a user's entire history and no propagation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column, alias_columns
from flowloom.functions.identifiers import build_flow_id
from flowloom.functions.numbers import null_to_zero
from flowloom.funnel import Funnel
from flowloom.operators.actions import (
    conform_actions,
    with_local_day,
    is_tagged,
    sequence_actions,
)
from flowloom.operators.matching import (
    ENTRY_BIT,
    has_any_step,
    filter_funnel_actions,
    explode_steps,
    step_names,
)
from flowloom.operators.ordered import frame_before_current, frame_through_current
from flowloom.operators.skew import SLICE_COL, HeavyKeys, is_split, slice_columns

USER_DAY = ("user_id", "local_day")

# Grouping by these columns rather than by the flow id lets Spark reuse the partitioning by user and day.
FLOW_KEY = (*USER_DAY, "flusso_number")


@cache
def flusso_id() -> Column:
    """Return the flow id column expression."""
    return build_flow_id(*FLOW_KEY).alias("flusso_id")


def heavy_users(raw_df: DataFrame, zone: str, across_days: bool = False) -> HeavyKeys:
    """Find users with too many actions for one task, counted per day or, with ``across_days``, in total."""
    tagged_df = with_local_day(conform_actions(raw_df).filter(is_tagged()), zone)
    return (
        HeavyKeys.find(tagged_df, "user_id")
        if across_days
        else HeavyKeys.find(tagged_df, *USER_DAY)
    )


def repartition_by_user_day(
    assignments: DataFrame, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Restore the matcher's output partitioning on a table of matched actions, for use by the flow operators.

    Heavy users are sliced, and rows are partitioned so that all metrics share one shuffle.
    """
    sliced_df = (heavy or HeavyKeys.find(assignments, *USER_DAY)).sliced_in_order(
        assignments, [*FLOW_KEY, "action_no"]
    )
    extra_keys = [SLICE_COL, "session_id"] if slice_columns(sliced_df) else []
    return sliced_df.repartition(*USER_DAY, *extra_keys)


def _non_repeatable_mask(funnel: Funnel) -> int:
    return funnel.bits(step for step in funnel.steps if not step.can_repeat)


def _clear_bits(steps: ColumnOrName, mask: ColumnOrName) -> Column:
    return as_column(steps).bitwiseAND(F.bitwise_not(null_to_zero(mask)))


def _segment_slices(
    matched_df: DataFrame, funnel: Funnel, slice_keys: list[str]
) -> DataFrame:
    """Apply the rules to each slice independently of earlier slices. Segment 0 precedes the first entry action."""
    slice_window = Window.partitionBy(*slice_keys).orderBy("position")
    opens_flow = has_any_step("steps", ENTRY_BIT)
    if funnel.entry_can_repeat:
        opens_flow = opens_flow & ~has_any_step(
            null_to_zero("previous_steps"), ENTRY_BIT
        )
    non_repeatable_bits = {
        f"_last_{funnel.bit(step)}": funnel.bit(step)
        for step in funnel.steps
        if not step.can_repeat
    }
    segmented_df = matched_df.withColumns(
        {
            "_segment": F.count_if(opens_flow).over(
                frame_through_current(slice_window)
            ),
            "_opened_at": F.max(F.when(opens_flow, F.col("position"))).over(
                frame_through_current(slice_window)
            ),
        }
        | {
            last_seen: F.max(
                F.when(has_any_step("steps", bit), F.col("position"))
            ).over(frame_before_current(slice_window))
            for last_seen, bit in non_repeatable_bits.items()
        }
    )
    seen_exprs = [
        f"if({last_seen} >= coalesce(_opened_at, 0), {bit}, 0)"
        for last_seen, bit in non_repeatable_bits.items()
    ]
    return segmented_df.withColumn(
        "kept_steps", _clear_bits("steps", F.expr(" | ".join(["0L", *seen_exprs])))
    )


def _summarise_slices(
    segmented_df: DataFrame, funnel: Funnel, slice_keys: list[str]
) -> DataFrame:
    """Aggregate each slice to one row describing its boundaries and its last segment, ``tail``.

    The tail may continue into the next slice. ``sure`` counts its actions that are kept regardless of earlier slices.
    The others match only non-repeatable steps, so ``at_risk`` lists at most one action per such step.
    """
    has_repeatable_step = has_any_step("steps", ~_non_repeatable_mask(funnel))
    segments_df = segmented_df.groupBy(*slice_keys, "_segment").agg(
        F.struct(
            *alias_columns(
                ends_on_entry=F.max_by(has_any_step("steps", ENTRY_BIT), "position"),
                spent=F.bit_or(F.col("steps").bitwiseAND(_non_repeatable_mask(funnel))),
                sure=F.count_if(has_repeatable_step),
                at_risk=F.collect_list(
                    F.when(
                        ~has_repeatable_step & (F.col("kept_steps") != 0),
                        F.col("kept_steps"),
                    )
                ),
            )
        ).alias("tail")
    )
    return segments_df.groupBy(*slice_keys).agg(
        *alias_columns(
            starts_on_entry=F.min("_segment") == 1,
            last_segment=F.max("_segment"),
            tail=F.max_by("tail", "_segment"),
        )
    )


def _propagate_slice_state(
    summary_df: DataFrame, funnel: Funnel, slice_keys: list[str], scope_keys: list[str]
) -> DataFrame:
    """Compute the state each slice inherits from earlier slices with the same ``scope_keys``.

    ``_head`` is the segment that continues the ``_inherited`` flow: 1 if the slice starts with a reload, else 0.
    ``_shift`` is the offset that converts later segment numbers to per-day flow numbers.
    """
    order_cols = slice_keys[1:]
    scope_window = Window.partitionBy(*scope_keys).orderBy(*order_cols)
    day_window = Window.partitionBy(*USER_DAY).orderBy(*order_cols)
    flow_window = Window.partitionBy(*scope_keys, "open_flow").orderBy(*order_cols)

    starts_with_reload = F.col("starts_on_entry") & F.lag(
        "tail.ends_on_entry", 1, False
    ).over(scope_window)
    flows_opened = F.col("last_segment") - F.col("_head")
    retained_actions = F.filter(
        "tail.at_risk", lambda steps: _clear_bits(steps, "spent_before") != 0
    )
    flow_at_end = F.struct(
        *alias_columns(
            day=F.first("local_day").over(frame_through_current(flow_window)),
            number=F.first("opened_today").over(frame_through_current(flow_window)),
            spent=F.bit_or("tail.spent").over(frame_through_current(flow_window)),
            actions=F.sum(F.col("tail.sure") + F.array_size(retained_actions)).over(
                frame_through_current(flow_window)
            ),
        )
    )
    return (
        summary_df.withColumn(
            "_head", (F.lit(funnel.entry_can_repeat) & starts_with_reload).cast("int")
        )
        .withColumn(
            "open_flow", F.sum(flows_opened).over(frame_through_current(scope_window))
        )
        .withColumn(
            "opened_today", F.sum(flows_opened).over(frame_through_current(day_window))
        )
        .withColumn(
            "spent_before",
            F.bit_or("tail.spent").over(frame_before_current(flow_window)),
        )
        .withColumn("flow_at_end", F.when(F.col("open_flow") > 0, flow_at_end))
        .select(
            *slice_keys,
            "_head",
            (F.col("opened_today") - F.col("last_segment")).alias("_shift"),
            F.lag("flow_at_end").over(scope_window).alias("_inherited"),
        )
    )


def segment_flows(
    matched_df: DataFrame, funnel: Funnel, across_days: bool = False
) -> DataFrame:
    """Assign matched actions to flows. They must be sequenced per user and day and have ``previous_steps``.

    Adds ``flusso_number`` (null before the user's first flow), ``kept_steps`` (the matched steps minus repeats of
    non-repeatable steps) and ``action_no`` (the action's position among the flow's actions that keep a step).
    Flows end at midnight unless ``across_days`` is set. In that case ``local_day`` becomes the day the flow opened,
    and unsliced input must be sequenced per user only.
    """
    scope_keys = ["user_id"] if across_days else list(USER_DAY)
    slice_keys = (
        [*USER_DAY, *slice_columns(matched_df)]
        if slice_columns(matched_df)
        else scope_keys
    )
    segmented_df = _segment_slices(matched_df, funnel, slice_keys)
    segment_window = Window.partitionBy(*slice_keys, "_segment").orderBy("position")
    running_action_count = F.count_if(F.col("kept_steps") != 0).over(
        frame_through_current(segment_window)
    )

    if slice_keys == scope_keys:
        assigned_df = segmented_df.withColumns(
            {
                "flusso_number": F.nullif("_segment", F.lit(0)),
                "action_no": running_action_count,
            }
        )
        if across_days:
            in_flow = F.col("_segment") > 0
            opened_on = F.when(
                in_flow,
                F.first("local_day").over(frame_through_current(segment_window)),
            )
            flow_number = F.dense_rank().over(
                Window.partitionBy("user_id", "_opened_on").orderBy("_segment")
            )
            assigned_df = assigned_df.withColumn("_opened_on", opened_on).withColumns(
                {
                    "local_day": F.coalesce("_opened_on", "local_day"),
                    "flusso_number": F.when(in_flow, flow_number),
                }
            )
    else:
        multi_slice_df = (
            segmented_df if across_days else segmented_df.filter(is_split())
        )
        state_df = _propagate_slice_state(
            _summarise_slices(multi_slice_df, funnel, slice_keys),
            funnel,
            slice_keys,
            scope_keys,
        )
        is_new_flow = F.col("_segment") > F.col("_head")
        inherited = F.when(~is_new_flow, F.col("_inherited"))
        assigned_df = (
            segmented_df.join(state_df, slice_keys, "left")
            .fillna(0, ["_head", "_shift"])
            .withColumn("kept_steps", _clear_bits("kept_steps", inherited["spent"]))
            .withColumns(
                {
                    "flusso_number": F.when(
                        is_new_flow, F.col("_segment") + F.col("_shift")
                    ).otherwise(inherited["number"]),
                    "action_no": running_action_count
                    + null_to_zero(inherited["actions"]),
                }
            )
        )
        if across_days:
            assigned_df = assigned_df.withColumn(
                "local_day", F.coalesce(inherited["day"], "local_day")
            )
    number_cols = [F.col(name).cast("int") for name in ("flusso_number", "action_no")]
    return assigned_df.select(*matched_df.columns, "kept_steps", *number_cols)


def assign_actions_to_flows(
    raw_df: DataFrame,
    funnel: Funnel,
    *,
    across_days: bool = False,
    heavy: HeavyKeys | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Match and normalise raw actions, slice heavy users and apply ``segment_flows``.

    Pass precomputed ``heavy_users`` as ``heavy`` to skip the count job. ``carry`` lists extra columns to keep.
    """
    heavy = heavy or heavy_users(raw_df, funnel.zone, across_days)
    keys = ["user_id"] if across_days and not heavy.values else USER_DAY
    keep_cols = [*carry, "steps"]
    matched_df = sequence_actions(
        filter_funnel_actions(raw_df, funnel),
        keys,
        heavy,
        funnel.zone,
        keep_cols,
        previous_steps=F.col("steps"),
    )
    return segment_flows(matched_df, funnel, across_days).drop(
        "position", "previous_steps"
    )


def assign_steps(
    raw_df: DataFrame,
    funnel: Funnel,
    *,
    across_days: bool = False,
    heavy: HeavyKeys | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert raw actions to *assignments*: one row per action in a flow and step it counts towards.

    Takes the same options as ``assign_actions_to_flows``.
    """
    assigned_df = assign_actions_to_flows(
        raw_df, funnel, across_days=across_days, heavy=heavy, carry=carry
    )
    flow_actions_df = assigned_df.filter(F.isnotnull("flusso_number")).drop("steps")
    return explode_steps(flow_actions_df, funnel, "kept_steps").withColumns(
        {"flusso_id": flusso_id()} | step_names(funnel)
    )
