"""Deduplicate and number occurrences, the distinct (session, start time) pairs in a flow.

An action that matches two steps produces two assignments, and two actions in a session can start in the same
millisecond. Time breakdowns count each occurrence once, using a representative assignment: the one with the lowest
step index, then the lowest action number.

Time slices never split an occurrence, so a window function is sufficient. With range slices, which split a burst
by size, one occurrence can span many slices. Each slice is then pre-aggregated and only the summaries are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.operators.ordered import (
    frame_through_current,
    with_group_min,
    with_running_total,
)
from flowloom.operators.segmentation import FLOW_KEY
from flowloom.operators.skew import (
    RANGE_SLICED_COL,
    SLICE_COL,
    slice_columns,
    with_range_slices,
)


def _occurrence_window(assignments: DataFrame) -> WindowSpec:
    window = Window.partitionBy(
        *FLOW_KEY, *slice_columns(assignments), "start_time", "session_id"
    )
    return window.orderBy("step_index", "action_no")


def _with_occurrence_key(assignments: DataFrame) -> DataFrame:
    """Add the occurrence key as a struct, so that rows with a null session still match in joins."""
    return assignments.withColumn("_moment", F.struct("start_time", "session_id"))


def flag_representatives(assignments: DataFrame, **conditions: Column) -> DataFrame:
    """Add a flag per named condition, true for the first assignment in each occurrence that satisfies it."""
    if RANGE_SLICED_COL in assignments.columns:
        sort_key = F.struct("step_index", "action_no")
        candidate_keys = {
            name: F.when(condition, sort_key) for name, condition in conditions.items()
        }
        with_min_keys = with_group_min(
            _with_occurrence_key(assignments), [*FLOW_KEY, "_moment"], **candidate_keys
        )
        return with_min_keys.withColumns(
            {name: sort_key.eqNullSafe(F.col(name)) for name in conditions}
        ).drop("_moment")
    running_window = frame_through_current(_occurrence_window(assignments))
    flags = {
        name: condition & (F.count_if(condition).over(running_window) == 1)
        for name, condition in conditions.items()
    }
    return assignments.withColumns(flags)


def _number_across_slices(assignments: DataFrame) -> DataFrame:
    keyed = _with_occurrence_key(assignments).withColumn("_home", F.col(SLICE_COL))
    summary_keys = [*FLOW_KEY, "_moment", "step_index", "_home"]
    occurrence_window = Window.partitionBy(*summary_keys[:-2])
    step_window = Window.partitionBy(*summary_keys[:-1])
    summaries = keyed.groupBy(*summary_keys).agg(
        *alias_columns(_first=F.min("action_no"), _rows=F.count("*"))
    )
    summaries = summaries.select("*", "_moment.*").withColumns(
        {
            "leading_step": F.min("step_index").over(occurrence_window),
            "n_assignments": F.sum("_rows").over(occurrence_window),
            "_leader": F.min("_first").over(step_window),
        }
    )
    is_leading_step = F.col("step_index") == F.col("leading_step")
    seq_increment = (is_leading_step & (F.col("_first") == F.col("_leader"))).cast(
        "int"
    )
    order_by = ["start_time", "leading_step", "session_id", "step_index", "_first"]
    numbered = with_running_total(
        with_range_slices(summaries, [*FLOW_KEY, *order_by]),
        FLOW_KEY,
        order_by,
        "seq",
        seq_increment,
    )
    occurrence_lookup = numbered.select(
        *summary_keys,
        "leading_step",
        "n_assignments",
        "_leader",
        F.col("seq").cast("int"),
    )
    is_first_in_step = F.col("action_no") == F.col("_leader")
    flags = {
        "leads": is_first_in_step & is_leading_step,
        "leads_on_step": is_first_in_step,
    }
    return (
        keyed.join(occurrence_lookup, summary_keys)
        .withColumns(flags)
        .drop("_moment", "_home", "_leader")
    )


def number_occurrences(assignments: DataFrame) -> DataFrame:
    """Add ``seq``, the chronological number of each assignment's occurrence within its flow, and ``n_assignments``.

    ``leads`` flags the occurrence's representative in the flow; ``leads_on_step`` flags its representative per step.
    """
    if RANGE_SLICED_COL in assignments.columns:
        return _number_across_slices(assignments)
    occurrence_window = _occurrence_window(assignments)
    unbounded_window = occurrence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_step = F.lag("step_index").over(occurrence_window)
    flagged = assignments.withColumns(
        {
            "leads": previous_step.isNull(),
            "leads_on_step": ~previous_step.eqNullSafe(F.col("step_index")),
            "leading_step": F.min("step_index").over(unbounded_window),
            "n_assignments": F.count("*").over(unbounded_window),
        }
    )
    order_by = ["start_time", "leading_step", "session_id", "step_index", "action_no"]
    numbered = with_running_total(
        flagged, FLOW_KEY, order_by, "seq", F.col("leads").cast("int")
    )
    return numbered.withColumn("seq", F.col("seq").cast("int"))


def flow_occurrences(assignments: DataFrame) -> DataFrame:
    """Return one row per flow and occurrence, with the values of its representative assignment."""
    detail_cols = (
        "session_id",
        "start_time",
        "step_index",
        "action_key",
        "end_time",
        "duration",
    )
    return (
        number_occurrences(assignments)
        .filter("leads")
        .select("flusso_id", "seq", *detail_cols, "n_assignments")
    )
