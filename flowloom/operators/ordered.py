"""Skew-tolerant running totals, row numbers and lag/lead for groups of any size.

A plain window sends a whole group to one task. When the DataFrame has a slice column (see ``operators.skew``), the
window runs per slice instead; each slice is reduced to one row, a second window runs over those rows, and its
result is joined back. Slice numbers must increase with the sort order, and keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column
from flowloom.functions.numbers import null_to_zero
from flowloom.operators.skew import SLICE_COL, is_split, slice_by_range, slice_columns


def frame_through_current(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    amount: Column,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row. ``amount`` must not be null."""
    partition_cols = [*keys, *slice_columns(df)]
    summed = df.withColumn(
        output_col,
        F.sum(amount).over(
            frame_through_current(
                Window.partitionBy(*partition_cols).orderBy(*order_by)
            )
        ),
    )
    if SLICE_COL not in partition_cols:
        return summed
    preceding_slices = frame_before_current(
        Window.partitionBy(*keys).orderBy(SLICE_COL)
    )
    offsets = (
        df.filter(is_split())
        .groupBy(*partition_cols)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *partition_cols, F.sum("_amount").over(preceding_slices).alias("_offset")
        )
    )
    return (
        summed.join(offsets, partition_cols, "left")
        .withColumn(output_col, F.col(output_col) + null_to_zero("_offset"))
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, without gaps."""
    return with_running_total(df, keys, order_by, output_col, F.lit(1))


def with_group_min(df: DataFrame, keys: Sequence[str], **values: Column) -> DataFrame:
    """Add the minimum of each named expression over the whole group."""
    partition_cols = [*keys, *slice_columns(df)]
    group_window = Window.partitionBy(*keys)
    if SLICE_COL not in partition_cols:
        return df.withColumns(
            {name: F.min(value).over(group_window) for name, value in values.items()}
        )
    slice_mins = df.groupBy(*partition_cols).agg(
        *[F.min(value).alias(name) for name, value in values.items()]
    )
    return df.join(
        slice_mins.withColumns(
            {name: F.min(name).over(group_window) for name in values}
        ),
        partition_cols,
    )


def with_global_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_cols: Sequence[str],
) -> DataFrame:
    """Return ``keys``, ``select_cols`` and ``place``, a 1-based row number over a whole table or a few huge groups.

    Suited to groups such as days. Rows are numbered within their sorted partitions, and only one offset per slice
    and group is broadcast.
    """
    partition_cols = [*keys, SLICE_COL]
    sliced = slice_by_range(
        df,
        [*keys, *order_by],
        *keys,
        *select_cols,
        F.monotonically_increasing_id().alias("_counter"),
    )
    preceding_row_count = null_to_zero(
        F.sum("rows").over(
            frame_before_current(Window.partitionBy(*keys).orderBy(SLICE_COL))
        )
    )
    offsets = (
        sliced.groupBy(*partition_cols)
        .agg(F.count("*").alias("rows"), F.min("_counter").alias("first"))
        .select(
            *partition_cols, (preceding_row_count + 1 - F.col("first")).alias("_offset")
        )
    )
    row_number = F.col("_counter") + F.col("_offset")
    return sliced.join(F.broadcast(offsets), partition_cols).select(
        *keys, *select_cols, row_number.alias("place")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add ``value`` from the previous row, or null on the group's first row."""
    return _with_offset_value(df, keys, order_by, output_col, value, -1)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add ``value`` from the next row, or null on the group's last row."""
    return _with_offset_value(df, keys, order_by, output_col, value, 1)


def _with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    value: ColumnOrName,
    offset: int,
) -> DataFrame:
    partition_cols = [*keys, *slice_columns(df)]
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    if SLICE_COL not in partition_cols:
        return df.withColumn(output_col, F.lead(value, offset).over(window))
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    wrapped_value = F.struct(as_column(value).alias("value"))
    shifted = df.withColumns(
        {
            "_near": F.lead(wrapped_value, offset).over(window),
            "_inner": F.lead(F.lit(True), -offset).over(window),
        }
    )
    boundary_values = shifted.filter(is_split() & F.isnull("_inner")).select(
        *partition_cols,
        F.lead(wrapped_value, offset)
        .over(Window.partitionBy(*keys).orderBy(SLICE_COL))
        .alias("_far"),
    )
    joined = shifted.join(boundary_values, partition_cols, "left")
    return joined.withColumn(output_col, F.coalesce("_near", "_far")["value"]).drop(
        "_near", "_inner", "_far"
    )
