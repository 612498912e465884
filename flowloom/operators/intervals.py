"""Overlap of half-open intervals, computed with a sweep line over their endpoints instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column
from flowloom.functions.numbers import sum_or_zero
from flowloom.operators.ordered import with_running_total
from flowloom.operators.skew import SLICE_COL, HeavyKeys, time_slice


def sweep_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    end: ColumnOrName,
    heavy_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Return one row per group and millisecond ``at`` in which an interval starts or ends.

    ``started`` counts the intervals that start at that point; ``open_before`` and ``open`` count those open just
    before it and from it onward. An interval must not end before it starts. The groups in ``heavy_keys`` are
    sliced by time; if it is omitted, all groups are.
    """

    def make_endpoint(timestamp: ColumnOrName, delta: int) -> Column:
        return F.struct(as_column(timestamp).alias("at"), F.lit(delta).alias("change"))

    endpoints = (
        intervals.select(
            *keys, F.inline(F.array(make_endpoint(start, 1), make_endpoint(end, -1)))
        )
        .groupBy(*keys, "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    sliced = (
        heavy_keys.sliced(endpoints, "at")
        if heavy_keys
        else endpoints.withColumn(SLICE_COL, time_slice("at"))
    )
    open_counts = with_running_total(sliced, keys, ["at"], "open", F.col("change"))
    return open_counts.select(
        *keys,
        "at",
        "started",
        (F.col("open") - F.col("change")).alias("open_before"),
        "open",
    )


def is_coverage_start() -> Column:
    """Return true for ``sweep_intervals`` rows where a merged interval starts."""
    return (F.col("open_before") == 0) & (F.col("open") > 0)


def is_coverage_end() -> Column:
    """Return true for ``sweep_intervals`` rows where a merged interval ends."""
    return (F.col("open_before") > 0) & (F.col("open") == 0)


def covered_length() -> Column:
    """Return an aggregate over ``sweep_intervals`` rows that computes the length of the union of the intervals."""
    # Partial sums of epoch milliseconds can overflow 64 bits before the starts and ends cancel out.
    timestamp = F.col("at").cast("decimal(28,0)")
    return sum_or_zero(
        F.when(is_coverage_end(), timestamp).when(is_coverage_start(), -timestamp)
    ).cast("long")
