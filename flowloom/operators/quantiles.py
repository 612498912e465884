"""Exact ranks and quantiles, computed without collecting a group's values in a single task.

Spark's ``percentile`` keeps all distinct values of a group in one aggregation buffer. Here the values are
counted first, the counts are ranked within narrow value buckets, and only one row per bucket is combined across
the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column, alias_columns
from flowloom.functions.numbers import null_to_zero
from flowloom.operators.ordered import frame_before_current
from flowloom.scratch import checkpoint_eagerly

REPORT_QUANTILES = {"median": 0.5, "p90": 0.9, "p95": 0.95}

# Log-scale buckets are 1% wide, so fewer than 9000 of them cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 100
_MAX_LOG_VALUE = 44


def ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    weight_col: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and distinct value, including null, with its rank within the group.

    ``n_rows`` counts the rows with the value and ``n`` is the same except that it is 0 for null. ``n_below``
    counts the group's smaller values and ``n_all`` all its non-null values. ``extra_aggs`` are additional aggregates
    per value. Keys may be null. For pre-aggregated input, ``weight_col`` names the column holding the row counts.
    """
    # Struct keys compare nulls as equal, so the join does not drop groups with null keys.
    group_exprs = [F.struct(*keys).alias("_group")] if keys else []
    group_cols = ["_group"] if keys else []
    log_magnitude = F.least(F.log1p(F.abs("value")), F.lit(_MAX_LOG_VALUE))
    bucket = null_to_zero(
        (F.signum("value") * log_magnitude * _BUCKETS_PER_LOG_UNIT).cast("int")
    )
    value_counts = checkpoint_eagerly(
        df.groupBy(*group_exprs, as_column(value).alias("value"))
        .agg(
            *alias_columns(
                n_rows=F.sum(weight_col) if weight_col else F.count("*"), **extra_aggs
            )
        )
        .withColumns(
            {
                "n": F.when(F.isnotnull("value"), F.col("n_rows")).otherwise(0),
                "_band": bucket,
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("n").alias("n"))
        .select(
            *group_cols,
            "_band",
            null_to_zero(
                F.sum("n").over(frame_before_current(group_window.orderBy("_band")))
            ).alias("n_below"),
            F.sum("n").over(group_window).alias("n_all"),
        )
    )
    n_below_in_bucket = F.sum("n").over(
        frame_before_current(Window.partitionBy(*group_cols, "_band").orderBy("value"))
    )
    return (
        value_counts.join(bucket_offsets, [*group_cols, "_band"])
        .withColumns(
            {"n_below": F.col("n_below") + null_to_zero(n_below_in_bucket)}
            | {k: F.col("_group")[k] for k in keys}
        )
        .drop("_group", "_band")
    )


def _quantile(fraction: float) -> Column:
    """Return an aggregate over ``ranked_values`` that interpolates at zero-based position ``fraction * (n - 1)``."""

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= rank, F.col("value")))

    position = (F.col("n_all") - 1) * fraction
    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float] = REPORT_QUANTILES,
    weight_col: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``min_value``, ``max_value``, ``mean``, the quantiles and ``total`` per group.

    Null values count only toward ``n_rows``; a group with only nulls has null statistics. ``extra_aggs`` are
    additional aggregates of the group's rows. They must be additive, because their partial results are summed.
    """
    weighted_sum = F.sum(F.col("value") * F.col("n"))
    return (
        ranked_values(df, keys, value, weight_col, **extra_aggs)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_rows=null_to_zero(F.sum("n_rows")),
                n_values=null_to_zero(F.sum("n")),
                min_value=F.min("value"),
                max_value=F.max("value"),
                mean=F.try_divide(weighted_sum, F.sum("n")),
                **{name: _quantile(fraction) for name, fraction in quantiles.items()},
                total=weighted_sum,
                **{name: F.sum(name) for name in extra_aggs},
            )
        )
    )
