"""Tests that skew-aware operators return the same results as their reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowloom.operators.batching import BatchLimits, pack_batches
from flowloom.operators.intervals import covered_length, sweep_intervals
from flowloom.operators.ordered import (
    with_lead,
    with_global_row_number,
    with_lag,
    with_row_number,
    with_running_total,
)
from flowloom.operators.quantiles import summarize_distribution
from flowloom.operators.skew import SLICE_COL, HeavyKeys, slice_by_range
from flowloom.schemas import DATE, LONG, TEXT, make_schema
from flowloom.sources.tables import create_local_df
from tests.builders import day
from tests.comparing import assert_same_rows


@pytest.fixture
def readings(splitting_spark):
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot", "hot", None, f"cold{n % 60}"]),
            n * 3000 - 90_000,
            choice([None, -4, 0, 7, n]),
        )
        for n in range(200)
    ]
    return create_local_df(
        splitting_spark, rows, make_schema(key=TEXT, start_time=LONG, value=LONG)
    )


def test_only_heavy_keys_are_sliced(readings):
    heavy_keys = HeavyKeys.find(readings, "key")
    assert heavy_keys.values == {"hot", None}
    slice_counts = dict(
        heavy_keys.sliced(readings)
        .groupBy("key")
        .agg(F.count_distinct(SLICE_COL))
        .collect()
    )
    assert slice_counts.pop("hot") > 30 and slice_counts.pop(None) > 20
    assert set(slice_counts.values()) == {1}
    assert SLICE_COL not in HeavyKeys("key").sliced(readings).columns


@pytest.mark.parametrize("by_range", [False, True])
def test_sliced_windows_match_native_window_functions(readings, by_range):
    df = readings.dropna(subset="key")
    partition_cols = [] if by_range else ["key"]
    order_cols = ["start_time"]
    sliced_df = (
        slice_by_range(df, order_cols, "*")
        if by_range
        else HeavyKeys.find(df, "key").sliced(df)
    )
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    amount = F.coalesce("value", F.lit(0))
    for actual_df, native_expr in [
        (with_row_number(sliced_df, partition_cols, order_cols, "x"), F.row_number()),
        (
            with_running_total(sliced_df, partition_cols, order_cols, "x", amount),
            F.sum(amount),
        ),
        (with_lag(sliced_df, partition_cols, order_cols, "x", "value"), F.lag("value")),
        (
            with_lead(sliced_df, partition_cols, order_cols, "x", "value"),
            F.lead("value"),
        ),
    ]:
        assert_same_rows(
            actual_df.select(*df.columns, "x"),
            df.withColumn("x", native_expr.over(window)),
        )


def test_global_row_number_is_contiguous_across_slices(readings):
    numbered_df = with_global_row_number(
        readings, [], ["key", "start_time"], readings.columns
    )
    native_row_number = (
        F.row_number().over(Window.orderBy("key", "start_time")).cast("long")
    )
    assert_same_rows(numbered_df, readings.withColumn("place", native_row_number))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_native_join(readings, how):
    lookup_rows = [("hot", 1), (None, 2), *((f"cold{n}", n) for n in range(30))]
    lookup_df = create_local_df(
        readings.sparkSession, lookup_rows, make_schema(key=TEXT, extra=LONG)
    )
    heavy_keys = HeavyKeys.find(readings, "key")
    expected_df = readings.join(lookup_df, "key", how)
    assert_same_rows(heavy_keys.join(readings, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        heavy_keys.salted_join(
            readings, lookup_df, ["key"], how, spread=["start_time"]
        ),
        expected_df,
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "worked": [1, 2, 4, 10, None],
        "single": [-5],
        "ties": [0] * 50 + [1] * 3,
        None: [
            int(rng.choice([-1, 1, 1]) * rng.lognormvariate(8, 2)) for _ in range(3000)
        ],
    }
    rows = [
        (key, value)
        for key, values in (groups | {"nulls": [None]}).items()
        for value in values
    ]
    summary_rows = summarize_distribution(
        create_local_df(spark, rows, make_schema(key=TEXT, x=LONG)), ["key"], "x"
    ).collect()
    stats_by_key = {row.key: row[1:] for row in summary_rows}
    assert stats_by_key.pop("nulls") == (1, 0, *[None] * 7)
    for key, values in groups.items():
        x = np.array([value for value in values if value is not None])
        expected = (
            len(values),
            len(x),
            x.min(),
            x.max(),
            x.mean(),
            *np.quantile(x, [0.5, 0.9, 0.95]),
            x.sum(),
        )
        assert stats_by_key[key] == pytest.approx(expected, rel=1e-12)


def test_sweep_counts_overlapping_intervals(spark):
    rng = random.Random(3)
    intervals = [
        (start, start + rng.choice([0, 1, 2, 9]))
        for start in rng.choices(range(-50, 150), k=60)
    ]
    open_counts = [
        sum(start <= tick < end for start, end in intervals) for tick in range(-50, 160)
    ]
    rows = [("k", start * 4000, end * 4000) for start, end in intervals]
    sweep_df = sweep_intervals(
        create_local_df(spark, rows, make_schema(key=TEXT, since=LONG, until=LONG)),
        ["key"],
        "since",
        "until",
    )
    assert sweep_df.agg(F.max("open"), covered_length()).first() == (
        max(open_counts),
        4000 * np.count_nonzero(open_counts),
    )


@pytest.mark.parametrize("lines", [1, 4, 8, 203])
def test_blockwise_batch_packing_matches_sequential_packing(splitting_spark, lines):
    choice = random.Random(lines).choice
    limits = BatchLimits(max_lines=4, max_bytes=1000)
    rows = [
        (day(day_offset), n * n, choice([1, 1, 100, 400, 500, 1000, 1200]))
        for day_offset in (0, 1)
        for n in range(lines)
    ]
    expected = []
    for local_day, receipt_id, size in rows:
        last_batch = expected[-1] if expected and expected[-1][0] == local_day else None
        if (
            last_batch
            and last_batch[4] < limits.max_lines
            and last_batch[5] + size <= limits.max_bytes
        ):
            expected[-1] = (
                *last_batch[:3],
                receipt_id,
                last_batch[4] + 1,
                last_batch[5] + size,
            )
        else:
            expected.append(
                (
                    local_day,
                    last_batch[1] + 1 if last_batch else 1,
                    receipt_id,
                    receipt_id,
                    1,
                    size,
                )
            )
    sizes_df = create_local_df(
        splitting_spark, rows, make_schema(local_day=DATE, receipt_id=LONG, size=LONG)
    )
    assert sorted(pack_batches(sizes_df, limits).collect()) == expected
