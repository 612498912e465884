"""Validate, deduplicate and clean raw actions, the input to all flow processing."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from flowloom.days import DEFAULT_ZONE
from flowloom.functions.columns import alias_columns
from flowloom.functions.identifiers import row_fingerprint
from flowloom.functions.numbers import to_flag, to_long, sum_or_zero
from flowloom.functions.text import action_key, has_text, null_to_empty
from flowloom.functions.times import date_in_days, local_day, in_local_days
from flowloom.operators.ordered import with_global_row_number, with_lag, with_row_number
from flowloom.operators.skew import HeavyKeys, slice_columns, with_range_slices
from flowloom.operators.spreading import (
    deduplicate_rows,
    repartition_by_keys,
    repartition_by_range,
)
from flowloom.schemas import ACTION_SCHEMA, FLAG, LONG, REQUIRED_COLUMNS, SOURCE_COLUMNS

_NON_NULL_TEXT_COLUMNS = ("action_name", "action_type", "target_url")


class MissingColumnsError(ValueError):
    """Raised when the input lacks columns required to build flows."""


def _conform_column(field: StructField, actual_type: DataType | None) -> Column:
    if actual_type is None:
        return F.lit(None).cast(field.dataType)
    if field.dataType == LONG:
        return to_long(field.name)
    if field.dataType == FLAG:
        return to_flag(field.name)
    return F.col(field.name).cast(field.dataType)


def conform_actions(raw: DataFrame) -> DataFrame:
    """Conform ``raw`` to the action schema, keeping any extra columns.

    A missing required column raises an error; missing optional columns are filled with null. Numbers supplied as
    strings or floats are truncated, and non-numeric values become null.
    """
    actual_types = {field.name: field.dataType for field in raw.schema}
    missing = [name for name in REQUIRED_COLUMNS if name not in actual_types]
    if missing:
        raise MissingColumnsError(
            f"actions lack required columns: {', '.join(missing)}"
        )
    casts = {
        field.name: _conform_column(field, actual_types.get(field.name))
        for field in ACTION_SCHEMA
        if actual_types.get(field.name) != field.dataType
    }
    return raw.withColumns(casts) if casts else raw


def deduplicate_actions(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per action. ``carry`` lists extra columns to keep, which the source columns must determine."""
    return deduplicate_rows(conform_actions(raw).select(*SOURCE_COLUMNS, *carry))


def deduplicate_by_time_range(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Like ``deduplicate_actions``, but range-partitioned by time so writing day partitions needs no extra shuffle."""
    actions = conform_actions(raw).select(*SOURCE_COLUMNS, *carry)
    return repartition_by_range(actions, action_sort_columns(actions)).distinct()


def merge_chunks(*chunks: DataFrame) -> DataFrame:
    """Union overlapping extracts by column name and deduplicate the actions."""
    aligned = [conform_actions(chunk).select(*SOURCE_COLUMNS) for chunk in chunks]
    return deduplicate_rows(reduce(DataFrame.unionByName, aligned))


def with_action_id(raw: DataFrame) -> DataFrame:
    """Add ``action_id``, a fingerprint shared by all duplicates of an action."""
    return conform_actions(raw).withColumn(
        "action_id", row_fingerprint(*SOURCE_COLUMNS)
    )


def with_local_day(actions: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Drop rows without a start time and add ``local_day``."""
    return actions.filter(F.isnotnull("start_time")).withColumn(
        "local_day", local_day("start_time", zone)
    )


def of_days(
    actions: DataFrame, days: Collection[date], zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Filter to rows that start on the given local days, pruning other day partitions and row groups."""
    if "local_day" in actions.columns:
        actions = actions.filter(date_in_days("local_day", days))
    return with_local_day(actions.filter(in_local_days("start_time", days, zone)), zone)


@cache
def is_tagged() -> Column:
    """Return true for rows from an identified user, i.e. with a non-blank ``user_id``."""
    return has_text("user_id")


def _with_day_and_filled_text(actions: DataFrame, zone: str) -> DataFrame:
    filled_columns = {name: null_to_empty(name) for name in _NON_NULL_TEXT_COLUMNS}
    return actions.filter(is_tagged()).withColumns(
        filled_columns | {"local_day": local_day("start_time", zone)}
    )


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "action_key": action_key("action_name"),
        "started_at": F.timestamp_millis("start_time"),
        "ended_at": F.timestamp_millis("end_time"),
        "duration_s": F.col("duration") / 1000,
    }


def clean_actions(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Apply the row-level part of ``normalize_actions``. Duplicates are kept, so no shuffle is needed."""
    return _with_day_and_filled_text(conform_actions(raw), zone).withColumns(
        _derived_columns()
    )


def normalize_actions(
    raw: DataFrame,
    zone: str = DEFAULT_ZONE,
    carry: Sequence[str] = (),
    report: Observation | str | None = None,
) -> DataFrame:
    """Return the deduplicated, cleaned actions of identified users.

    Null names, types and URLs become empty strings, and ``action_key``, ``local_day``, ``started_at``, ``ended_at``
    and ``duration_s`` are added. User ids are left unchanged. If ``report`` is set (an observation, or an observation
    name for query listeners), the number of dropped ``untagged_actions`` is recorded as a metric.
    """
    actions = deduplicate_actions(raw, carry)
    if report:
        actions = actions.observe(
            report, F.count_if(~is_tagged()).alias("untagged_actions")
        )
    return clean_actions(actions, zone)


def normalize_timed_actions(
    raw: DataFrame, zone: str = DEFAULT_ZONE, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the normalised actions that have a start time and can therefore be ordered."""
    return normalize_actions(raw, zone, carry).filter(F.isnotnull("start_time"))


def action_sort_columns(actions: DataFrame) -> list[str]:
    """Return the columns that sort normalised actions deterministically, regardless of input order."""
    available_columns = set(actions.columns) - {"start_time"}
    return [
        "start_time",
        *(name for name in SOURCE_COLUMNS if name in available_columns),
    ]


def sequence_actions(
    df: DataFrame,
    keys: Sequence[str],
    heavy_keys: HeavyKeys,
    zone: str,
    carry: Sequence[str] = (),
    **lag_columns: Column,
) -> DataFrame:
    """Like ``normalize_timed_actions``, but sliced for ``heavy_keys`` and with a ``position`` in action order.

    Positions are comparable only within a group and slice. ``lag_columns`` take their value from the previous row.

    Duplicates are adjacent after sorting, so deduplication and ordering share a single shuffle. The exception is a
    burst too large for any time slice: in that case rows are deduplicated first and then sliced by size.
    """
    timed_actions = conform_actions(df).filter(F.isnotnull("start_time"))
    # Nulls and empty strings sort the same after cleaning, but must not be treated as duplicates.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit
        for bit, name in enumerate(_NON_NULL_TEXT_COLUMNS)
    )
    actions = _with_day_and_filled_text(
        timed_actions.select(*SOURCE_COLUMNS, *carry, null_mask.alias("_was_null")),
        zone,
    )
    if heavy_keys.has_burst(actions):
        actions = with_range_slices(
            actions.distinct(), [*keys, *action_sort_columns(actions), "_was_null"]
        )
    else:
        actions = heavy_keys.sliced(actions)
    partition_keys = [*keys, *slice_columns(actions)]
    # Pack the tie-breaking columns into a struct so the sort and window handle them as a single block of bytes.
    tie_breakers = F.struct(
        *(name for name in action_sort_columns(actions)[1:] if name not in keys),
        "_was_null",
    )
    window = Window.partitionBy(*partition_keys).orderBy("start_time", "_ties")
    packed = actions.select(
        *dict.fromkeys([*partition_keys, "local_day"]),
        "start_time",
        tie_breakers.alias("_ties"),
        *carry,
    )
    numbered = repartition_by_keys(packed, partition_keys).withColumns(
        {"position": F.row_number().over(window), "_rank": F.rank().over(window)}
        | {name: F.lag(value).over(window) for name, value in lag_columns.items()}
    )
    deduplicated = numbered.filter("position = _rank").select("*", "_ties.*")
    return deduplicated.drop("_rank", "_ties", "_was_null").withColumns(
        _derived_columns()
    )


def action_timeline(raw: DataFrame) -> DataFrame:
    """Number actions globally (``place``) and per user (``user_place``), with the gap since the user's last action."""
    actions = normalize_timed_actions(raw)
    selected_columns = ("user_id", "session_id", "action_key", "start_time", "end_time")
    numbered = with_global_row_number(
        actions, [], action_sort_columns(actions), selected_columns
    )
    by_user = HeavyKeys.find(numbered, "user_id").sliced_in_order(
        numbered, ["user_id", "place"]
    )
    by_user = with_row_number(by_user, ["user_id"], ["place"], "user_place")
    by_user = with_lag(by_user, ["user_id"], ["place"], "previous_end", "end_time")
    pause_ms = F.col("start_time") - F.col("previous_end")
    return by_user.select(
        "place",
        "user_id",
        "user_place",
        "session_id",
        "action_key",
        "start_time",
        pause_ms.alias("pause_ms"),
    )


def aggregate_actions(actions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate actions by ``keys`` into row, session and user counts, total duration and time range."""
    return actions.groupBy(*keys).agg(
        *alias_columns(
            action_rows=F.count("*"),
            sessions=F.count_distinct("session_id"),
            users=F.count_distinct("user_id"),
            untagged_rows=F.count_if(~is_tagged()),
            duration_ms=sum_or_zero("duration"),
            first_start=F.min("start_time"),
            last_start=F.max("start_time"),
        )
    )
