"""Operators for selecting sessions and joining them to their actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE, HOUR_MS, MINUTE_MS, TimeRange
from flowloom.functions.columns import any_of, alias_columns
from flowloom.functions.numbers import null_to_zero
from flowloom.functions.text import starts_with_any, stripped_or_null
from flowloom.functions.times import local_day
from flowloom.operators.actions import (
    action_sort_columns,
    clean_actions,
    conform_actions,
    deduplicate_actions,
    deduplicate_by_time_range,
    is_tagged,
)
from flowloom.operators.ordered import frame_through_current
from flowloom.operators.skew import HeavyKeys, get_heavy_row_threshold
from flowloom.operators.spreading import repartition_by_range
from flowloom.schemas import SOURCE_COLUMNS
from flowloom.scratch import checkpoint_eagerly

SESSION_ATTRIBUTES = ("browser_type", "country", "city", "bounce")

WINDOW_PADDING_MS = MINUTE_MS
ASSUMED_SESSION_MS = HOUR_MS

# Maps each column of the denormalized action row to its source field in the action or session.
WIDE_ACTION_FIELDS = {
    "session_id": "action.session_id",
    "action_name": "action.action_name",
    "action_type": "action.action_type",
    "start_time": "action.start_time",
    "end_time": "action.end_time",
    "duration": "action.duration",
    "user_id": "session.user_id",
    "session_action_count": "session.user_action_count",
    "session_total_errors": "session.total_error_count",
    "session_duration": "session.duration",
    "bounce": "session.bounce",
    "browser_type": "session.browser_type",
    "country": "session.country",
    "city": "session.city",
}


def find_heavy_sessions(actions: DataFrame) -> HeavyKeys:
    """Find the session ids, including null, that have too many actions for one task."""
    return HeavyKeys.find(actions, "session_id")


def is_discovery_action(prefixes: Iterable[str]) -> Column:
    """Return true for actions that qualify their session for extraction. Any non-empty user id is accepted here."""
    return (
        F.isnotnull("session_id")
        & (F.col("user_id") != "")
        & starts_with_any("action_name", prefixes)
    )


def discover_sessions(dated_actions: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Return the distinct ``local_day`` and ``session_id`` of actions whose name starts with one of ``prefixes``."""
    return (
        dated_actions.filter(is_discovery_action(prefixes))
        .select("local_day", "session_id")
        .distinct()
    )


def _deduplicate_session_actions(actions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``actions`` to the (day, session) ``pairs`` and deduplicate them in one shuffle. Assumes no heavy keys.

    A join would broadcast all pairs or sort the actions in a fixed number of tasks. Instead, each pair is unioned in
    as a marker row with a null action, which sorts before its session's actions. Duplicates sort next to each other.
    """
    key_cols, action = pairs.columns, F.col("_action")
    action_struct = F.struct(
        *(name for name in action_sort_columns(actions) if name not in key_cols)
    )
    combined_df = actions.select(*key_cols, action_struct.alias("_action")).unionByName(
        pairs, allowMissingColumns=True
    )
    window = Window.partitionBy(*key_cols).orderBy(action.asc_nulls_first())
    should_keep = F.first(action.isNull()).over(
        frame_through_current(window)
    ) & ~action.eqNullSafe(F.lag(action).over(window))
    return (
        repartition_by_range(combined_df, key_cols)
        .withColumn("_kept", should_keep)
        .filter("_kept")
        .select(*key_cols, "_action.*")
    )


def session_actions(dated_actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all distinct actions of the given (day, session) pairs, regardless of name or user, clustered by day."""
    pairs = sessions.select("local_day", "session_id").dropna()
    actions = (
        conform_actions(dated_actions)
        .dropna(subset=pairs.columns)
        .select(*SOURCE_COLUMNS, "local_day")
    )
    heavy = find_heavy_sessions(actions)
    non_heavy_df = _deduplicate_session_actions(
        actions.filter(~heavy.is_heavy()), pairs
    ).select(*actions.columns)
    if not heavy.values:
        return non_heavy_df
    heavy_pairs = F.broadcast(pairs.filter(heavy.is_heavy()))
    heavy_df = actions.filter(heavy.is_heavy()).join(
        heavy_pairs, pairs.columns, "left_semi"
    )
    return non_heavy_df.unionByName(deduplicate_by_time_range(heavy_df, ["local_day"]))


def effective_end() -> Column:
    """Return a session's end if after its start, else start plus duration if positive, else start plus one hour."""
    start = F.col("start_time")
    end = F.col("end_time")
    duration = F.col("duration")
    return F.when(end > start, end).otherwise(
        start + F.when(duration > 0, duration).otherwise(ASSUMED_SESSION_MS)
    )


def _nulls_last_key(value: Column) -> Column:
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def _first_per_session(sessions: DataFrame, *order_cols: Column) -> DataFrame:
    """Return each session's first row by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    first_row = F.min_by(F.struct(*sessions.columns), F.struct(*order_cols))
    return (
        sessions.groupBy("session_id")
        .agg(first_row.alias("first"))
        .select(
            *[
                name if name == "session_id" else f"first.{name}"
                for name in sessions.columns
            ]
        )
    )


def lookup_sessions(
    ids: DataFrame, sessions: DataFrame, time_range: TimeRange, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return one row per requested session that has an identified user and overlaps the range, with its effective end.

    If a session has several versions, the one with the earliest start and then the latest end is used.
    """
    overlaps = (F.col("start_time") < time_range.end_ms) & (
        F.col("end_time") > time_range.start_ms
    )
    versions_df = sessions.select(
        "session_id", "user_id", "start_time", "end_time", "duration"
    )
    order_cols = (
        F.col("start_time"),
        -F.col("end_time"),
        _nulls_last_key(-F.col("duration")),
        F.col("user_id"),
    )
    return (
        _first_per_session(versions_df.filter(is_tagged() & overlaps), *order_cols)
        .join(ids, "session_id", "left_semi")
        .withColumns(
            {
                "effective_end": effective_end(),
                "local_day": local_day("start_time", zone),
            }
        )
    )


def missing_sessions(
    ids: DataFrame, sessions: DataFrame, found_sessions: DataFrame
) -> DataFrame:
    """Return the requested ids that were not found, with the reason: ``unknown``, ``untagged`` or ``out_of_range``."""
    known_df = sessions.groupBy("session_id").agg(
        F.bool_or(is_tagged()).alias("tagged")
    )
    reason = (
        F.when(F.isnull("tagged"), "unknown")
        .when(~F.col("tagged"), "untagged")
        .otherwise("out_of_range")
    )
    missing_df = ids.select("session_id").join(
        found_sessions, "session_id", "left_anti"
    )
    return missing_df.join(known_df, "session_id", "left").select(
        "session_id", reason.alias("reason")
    )


def session_day_windows(found_sessions: DataFrame) -> DataFrame:
    """Return one padded time window per day, covering all found sessions that start on that day."""
    return found_sessions.groupBy("local_day").agg(
        *alias_columns(
            sessions=F.count("*"),
            window_start=F.min("start_time") - WINDOW_PADDING_MS,
            window_end=F.max("effective_end") + WINDOW_PADDING_MS,
        )
    )


def session_windows(found_sessions: DataFrame) -> DataFrame:
    """Return each found session with its ``window_day`` and that day's time window."""
    day_windows_df = F.broadcast(session_day_windows(found_sessions))
    return found_sessions.join(day_windows_df, "local_day").select(
        "session_id",
        F.col("local_day").alias("window_day"),
        "window_start",
        "window_end",
    )


def windowed_session_actions(raw_df: DataFrame, found_sessions: DataFrame) -> DataFrame:
    """Return the found sessions' distinct actions that start within the window of their session's ``window_day``."""
    windows_df = session_windows(found_sessions)
    in_window = (F.col("start_time") >= F.col("window_start")) & (
        F.col("start_time") < F.col("window_end")
    )
    return deduplicate_actions(
        find_heavy_sessions(raw_df)
        .join(raw_df, windows_df, ["session_id"])
        .filter(in_window),
        ["window_day"],
    )


def current_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's latest version by arrival time, with ties broken by the other columns (asc, nulls last)."""
    tie_breakers = [
        _nulls_last_key(F.col(name))
        for name in sessions.columns
        if name not in ("session_id", "arrived_at")
    ]
    return _first_per_session(sessions, -F.unix_micros("arrived_at"), *tie_breakers)


def denormalize_actions(
    raw_df: DataFrame,
    sessions: DataFrame,
    fields: Mapping[str, str] = WIDE_ACTION_FIELDS,
) -> DataFrame:
    """Join each distinct action to the latest version of its session, dropping actions of unknown sessions.

    ``fields`` maps output column names to SQL expressions over the structs ``action`` and ``session``.
    """
    actions = deduplicate_actions(raw_df).select(
        "session_id", F.struct("*").alias("action")
    )
    latest_sessions = current_sessions(sessions).select(
        "session_id", F.struct("*").alias("session")
    )
    joined_df = find_heavy_sessions(raw_df).join(
        actions, latest_sessions, ["session_id"]
    )
    return joined_df.select(
        *[F.expr(expression).alias(name) for name, expression in fields.items()]
    )


def _earliest_attributes(actions: DataFrame, session: list[str]) -> DataFrame:
    """Return each attribute's earliest value. A session is ``tied`` if start time alone leaves any value ambiguous."""
    variants_df = actions.groupBy(*session, *SESSION_ATTRIBUTES).agg(
        F.min("start_time").alias("start")
    )

    def earliest_value(
        name: str, agg_func: Callable[[Column], Column], sort_key: Column
    ) -> Column:
        return agg_func(
            F.when(F.isnotnull(name), F.struct(sort_key.alias("start"), name))
        )[name]

    first_values = {
        name: earliest_value(name, F.min, F.col("start")) for name in SESSION_ATTRIBUTES
    }
    is_tied = any_of(
        ~first_values[name].eqNullSafe(
            earliest_value(name, F.max, F.bitwise_not("start"))
        )
        for name in first_values
    )
    return (
        variants_df.repartition(*session)
        .groupBy(*session)
        .agg(*alias_columns(**first_values, tied=is_tied))
    )


def _firsts_by_action_order(actions: DataFrame, session: list[str]) -> DataFrame:
    """Return each attribute's first value in full action order. A task emits one action per session and null mask."""
    action = F.col("action")
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit
        for bit, name in enumerate(SESSION_ATTRIBUTES)
    )
    return (
        actions.select(
            *session,
            null_mask.alias("nulls"),
            F.struct(*action_sort_columns(actions)).alias("action"),
        )
        .groupBy(*session, "nulls")
        .agg(F.min(action).alias("action"))
        .repartition(*session)
        .groupBy(*session)
        .agg(
            *[
                F.min(F.when(action[name].isNotNull(), action))[name].alias(name)
                for name in SESSION_ATTRIBUTES
            ]
        )
    )


def session_attributes(raw_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the first non-null browser, country, city and bounce flag of tagged actions, per day and session.

    Text is cleaned after selection, so a blank first value becomes null. Duplicates cannot change a first value,
    so the deduplication shuffle is skipped. Full action rows are compared only for sessions with conflicting first
    values in the same millisecond.
    """
    actions = clean_actions(raw_df, zone).dropna(subset=["start_time", "session_id"])
    session_keys = ["local_day", "session_id"]
    earliest_df = checkpoint_eagerly(_earliest_attributes(actions, session_keys))
    resolved_df = earliest_df.filter("NOT tied").drop("tied")
    tied_df = earliest_df.filter("tied").select(*session_keys)
    if tied_count := tied_df.count():
        tied_df = (
            F.broadcast(tied_df)
            if tied_count <= get_heavy_row_threshold(raw_df.sparkSession)
            else tied_df
        )
        resolved_df = resolved_df.unionByName(
            _firsts_by_action_order(
                actions.join(tied_df, session_keys, "left_semi"), session_keys
            )
        )
    return resolved_df.withColumns(
        {
            name: stripped_or_null(name)
            for name in SESSION_ATTRIBUTES
            if name != "bounce"
        }
    )


def reconcile_session_counts(raw_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare each session's distinct action count with the count declared in its latest version."""
    actions = deduplicate_actions(raw_df).filter(F.isnotnull("session_id"))
    counts_df = actions.groupBy("session_id").agg(F.count("*").alias("found"))
    declared_df = current_sessions(sessions).select(
        "session_id", "user_action_count", F.lit(True).alias("known")
    )
    actual = null_to_zero("found")
    expected = F.col("user_action_count")
    status = (
        F.when(F.isnull("known"), "no_session")
        .when(actual == 0, "no_actions")
        .when(expected.isNull(), "undeclared")
        .when(actual < expected, "short")
        .when(actual > expected, "over")
        .otherwise("complete")
    )
    return counts_df.join(declared_df, "session_id", "full").select(
        "session_id",
        *alias_columns(found_actions=actual, declared_actions=expected, verdict=status),
    )
