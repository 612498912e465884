"""Extract the actions of funnel sessions from the source into the day store.

All requested days are processed in one Spark job. Manifest entries are written last, so a day is never marked
complete before its data is stored, and a restart fetches only what is still missing: whole days from a table, or
individual chunks from the API (see ``sources.staging``).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.days import ONE_DAY, TimeRange, get_consecutive_day_ranges
from flowloom.functions.columns import any_of
from flowloom.functions.identifiers import query_fingerprint
from flowloom.functions.times import date_in_days, in_range, local_day
from flowloom.operators.actions import (
    conform_actions,
    with_local_day,
    deduplicate_actions,
)
from flowloom.operators.manifests import (
    ACTIONS,
    DISCOVERY,
    INCOMPLETE,
    SOURCE_TAG,
    reusable_chunks,
)
from flowloom.operators.sessions import (
    discover_sessions,
    find_heavy_sessions,
    session_actions,
)
from flowloom.operators.skew import HeavyKeys
from flowloom.schemas import DAY_MANIFEST
from flowloom.scratch import checkpoint_eagerly
from flowloom.sources.day_store import DayStore, count_by_day
from flowloom.sources.files import DeleteFn
from flowloom.sources.staging import range_chunks, session_chunks, stage_chunks
from flowloom.sources.table_api import FetchError, TableApi
from flowloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

Source = DataFrame | TableApi
"""A data source: either a DataFrame of delivered rows or the monitoring API."""

STAGED, FETCHED = "staged", "fetched"

_SESSION_DAY_KEYS = ["local_day", "session_id"]


def days_with_actions(actions: DataFrame, zone: str) -> list[date]:
    """Return the days on which actions start. Warn about out-of-range timestamps, such as those in microseconds."""
    valid_range = TimeRange.of_days(date.min + ONE_DAY, date.max - 2 * ONE_DAY, zone)
    day_col = F.when(in_range("start_time", valid_range), local_day("start_time", zone))
    daily_counts = count_by_day(
        actions.filter(F.isnotnull("start_time")).select(day_col.alias("local_day"))
    )
    if n_out_of_range := daily_counts.pop(None, 0):
        log.warning(
            "%d rows have a start time that is no date and are not extracted",
            n_out_of_range,
        )
    return sorted(daily_counts)


def _discovery_query(prefixes: Sequence[str]) -> str:
    return json.dumps({"prefixes": sorted(prefixes)})


def _warn_on_prefix_mismatch(
    store: DayStore, skipped_days: Collection[date], prefixes: Sequence[str]
) -> None:
    discovery_entries = store.manifest.read().filter(
        (F.col("kind") == DISCOVERY) & date_in_days("local_day", skipped_days)
    )
    latest_df = discovery_entries.groupBy("local_day").agg(
        F.max_by("query_fingerprint", "fetched_at").alias("fingerprint")
    )
    if mismatched_days := count_by_day(
        latest_df.filter(
            F.col("fingerprint") != query_fingerprint(F.lit(_discovery_query(prefixes)))
        )
    ):
        log.warning(
            "%d days from %s on were extracted with other prefixes; force them to renew",
            len(mismatched_days),
            min(mismatched_days),
        )


def _reusable_rows(
    staged: DataFrame, store: DayStore, sessions: DataFrame
) -> DataFrame:
    """Return deduplicated rows from reusable chunks for the given (day, session) keys, using each chunk's day."""
    chunks = reusable_chunks(staged, store.chunk_manifest.read(), store.zone)
    chunk_rows = HeavyKeys.find(staged, "chunk_id").join(staged, chunks, ["chunk_id"])
    return deduplicate_actions(
        find_heavy_sessions(staged).join(
            chunk_rows, sessions, _SESSION_DAY_KEYS, "left_semi"
        ),
        ["local_day"],
    )


def _write_discovered_sessions(
    store: DayStore, sessions: DataFrame, staged: DataFrame | None
) -> DataFrame | None:
    """Write the discovered sessions with their origin, and return the rows reused from ``staged``."""
    if staged is None:
        store.discovery.replace_partitions(
            sessions.withColumn("origin", F.lit(FETCHED))
        )
        return None
    sessions = checkpoint_eagerly(sessions)
    reused_df = checkpoint_eagerly(_reusable_rows(staged, store, sessions))
    staged_sessions = reused_df.select(
        *_SESSION_DAY_KEYS, F.lit(STAGED).alias("origin")
    ).distinct()
    store.discovery.replace_partitions(
        sessions.join(staged_sessions, _SESSION_DAY_KEYS, "left").fillna(
            FETCHED, "origin"
        )
    )
    return reused_df


def _append_manifest_entries(
    store: DayStore,
    windows: Mapping[date, TimeRange],
    prefixes: Sequence[str],
    counts_by_kind: Mapping[str, Mapping[date, int]],
) -> None:
    """Append one manifest entry per day and extract kind, all in a single file."""
    queries = {DISCOVERY: _discovery_query(prefixes)}
    now = datetime.now(UTC)
    entries = [
        (
            day,
            kind,
            SOURCE_TAG,
            queries.get(kind),
            window.start_ms,
            window.end_ms,
            counts.get(day, 0),
            now,
        )
        for day, window in windows.items()
        for kind, counts in counts_by_kind.items()
    ]
    manifest = create_local_df(store.spark, entries, DAY_MANIFEST)
    store.manifest.append(
        manifest.withColumn("query_fingerprint", query_fingerprint("query_fingerprint"))
    )


def _filter_to_windows(
    df: DataFrame, windows: Mapping[date, TimeRange], zone: str
) -> DataFrame:
    ranges = [
        TimeRange(windows[first].start_ms, windows[last].end_ms)
        for first, last in get_consecutive_day_ranges(windows)
    ]
    return with_local_day(
        conform_actions(df).filter(
            any_of(in_range("start_time", time_range) for time_range in ranges)
        ),
        zone,
    )


def _extract(
    source: Source,
    store: DayStore,
    windows: Mapping[date, TimeRange],
    prefixes: Sequence[str],
    staged: DataFrame | None,
    force: bool,
) -> tuple[list[date], str | None]:
    """Extract the given windows. Return the days stored, and the API error message if any day is still incomplete."""
    raw_df, error = source, None
    if isinstance(source, TableApi):
        discovery_api = (
            replace(source, prefixes=tuple(prefixes)) if source.by_session else source
        )
        chunks = range_chunks(store.spark, windows, source.widest_ms)
        windows, raw_df, error = stage_chunks(
            discovery_api, store, chunks, windows, force
        )
    store.discovery.write_empty_days(windows)
    reused_df = _write_discovered_sessions(
        store,
        discover_sessions(_filter_to_windows(raw_df, windows, store.zone), prefixes),
        staged,
    )
    session_counts = count_by_day(store.discovery.read_days(windows))

    sessions_to_fetch = store.discovery.read_days(session_counts).filter(
        F.col("origin") == FETCHED
    )
    if isinstance(source, TableApi) and source.by_session:
        if error:
            return [], error
        chunks = session_chunks(sessions_to_fetch, windows, source.ids_per_request)
        windows, raw_df, error = stage_chunks(
            source.for_listed_sessions(), store, chunks, windows, force
        )
    actions = session_actions(
        _filter_to_windows(raw_df, windows, store.zone), sessions_to_fetch
    )
    if reused_df is not None:
        actions = actions.unionByName(
            reused_df.filter(date_in_days("local_day", windows))
        )
    if force:
        # The manifest still marks a day as complete during a refresh, so the partition swap must be crash-safe.
        store.actions.rewrite_partitions(actions)
    else:
        store.actions.replace_partitions(actions, clustered=reused_df is None)
    store.actions.write_empty_days(windows.keys() - session_counts.keys())

    action_counts = count_by_day(store.actions.read_days(windows))
    _append_manifest_entries(
        store, windows, prefixes, {DISCOVERY: session_counts, ACTIONS: action_counts}
    )
    log.info(
        "extracted %d actions on %d days", sum(action_counts.values()), len(windows)
    )
    return list(windows), error


def extract_days(
    source: Source,
    store: DayStore,
    days: Iterable[date] | TimeRange,
    prefixes: Sequence[str],
    *,
    force: bool = False,
    staged: DataFrame | None = None,
    remove: DeleteFn | None = None,
) -> list[date]:
    """Store, by day, all actions of sessions in which an identified user has an action matching one of ``prefixes``.

    Complete days are skipped unless ``force`` is set. A range may cover part of a day, which then stays
    incomplete; a day that is already complete is always refreshed in full. Sessions with rows in reusable
    ``staged`` chunks from an external fetch are read from those chunks. Returns the days that were fetched.

    If the API fails, finished days are stored before ``FetchError`` is raised. A stored day's chunks are
    deleted with ``remove``; if it is not given, they are kept until they expire under the retention policy.
    """
    time_range = days if isinstance(days, TimeRange) else None
    status_by_day = store.extracts().status(
        time_range.days(store.zone) if time_range else list(days)
    )
    windows = {}
    for day, status in status_by_day.items():
        full_day = TimeRange.of_days(day, day, store.zone)
        if status == INCOMPLETE:
            windows[day] = full_day.overlap(time_range) if time_range else full_day
        elif force:
            windows[day] = full_day
    if skipped_days := status_by_day.keys() - windows.keys():
        _warn_on_prefix_mismatch(store, skipped_days, prefixes)
    fetched_days, error = (
        _extract(source, store, windows, prefixes, staged, force)
        if windows
        else ([], None)
    )
    for table in (store.staged_entries, store.staged_rows) if remove else ():
        for day in set(fetched_days) & set(table.days()):
            remove(table.day_folder(day).path)
    if error:
        raise FetchError(
            f"{len(windows) - len(fetched_days)} days are still incomplete: {error}"
        )
    return fetched_days
