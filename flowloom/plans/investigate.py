"""Investigate a list of known sessions, such as those reported in support calls."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.days import TimeRange
from flowloom.funnel import Funnel
from flowloom.operators.flows import aggregate_outcomes
from flowloom.operators.reconstruction import FlowTables, Matcher, match_flows
from flowloom.operators.sessions import (
    lookup_sessions,
    missing_sessions,
    session_windows,
    windowed_session_actions,
)
from flowloom.plans.extract import Source
from flowloom.scratch import ZSTD_WRITE_OPTIONS, ScratchDirectory
from flowloom.sources.files import HadoopFolder
from flowloom.sources.flow_tables import write_flow_tables
from flowloom.sources.id_lists import NoSessionsError, parse_id_list
from flowloom.sources.table_api import TableApi
from flowloom.sources.tables import write_table


@dataclass(frozen=True)
class InvestigationResult:
    """Persisted outputs: the ``found`` and ``missing`` sessions, their ``actions``, the flow tables and a summary."""

    found: DataFrame
    missing: DataFrame
    actions: DataFrame
    tables: FlowTables
    summary: dict


def _checksum(df: DataFrame) -> list[int | None]:
    """Return the row count and an order-independent hash of ``df``, whose rows must be distinct."""
    return list(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())


def _load_or_fetch(
    output_folder: HadoopFolder,
    table_name: str,
    cache_key: list,
    force: bool,
    fetch_fn: Callable[[ScratchDirectory], DataFrame],
) -> DataFrame:
    """Return the cached table if ``cache_key`` is unchanged and ``force`` is not set; otherwise fetch and store it."""
    metadata_file = (output_folder / f"{table_name}.json").claim()
    table_folder = output_folder / table_name
    if not force and metadata_file.read_json().get("asked") == cache_key:
        return output_folder.spark.read.parquet(table_folder.path)
    metadata_file.write_json({})
    with ScratchDirectory(output_folder.spark, "fetch") as scratch:
        stored_df = write_table(fetch_fn(scratch), table_folder)
    metadata_file.write_json({"asked": cache_key})
    return stored_df


def investigate_sessions(
    id_lines: DataFrame,
    sessions: Source,
    source: Source,
    time_range: TimeRange,
    output_dir: str,
    funnel: Funnel,
    *,
    extra_ids: Iterable[str] = (),
    force: bool = False,
    matcher: Matcher | None = None,
) -> InvestigationResult:
    """Look up the listed sessions, fetch their actions and reconstruct their flows across the entire time range.

    ``sessions`` provides the sessions and ``source`` the actions; each can be a DataFrame or the API. Use
    ``TimeRange.last_days`` for a range that ends now. A rerun reuses previously fetched data unless ``force`` is set.
    Raises ``NoSessionsError`` if no listed session is found.
    """
    output_folder = HadoopFolder(id_lines.sparkSession, output_dir)
    session_ids = parse_id_list(id_lines, extra_ids).select("session_id")
    session_states = sessions
    if isinstance(sessions, TableApi):
        cache_key = [*_checksum(session_ids), time_range.start_ms, time_range.end_ms]
        fetch_states = partial(sessions.fetch_session_states, session_ids, time_range)
        session_states = _load_or_fetch(
            output_folder, "session_states", cache_key, force, fetch_states
        )
    found_df = write_table(
        lookup_sessions(session_ids, session_states, time_range, funnel.zone),
        output_folder / "sessions",
    )
    missing_df = write_table(
        missing_sessions(session_ids, session_states, found_df),
        output_folder / "missing_sessions",
    )
    (n_found, checksum), n_missing = _checksum(found_df), missing_df.count()
    if not n_found:
        raise NoSessionsError(
            f"none of the {n_missing} listed sessions was found in the range"
        )

    def fetch_actions(scratch: ScratchDirectory) -> DataFrame:
        raw_df = source
        if isinstance(source, TableApi):
            # Materialize the rows: they are read more than once, and each read would decode every API response again.
            raw_df = scratch.keep(
                source.fetch_sessions(session_windows(found_df), scratch),
                "decoded",
                ZSTD_WRITE_OPTIONS,
            )
        return windowed_session_actions(raw_df, found_df)

    actions = _load_or_fetch(
        output_folder, "actions", [n_found, checksum], force, fetch_actions
    )
    tables = write_flow_tables(
        match_flows(actions, funnel, matcher, across_days=True), funnel, output_dir
    )
    summary = {
        "requested_sessions": n_found + n_missing,
        "found_sessions": n_found,
        "missing_sessions": n_missing,
        "action_rows": actions.count(),
        **aggregate_outcomes(tables.flows).first().asDict(),
    }
    (output_folder / "summary.json").claim().write_json(summary)
    return InvestigationResult(found_df, missing_df, actions, tables, summary)
