"""Ship daily flow events to the collector: incremental loads, backfills and reprocessing of late-arriving actions.

The envelopes for all ready days are built in one Spark job, then sent and committed one day at a time. Delivery is
at-least-once: an interrupted run may resend one day, which the receiver deduplicates by event ID, but it never loses
or skips a day.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.days import (
    SETTLEMENT_LAG_HOURS,
    days_between,
    get_latest_settled_day,
    get_pending_days,
)
from flowloom.funnel import Funnel
from flowloom.operators.actions import (
    conform_actions,
    with_local_day,
    is_tagged,
    of_days,
)
from flowloom.operators.census import take_census
from flowloom.operators.events import event_flows, events_of_flows, flow_events
from flowloom.operators.flows import (
    ASSIGNMENT_COLUMNS,
    flow_outcomes,
    flows_schema,
    matcher_override_columns,
)
from flowloom.operators.manifests import ACTIONS, EMPTY, INCOMPLETE
from flowloom.operators.quality import first_arrivals, is_late
from flowloom.operators.reconstruction import Matcher, match_flows
from flowloom.operators.segmentation import repartition_by_user_day, heavy_users
from flowloom.operators.spreading import prefilter_by_key_hash
from flowloom.schemas import DATE, TEXT, make_schema
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly
from flowloom.sources.collector import DeliveryResult, CollectorClient
from flowloom.sources.day_store import ExtractedActions, count_by_day
from flowloom.sources.files import HadoopFolder
from flowloom.sources.ship_state import ShipState
from flowloom.sources.tables import DayPartitionedTable

log = logging.getLogger(__name__)

OK, REFUSED, HELD = "ok", "refused", "held"

_ENVELOPE_SCHEMA = make_schema(line=TEXT, local_day=DATE)

# Keep row groups small: a flow with its nested actions is a large row, and Spark reads thousands of rows per batch.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20}


class DayResult(NamedTuple):
    """Shipping result for one day.

    ``ok`` and ``empty`` days were shipped. A run stops at the first day that is ``incomplete`` or ``refused`` by
    the collector, and all later days are marked ``held``.
    """

    local_day: date
    status: str
    action_rows: int | None = None
    n_flussi: int | None = None


class ShippingStopped(RuntimeError):
    """Raised when a run cannot ship all its days. Earlier days stay committed; ``results`` covers every day."""

    def __init__(self, reason: str, results: list[DayResult]) -> None:
        super().__init__(reason)
        self.results = results


def require_accepted(deliveries: Mapping[date, DeliveryResult]) -> dict[date, int]:
    """Return the number of events sent per day. Raises ``ShippingStopped`` if any delivery was rejected."""
    sorted_deliveries = sorted(deliveries.items())
    if errors := [
        delivery.error for _, delivery in sorted_deliveries if delivery.error
    ]:
        results = [
            DayResult(day, REFUSED if delivery.error else HELD)
            for day, delivery in sorted_deliveries
        ]
        raise ShippingStopped(f"shipping stopped: {errors[0]}", results)
    return {day: delivery.sent for day, delivery in sorted_deliveries}


def ship_all(
    raw_df: DataFrame,
    funnel: Funnel,
    shipper: CollectorClient,
    assignments: DataFrame | None = None,
) -> dict[date, int]:
    """Send one event per flow in ``raw_df`` and return the number sent per day. No state is persisted."""
    return require_accepted(shipper.send(flow_events(raw_df, funnel, assignments)))


@contextmanager
def _prepare_deliveries(
    actions: DataFrame,
    days: list[date],
    funnel: Funnel,
    shipper: CollectorClient,
    matcher: Matcher | None,
    dry_run: bool,
) -> Iterator[tuple[Mapping[date | None, int], Callable[[date], DeliveryResult]]]:
    """Yield the action count for each non-empty day in ``days``, and a function that sends one day's events."""
    if not days:
        yield {}, lambda day: DeliveryResult()
        return
    raw_df = of_days(actions, days, funnel.zone)
    action_stats = take_census(raw_df, funnel.zone, days)
    if dry_run:
        flow_counts = count_by_day(
            flow_outcomes(
                match_flows(raw_df, funnel, matcher, heavy=action_stats.heavy_users),
                funnel,
            )
        )
        yield action_stats.action_rows, lambda day: DeliveryResult(
            flow_counts.get(day, 0)
        )
        return
    with ScratchDirectory(raw_df.sparkSession, "outbox") as workspace:
        envelope_table = DayPartitionedTable(
            HadoopFolder(raw_df.sparkSession, workspace.path("envelopes")),
            _ENVELOPE_SCHEMA,
        )
        events_df = flow_events(
            raw_df, funnel, matcher=matcher, census=action_stats, workspace=workspace
        )
        envelope_table.append(shipper.envelope.wrap(events_df))

        def send_day(day: date) -> DeliveryResult:
            # A literal local_day lets lines stream to the collector instead of being buffered for a sort by day.
            lines_df = envelope_table.read_days([day]).withColumn(
                "local_day", F.lit(day)
            )
            return shipper.send_lines(lines_df).get(day, DeliveryResult())

        yield action_stats.action_rows, send_day


def _ship_in_order(
    extracts: ExtractedActions,
    days: Collection[date],
    funnel: Funnel,
    shipper: CollectorClient,
    matcher: Matcher | None,
    commit: Callable[[date, int], None],
    dry_run: bool,
) -> list[DayResult]:
    status_by_day = extracts.status(days)
    ready_days = list(
        itertools.takewhile(lambda day: status_by_day[day] != INCOMPLETE, status_by_day)
    )
    non_empty_days = [day for day in ready_days if status_by_day[day] == ACTIONS]
    results: list[DayResult] = []
    error = None
    with _prepare_deliveries(
        extracts.actions, non_empty_days, funnel, shipper, matcher, dry_run
    ) as (row_counts, send_day):
        for day in ready_days:
            sent_count, error = send_day(day) if day in row_counts else DeliveryResult()
            if error:
                break
            if not dry_run:
                commit(day, sent_count)
                log.info("shipped %d events of %s", sent_count, day)
            results.append(
                DayResult(
                    day,
                    OK if day in row_counts else EMPTY,
                    row_counts.get(day, 0),
                    sent_count,
                )
            )
    if remaining_days := list(status_by_day)[len(results) :]:
        failed_day, *held_days = remaining_days
        results += [
            DayResult(failed_day, REFUSED if error else INCOMPLETE),
            *(DayResult(day, HELD) for day in held_days),
        ]
        raise ShippingStopped(
            f"shipping stopped at {failed_day}: {error or 'its fetch is incomplete'}",
            results,
        )
    return results


def ingest_settled_days(
    extracts: ExtractedActions,
    state: ShipState,
    funnel: Funnel,
    shipper: CollectorClient,
    *,
    now: datetime,
    lag_hours: float = SETTLEMENT_LAG_HOURS,
    first_day: date | None = None,
    matcher: Matcher | None = None,
    dry_run: bool = False,
) -> list[DayResult]:
    """Ship each settled day after the watermark, record it in the ledger and advance the watermark.

    If there is no watermark, start at ``first_day`` when given, otherwise ship only the latest settled day. A dry
    run returns counts without sending events or updating state. Raises ``ShippingStopped`` at the first day
    that cannot be shipped.
    """

    def commit(day: date, event_count: int) -> None:
        state.record_shipped({day: event_count}, now)
        state.advance_watermark(day)

    days = get_pending_days(
        get_latest_settled_day(now, lag_hours, funnel.zone),
        state.watermark(),
        first_day,
    )
    return _ship_in_order(extracts, days, funnel, shipper, matcher, commit, dry_run)


def backfill_days(
    extracts: ExtractedActions,
    state: ShipState,
    funnel: Funnel,
    shipper: CollectorClient,
    first_day: date,
    last_day: date,
    *,
    force: bool = False,
    matcher: Matcher | None = None,
    dry_run: bool = False,
) -> list[DayResult]:
    """Ship the days in a date range that are missing from the ledger, or all of them if ``force`` is set.

    Days are shipped whether or not they have settled, and the watermark is not updated. Raises
    ``ShippingStopped`` at the first day that cannot be shipped.
    """

    def commit(day: date, event_count: int) -> None:
        state.record_shipped({day: event_count})

    days = set(days_between(first_day, last_day)) - (
        set() if force else state.shipped_days()
    )
    return _ship_in_order(extracts, days, funnel, shipper, matcher, commit, dry_run)


def find_late_days(
    raw_df: DataFrame, zone: str, lag_hours: float = SETTLEMENT_LAG_HOURS
) -> list[date]:
    """Return the days with a tagged action that first arrived after the day had settled."""
    tagged_df = conform_actions(raw_df).filter(is_tagged())
    # An action can only be late if at least one of its copies is, so prefilter before deduplicating.
    candidates_df, _ = prefilter_by_key_hash(
        tagged_df,
        tagged_df.filter(is_late(lag_hours, zone)).select("user_id", "session_id"),
    )
    late_df = first_arrivals(candidates_df).filter(is_late(lag_hours, zone))
    return sorted(count_by_day(with_local_day(late_df, zone)))


def diff_flows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the flows in ``new_df`` that were ``added`` or whose start, action count or max step ``changed``."""
    compare_columns = ("block_start", "n_actions", "max_step")
    before_df = old_df.select("flusso_id", F.struct(*compare_columns).alias("old"))
    after_df = new_df.select(
        "flusso_id", "local_day", F.struct(*compare_columns).alias("new")
    )
    diff_df = after_df.join(before_df, "flusso_id", "left").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return diff_df.select(
        "flusso_id",
        "local_day",
        F.when(F.isnull("old"), "added").otherwise("changed").alias("change"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in compare_columns
            for side in ("old", "new")
        ],
    )


def reship_days(
    raw_df: DataFrame,
    days: Collection[date],
    flows_dir: str,
    state: ShipState,
    funnel: Funnel,
    shipper: CollectorClient,
    *,
    matcher: Matcher | None = None,
) -> DataFrame:
    """Rebuild and resend ``days``, overwrite their stored flows and ledger rows, and return the ``diff_flows`` result.

    Days are reprocessed in full because one late-arriving action can split or renumber subsequent flows.
    """
    actions_df = of_days(raw_df, days, funnel.zone)
    workspace = ScratchDirectory(raw_df.sparkSession, "reship")
    skewed_users = heavy_users(actions_df, funnel.zone)
    matched_df = match_flows(actions_df, funnel, matcher, heavy=skewed_users)
    matched_df = matched_df.select(
        *ASSIGNMENT_COLUMNS, "pagina", *matcher_override_columns(matched_df)
    )
    assignments = repartition_by_user_day(
        workspace.keep(matched_df, "assignments"), skewed_users
    )
    flows_table = DayPartitionedTable(
        HadoopFolder(raw_df.sparkSession, flows_dir) / "flows_by_day",
        flows_schema(funnel),
    )
    flows_df = workspace.keep(
        event_flows(assignments, funnel), "flows", _SMALL_ROW_GROUPS
    )
    changes_df = checkpoint_eagerly(diff_flows(flows_table.read_days(days), flows_df))

    sent_counts = dict.fromkeys(days, 0) | require_accepted(
        shipper.send(events_of_flows(flows_df, actions_df, funnel))
    )
    flows_table.replace_partitions(flows_df)
    flows_table.write_empty_days(
        day for day, event_count in sent_counts.items() if not event_count
    )
    state.record_shipped(sent_counts)
    workspace.discard()
    return changes_df
