"""Scheduled daily job: fetch missing settled days, ship their events, then prune expired days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from flowloom.days import (
    SETTLEMENT_LAG_HOURS,
    to_local_date,
    to_epoch_ms,
    get_latest_settled_day,
    get_pending_days,
)
from flowloom.funnel import Funnel
from flowloom.operators.manifests import INCOMPLETE
from flowloom.operators.reconstruction import Matcher
from flowloom.plans.extract import Source, extract_days
from flowloom.plans.maintenance import (
    RETENTION_DAYS,
    RetentionDecision,
    prune_expired_days,
)
from flowloom.plans.shipping import (
    DayResult,
    ShippingStopped,
    backfill_days,
    ingest_settled_days,
)
from flowloom.sources.collector import CollectorClient
from flowloom.sources.day_store import DayStore
from flowloom.sources.files import DeleteFn
from flowloom.sources.ship_state import ShipState


class UnsettledDayError(ValueError):
    """Raised when the requested day may still receive late-arriving actions."""


@dataclass(frozen=True)
class DailyReport:
    """The days that a run fetched, shipped and pruned, or would have in a dry run."""

    fetched: list[date]
    shipped: list[DayResult]
    retention: list[RetentionDecision]


@dataclass(frozen=True)
class DailyJob:
    """Daily job for one deployment. Each stage resumes from persisted state, so an interrupted run is safe to rerun."""

    source: Source
    prefixes: Sequence[str]
    store: DayStore
    state: ShipState
    funnel: Funnel
    shipper: CollectorClient
    lag_hours: float = SETTLEMENT_LAG_HOURS
    remove: DeleteFn | None = None
    matcher: Matcher | None = None

    def run(
        self,
        now: datetime,
        day: date | None = None,
        *,
        retention_days: int = RETENTION_DAYS,
        force: bool = False,
        refetch: bool = False,
        dry_run: bool = False,
    ) -> DailyReport:
        """Process all pending days or, if ``day`` is given, only that day without advancing the watermark.

        ``force`` allows an unsettled day and ``refetch`` fetches complete days again. A dry run changes
        nothing, and counts events only up to the first day that would need fetching.
        """
        latest_settled_day = get_latest_settled_day(
            now, self.lag_hours, self.funnel.zone
        )
        if day and day > latest_settled_day and not force:
            raise UnsettledDayError(
                f"{day} has not settled; the latest settled day is {latest_settled_day}"
            )
        days = (
            [day]
            if day
            else get_pending_days(latest_settled_day, self.state.watermark())
        )

        if dry_run:
            status_by_day = self.store.extracts().status(days)
            fetched = [
                pending_day
                for pending_day in days
                if refetch or status_by_day[pending_day] == INCOMPLETE
            ]
        else:
            fetched = extract_days(
                self.source,
                self.store,
                days,
                self.prefixes,
                force=refetch,
                remove=self.remove,
            )
        shipped = self._ship(now, day, dry_run)
        today = to_local_date(to_epoch_ms(now), self.funnel.zone)
        delete_fn = None if dry_run else self.remove
        retention = prune_expired_days(
            self.store, today, self.state.watermark(), retention_days, remove=delete_fn
        )
        return DailyReport(fetched, shipped, retention)

    def _ship(self, now: datetime, day: date | None, dry_run: bool) -> list[DayResult]:
        shipping_args = (self.store.extracts(), self.state, self.funnel, self.shipper)
        options = {"matcher": self.matcher, "dry_run": dry_run}
        try:
            if day:
                return backfill_days(*shipping_args, day, day, force=True, **options)
            return ingest_settled_days(
                *shipping_args, now=now, lag_hours=self.lag_hours, **options
            )
        except ShippingStopped as exc:
            if dry_run:
                return exc.results
            raise
