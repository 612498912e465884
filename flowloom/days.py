"""Plain Python helpers for local calendar days and half-open time ranges, used to plan jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "Europe/Rome"
SETTLEMENT_LAG_HOURS = 6

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
ONE_DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_instant(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to a timezone-aware datetime, treating naive values as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_epoch_ms(moment: datetime | str) -> int:
    """Convert a datetime or ISO-8601 string to epoch milliseconds."""
    return (as_instant(moment) - _EPOCH) // timedelta(milliseconds=1)


def to_local_date(ms: int, zone: str = DEFAULT_ZONE) -> date:
    """Convert epoch milliseconds to a local date."""
    return (_EPOCH + timedelta(milliseconds=ms)).astimezone(ZoneInfo(zone)).date()


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day`` inclusive, or an empty list if ``last_day`` is earlier."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def get_consecutive_day_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive days into inclusive ``(start, end)`` date ranges."""
    unique_days = set(days)
    range_starts = sorted(
        day for day in unique_days if day - ONE_DAY not in unique_days
    )
    range_ends = sorted(day for day in unique_days if day + ONE_DAY not in unique_days)
    return list(zip(range_starts, range_ends, strict=True))


def get_latest_settled_day(
    now: datetime, lag_hours: float = SETTLEMENT_LAG_HOURS, zone: str = DEFAULT_ZONE
) -> date:
    """Return the latest day that ended at least ``lag_hours`` ago in local wall-clock time."""
    wall_clock = as_instant(now).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return (wall_clock - timedelta(days=1, hours=lag_hours)).date()


def get_pending_days(
    latest_day: date, watermark: date | None, first_day: date | None = None
) -> list[date]:
    """Return the days pending shipment, up to and including ``latest_day``.

    The range starts the day after the watermark, falling back to ``first_day`` and then to ``latest_day``.
    """
    return days_between(
        watermark + ONE_DAY if watermark else first_day or latest_day, latest_day
    )


@dataclass(frozen=True)
class TimeRange:
    """A non-empty half-open range of epoch milliseconds."""

    start_ms: int
    end_ms: int

    def __post_init__(self) -> None:
        if self.end_ms <= self.start_ms:
            raise ValueError(
                f"a range must end after it starts, got [{self.start_ms}, {self.end_ms})"
            )

    @classmethod
    def between(cls, start: datetime | str, end: datetime | str) -> TimeRange:
        """Create a range from two datetimes or ISO-8601 strings."""
        return cls(to_epoch_ms(start), to_epoch_ms(end))

    @classmethod
    def of_days(
        cls, first_day: date, last_day: date, zone: str = DEFAULT_ZONE
    ) -> TimeRange:
        """Create a range covering the local days from ``first_day`` to ``last_day`` inclusive."""
        midnight = time(tzinfo=ZoneInfo(zone))
        return cls.between(
            datetime.combine(first_day, midnight),
            datetime.combine(last_day + ONE_DAY, midnight),
        )

    @classmethod
    def last_days(cls, num_days: int, now: datetime | None = None) -> TimeRange:
        """Create a range covering ``num_days`` 24-hour periods ending at ``now``."""
        end_ms = to_epoch_ms(now or datetime.now(UTC))
        return cls(end_ms - num_days * DAY_MS, end_ms)

    def days(self, zone: str = DEFAULT_ZONE) -> list[date]:
        """Return the local days that overlap this range."""
        return days_between(
            to_local_date(self.start_ms, zone), to_local_date(self.end_ms - 1, zone)
        )

    def overlap(self, other: TimeRange) -> TimeRange:
        """Return the intersection of the two ranges, raising ``ValueError`` if it is empty."""
        return TimeRange(
            max(self.start_ms, other.start_ms), min(self.end_ms, other.end_ms)
        )
