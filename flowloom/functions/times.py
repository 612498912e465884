"""Conversions between epoch milliseconds, local dates and ISO-8601 strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowloom.days import (
    DAY_MS,
    DEFAULT_ZONE,
    HOUR_MS,
    SETTLEMENT_LAG_HOURS,
    TimeRange,
    get_consecutive_day_ranges,
)
from flowloom.functions.columns import ColumnOrName, any_of, as_column

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_UTC_OFFSET_PATTERN = r"[T ].*(Z|[+-]\d\d(:?\d\d)?)$"


def _to_wall_clock_ms(ms: ColumnOrName, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))


def local_day(ms: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch milliseconds to a local date."""
    return F.date_from_unix_date(
        F.floor(_to_wall_clock_ms(ms, zone) / DAY_MS).cast("int")
    )


def local_hour(ms: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local hour (0-23). Both occurrences of the repeated hour at the end of DST get the same value."""
    return F.floor(F.pmod(_to_wall_clock_ms(ms, zone), F.lit(DAY_MS)) / HOUR_MS).cast(
        "int"
    )


def at_local_hour(day: ColumnOrName, hours: float, zone: str = DEFAULT_ZONE) -> Column:
    """Return the timestamp ``hours`` after the start of ``day``, measured in local wall-clock time."""
    wall_clock_ms = F.unix_date(day).cast("long") * DAY_MS + int(hours * HOUR_MS)
    return F.to_utc_timestamp(F.timestamp_millis(wall_clock_ms), zone)


def day_bounds(day: ColumnOrName, zone: str = DEFAULT_ZONE) -> tuple[Column, Column]:
    """Return a local day's start and exclusive end in epoch milliseconds, 23 to 25 hours apart depending on DST."""
    return F.unix_millis(at_local_hour(day, 0, zone)), F.unix_millis(
        at_local_hour(day, 24, zone)
    )


def settlement_time(
    day: ColumnOrName, lag_hours: float = SETTLEMENT_LAG_HOURS, zone: str = DEFAULT_ZONE
) -> Column:
    """Return the timestamp at which a day's data is considered final: ``lag_hours`` wall-clock hours after it ends."""
    return at_local_hour(day, 24 + lag_hours, zone)


def in_range(ms: ColumnOrName, time_range: TimeRange) -> Column:
    """Check whether an epoch-millisecond timestamp falls within the half-open range."""
    return (as_column(ms) >= time_range.start_ms) & (as_column(ms) < time_range.end_ms)


def in_local_days(
    ms: ColumnOrName, days: Iterable[date], zone: str = DEFAULT_ZONE
) -> Column:
    """Check whether an epoch-millisecond timestamp falls on any of the local days.

    Uses range predicates so that the filter can be pushed down to the Parquet scan.
    """
    return any_of(
        in_range(ms, TimeRange.of_days(first, last, zone))
        for first, last in get_consecutive_day_ranges(days)
    )


def date_in_days(day: ColumnOrName, days: Iterable[date]) -> Column:
    """Check whether the date is one of ``days``."""
    return any_of(
        as_column(day).between(first, last)
        for first, last in get_consecutive_day_ranges(days)
    )


def iso_text(ms: ColumnOrName) -> Column:
    """UTC text such as ``2026-10-05T08:00:00.120000+00:00``, without the fraction when it is zero."""
    fraction_ms = F.pmod(ms, F.lit(1000))
    truncated_ts = F.timestamp_add(
        "MILLISECOND", as_column(ms) - fraction_ms, F.expr(_NTZ_EPOCH_SQL)
    )
    return F.concat(
        F.translate(truncated_ts.cast("string"), " ", "T"),
        F.when(
            fraction_ms > 0,
            F.concat(F.lit("."), F.lpad((fraction_ms * 1000).cast("string"), 6, "0")),
        ).otherwise(""),
        F.lit("+00:00"),
    )


def iso_to_ms(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string to epoch milliseconds, assuming UTC if it has no offset. Invalid input returns null."""
    text = as_column(text)
    utc_ms = F.timestamp_diff(
        "MILLISECOND", F.expr(_NTZ_EPOCH_SQL), text.try_cast("timestamp_ntz")
    )
    return F.when(
        text.rlike(_UTC_OFFSET_PATTERN), F.unix_millis(text.try_cast("timestamp_ltz"))
    ).otherwise(utc_ms)
