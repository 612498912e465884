"""Lenient casts for loosely typed values, and exact rounding based on integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column
from flowloom.functions.text import strip

# String values that are parsed as true.
TRUTHY_STRINGS = ("1", "true", "yes")


def to_long(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to long, truncating toward zero.

    Non-numeric strings, NaN, infinities and values that overflow return null.
    """
    text = as_column(value).cast("string")
    # Unless an exponent follows, drop the fractional digits first: the decimal cast could round a long fraction up.
    decimal_value = F.regexp_replace(text, r"\.[0-9]++(?![eE])", ".0").try_cast(
        "decimal(38,19)"
    )
    return F.coalesce(text.try_cast("long"), decimal_value.try_cast("long"))


def to_flag(value: ColumnOrName) -> Column:
    """Parse 1, true and yes as true, ignoring case and padding. Other values are false and null stays null."""
    return F.lower(strip(as_column(value).cast("string"))).isin(*TRUTHY_STRINGS)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 instead of null if there are none."""
    return null_to_zero(F.sum(value))


def rounded_seconds(ms: ColumnOrName) -> Column:
    """Convert integer milliseconds to seconds, rounded half to even to 2 decimal places."""
    # Ties (x.5) are exactly representable in floating point, and the cast normalizes -0.0 to 0.
    return F.rint(as_column(ms) / 10).cast("long") / 100


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers and round half to even, returning null unless the divisor is positive."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    remainder = F.pmod(dividend, divisor)
    floor = F.call_function("div", dividend - remainder, divisor)
    should_round_up = 2 * remainder + F.pmod(floor, F.lit(2)) > divisor
    return F.when(divisor > 0, floor + should_round_up.cast("long"))


def rounded_rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio of counts rounded half to even to 3 decimal places, or null if ``denominator`` is 0."""
    return rounded_quotient(as_column(numerator) * 1000, denominator) / 1000


def error_count() -> Column:
    """Return the sum of an action's request and JavaScript error counts, treating nulls as 0."""
    return null_to_zero("request_error_count") + null_to_zero("javascript_error_count")
