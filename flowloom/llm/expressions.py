"""Helpers for operators implemented entirely with native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Without this binding, an expression referenced inside a higher-order function is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_first(items: Column, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(items, n + 1, F.array_size(items))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
