"""General-purpose helpers for column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none.

    The expression tree is balanced so that it stays shallow for long lists.
    """
    terms = list(conditions)
    if len(terms) < 2:
        return terms[0] if terms else F.lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])


def lookup_text(key: ColumnOrName, mapping: Mapping[int, str]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])[
        as_column(key)
    ]


def collect_in_order(sort_key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into an array ordered by ``sort_key``."""
    value = as_column(value)
    pairs = F.collect_list(
        F.when(
            value.isNotNull(),
            F.struct(as_column(sort_key).alias("order"), value.alias("value")),
        )
    )
    return F.sort_array(pairs)["value"]


def count_distinct_via_set(value: ColumnOrName) -> Column:
    """Count a group's distinct values. Avoids a second shuffle, but holds them all in one aggregation buffer."""
    return F.array_size(F.collect_set(value)).cast("long")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that it pushes through the projection. It does not
    push those filters through a generator, so an expensive expression such as a JSON parse runs once per row.
    """
    return F.explode(F.array(value))
