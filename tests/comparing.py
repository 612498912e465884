"""Helpers for comparing results with each other and with SQL output, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from flowloom.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: list[dict]) -> list[dict]:
    normalized_rows = [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]

    def sort_key(row: dict) -> tuple:
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row.values()]
        )
        return non_float_key, [
            (name, value) for name, value in row.items() if isinstance(value, float)
        ]

    return sorted(normalized_rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns in the same order and the same rows, including duplicates."""
    actual_rows, expected_rows = (
        _sort_rows(rows if isinstance(rows, list) else collect_dicts(rows))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"
