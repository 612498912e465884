"""Tests for fetching from a row-limited API and validating and decoding its responses. No test uses the network."""

from __future__ import annotations

import io
import json
import random
import urllib.error

import pytest
from flowloom.plans.intake import validate_pages
from flowloom.schemas import API_PAGES, REQUIRED_COLUMNS
from flowloom.sources.tables import API_NAMES
from tests.builders import make_df

API_COLUMN_NAMES = [API_NAMES[name] for name in REQUIRED_COLUMNS]


def make_api_response(row_count: int = 0, **fields) -> str:
    return json.dumps(
        {
            "extrapolationLevel": 1,
            "columnNames": API_COLUMN_NAMES,
            "values": [[None] * len(API_COLUMN_NAMES)] * row_count,
        }
        | fields
    )


def test_validate_pages_assigns_verdicts_and_quarantines_invalid_pages(spark, tmp_path):
    # Synthetic responses; the invalid ones are deliberately corrupted.
    bodies_by_verdict = {
        "malformed": [
            None,
            "<html>",
            make_api_response(1)[:-1],
            "{}",
            *(make_api_response(values=[row]) for row in ([1], None, 7)),
        ],
        "sampled": [
            make_api_response(extrapolationLevel=level) for level in (2, None, "1")
        ],
        "truncated": [make_api_response(2)],
        "missing_columns": [make_api_response(columnNames=API_COLUMN_NAMES[2:])],
        "complete": [make_api_response(), make_api_response(1)],
    }
    cases = [
        (verdict, 200, body)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    cases += [
        ("failed", None, make_api_response()),
        ("failed", 503, make_api_response()),
    ]
    rows = [
        {"page_id": n, "page_size": 2, "http_status": case[1], "body": case[2]}
        for n, case in enumerate(cases)
    ]
    validated_rows = (
        validate_pages(make_df(spark, rows, API_PAGES), str(tmp_path))
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in validated_rows] == [
        verdict for verdict, _, _ in cases
    ]
    assert [row.missing_names for row in validated_rows if row.missing_names] == [
        ["sessionId", "userId"]
    ]
    assert (
        spark.read.parquet(str(tmp_path / "quarantined_pages")).count()
        == len(cases) - 2
    )
