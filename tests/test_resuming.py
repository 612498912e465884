"""Tests for interrupted, repeated and forced API fetches, and for outlier timestamps in source data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from flowloom.plans.extract import days_with_actions
from flowloom.plans.investigate import investigate_sessions
from tests.builders import (
    ENTRY,
    SHOP_FUNNEL,
    T0,
    make_action,
    make_attempt,
    day,
    make_df,
)

ROWS = [
    *make_attempt(0),
    *(row for name in "abc" for row in make_attempt(1, session_id=name)),
]
DAYS = [day(0), day(1), day(2)]


def test_outlier_timestamps_add_one_day_or_log_a_warning(spark, caplog):
    outlier_rows = [
        make_action(ENTRY, 0, start_time=timestamp)
        for timestamp in (0, T0 * 1000, T0 * 1_000_000, -(2**63), None)
    ]
    with caplog.at_level(logging.WARNING):
        assert days_with_actions(
            make_df(spark, make_attempt(0) + outlier_rows), SHOP_FUNNEL.zone
        ) == [date(1970, 1, 1), day(0)]
    assert "3 rows have a start time that is no date" in caplog.text
