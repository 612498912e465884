"""Tests for delivery and commit behavior in incremental shipping, backfills and the daily job."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from flowloom.days import DAY_MS
from flowloom.operators.sequential import SequentialMatcher, strict_order_rule
from flowloom.plans.daily import DailyJob, UnsettledDayError
from flowloom.plans.extract import extract_days
from flowloom.plans.shipping import (
    ShippingStopped,
    backfill_days,
    ingest_settled_days,
    find_late_days,
    reship_days,
)
from flowloom.scratch import ScratchDirectory
from flowloom.sources.collector import CollectorClient
from flowloom.sources.day_store import DayStore
from flowloom.sources.ship_state import ShipState
from tests.builders import (
    ENTRY,
    PREFIXES,
    SHOP_FUNNEL,
    make_action,
    make_attempt,
    day,
    make_df,
    make_timestamp,
)
from tests.stand_ins import (
    SimulatedCrash,
    read_received_events,
    read_received_ids,
    make_folder_client,
    crash_on_call,
)

# Day 3 is the latest settled day.
NOW = make_timestamp(4 * DAY_MS)


def make_event_id(day_offset: int, flow_number: int = 1) -> str:
    return f"f:ann_b_{day(day_offset):%Y%m%d}_{flow_number}"


def ledger(state: ShipState) -> dict:
    return dict(state.ledger().select("local_day", "n_flussi").collect())


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """Return extracts for four days: days 0 and 3 have one flow each, day 1 is empty and day 2 was never fetched."""
    store = DayStore(spark, str(tmp_path_factory.mktemp("store")))
    extract_days(
        make_df(spark, make_attempt(0) + make_attempt(3)),
        store,
        [day(0), day(1), day(3)],
        PREFIXES,
    )
    return store.extracts()


@pytest.fixture
def state(spark, tmp_path):
    return ShipState(spark, str(tmp_path / "state"))


def test_ingest_commits_days_before_first_incomplete_day(extracts, state, tmp_path):
    with pytest.raises(ShippingStopped, match="incomplete") as exc_info:
        ingest_settled_days(
            extracts,
            state,
            SHOP_FUNNEL,
            make_folder_client(tmp_path / "first"),
            now=NOW,
            first_day=day(0),
        )
    assert [result[1:] for result in exc_info.value.results] == [
        ("ok", 2, 1),
        ("empty", 0, 0),
        ("incomplete", None, None),
        ("held", None, None),
    ]
    assert read_received_ids(tmp_path / "first") == [make_event_id(0)]
    with pytest.raises(ShippingStopped):
        ingest_settled_days(
            extracts,
            state,
            SHOP_FUNNEL,
            make_folder_client(tmp_path / "second"),
            now=NOW,
            first_day=day(0),
        )
    assert read_received_ids(tmp_path / "second") == []
    assert (state.watermark(), ledger(state)) == (day(1), {day(0): 1, day(1): 0})


def test_dry_run_returns_counts_without_side_effects(extracts, state, tmp_path):
    results = ingest_settled_days(
        extracts,
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "inbox"),
        now=NOW,
        dry_run=True,
    )
    assert results == [(day(3), "ok", 2, 1)]
    assert not list(tmp_path.iterdir())


def test_backfill_skips_shipped_days_and_stops_on_rejection(extracts, state, tmp_path):
    state.record_shipped({day(2): 77})
    with pytest.raises(ShippingStopped, match="400") as exc_info:
        backfill_days(
            extracts,
            state,
            SHOP_FUNNEL,
            make_folder_client(tmp_path / "first", refusing=make_event_id(3)),
            day(0),
            day(3),
        )
    assert [result.status for result in exc_info.value.results] == [
        "ok",
        "empty",
        "refused",
    ]
    backfill_days(
        extracts,
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "second"),
        day(0),
        day(3),
    )
    assert read_received_ids(tmp_path / "second") == [make_event_id(3)]
    assert (
        backfill_days(
            extracts,
            state,
            SHOP_FUNNEL,
            make_folder_client(tmp_path / "third"),
            day(0),
            day(3),
        )
        == []
    )
    assert (state.watermark(), ledger(state)) == (
        None,
        {day(0): 1, day(1): 0, day(2): 77, day(3): 1},
    )


def test_crash_preserves_previously_committed_days(extracts, state):
    def crashing_connection(body: bytes, headers: dict) -> int:
        assert b"20260724" not in body, "crash for the test"
        return 200

    state.record_shipped({day(2): 77})
    with pytest.raises(PySparkException, match="crash for the test"):
        backfill_days(
            extracts,
            state,
            SHOP_FUNNEL,
            CollectorClient(crashing_connection, compress=False),
            day(0),
            day(3),
        )
    assert ledger(state) == {day(0): 1, day(1): 0, day(2): 77}


def test_forced_backfill_overwrites_ledger_rows(extracts, state, tmp_path):
    state.record_shipped({day(0): 77, day(3): 77})
    backfill_days(
        extracts,
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "inbox"),
        day(0),
        day(0),
        force=True,
    )
    assert ledger(state) == {day(0): 1, day(3): 77}


@pytest.fixture
def job(spark, state, tmp_path):
    scratch_dir = ScratchDirectory(spark, "test")
    raw_df = make_df(spark, make_attempt(1) + make_attempt(3) + make_attempt(4))
    state.advance_watermark(day(0))
    store = DayStore(spark, scratch_dir.path("store"))
    return DailyJob(
        raw_df,
        PREFIXES,
        store,
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "inbox"),
        remove=scratch_dir.remove,
    )


def test_daily_job_recovers_to_same_state_after_crash(job, tmp_path):
    assert job.run(NOW, retention_days=2, dry_run=True).fetched == [
        day(1),
        day(2),
        day(3),
    ]
    assert job.store.actions.days() == []
    with crash_on_call(ShipState, "advance_watermark"), pytest.raises(SimulatedCrash):
        job.run(NOW, retention_days=2)
    assert job.store.actions.days() == [day(1), day(3)]

    report = job.run(NOW, retention_days=2)
    assert report.fetched == [] and [result.status for result in report.shipped] == [
        "ok",
        "empty",
        "ok",
    ]
    assert read_received_ids(tmp_path / "inbox") == [make_event_id(1), make_event_id(3)]
    assert (job.state.watermark(), ledger(job.state)) == (
        day(3),
        {day(1): 1, day(2): 0, day(3): 1},
    )
    assert job.store.actions.days() == [day(3)]
    assert job.run(NOW).shipped == []


@pytest.mark.parametrize("way", ["ingest", "backfill", "daily"])
def test_days_after_rejected_day_are_not_sent(spark, job, tmp_path, way):
    user_ids = ["ann_b", *(f"user{n}" for n in range(9))]
    raw_df = make_df(
        spark,
        [
            row
            for day_offset in (1, 2, 3)
            for user_id in user_ids
            for row in make_attempt(day_offset, user_id=user_id)
        ],
    )
    matcher = SequentialMatcher(SHOP_FUNNEL, strict_order_rule(SHOP_FUNNEL))
    client = make_folder_client(tmp_path / "inbox", refusing=make_event_id(2))
    extract_days(raw_df.repartition(4), job.store, [day(1), day(2), day(3)], PREFIXES)
    shipping_args = (job.store.extracts(), job.state, SHOP_FUNNEL, client)
    with pytest.raises(ShippingStopped, match="400"):
        if way == "ingest":
            ingest_settled_days(*shipping_args, now=NOW, matcher=matcher)
        elif way == "backfill":
            backfill_days(*shipping_args, day(1), day(3), matcher=matcher)
        else:
            replace(job, shipper=client, matcher=matcher).run(NOW)
    assert (ledger(job.state), job.state.watermark()) == (
        {day(1): 10},
        day(way != "backfill"),
    )
    # With strict ordering, a save directly after the entry step does not advance the funnel.
    assert {
        (event["day"], event["maxStep"])
        for event in read_received_events(tmp_path / "inbox")
    } == {(str(day(1)), 1)}


def test_unsettled_day_requires_force(job, tmp_path):
    with pytest.raises(UnsettledDayError):
        job.run(NOW, day(4))
    job.run(NOW, day(4), force=True)
    assert read_received_ids(tmp_path / "inbox") == [
        make_event_id(4)
    ] and job.state.watermark() == day(0)


def test_reshipping_replaces_only_days_with_late_actions(spark, state, tmp_path):
    on_time_rows = make_attempt(0) + make_attempt(1)
    late_arrival = {"arrived_at": make_timestamp(5 * DAY_MS)}
    late_rows = [
        make_action(ENTRY, DAY_MS + 9000),
        on_time_rows[0],
        make_action(ENTRY, 7, user_id=None),
    ]
    raw_df = make_df(spark, on_time_rows + [row | late_arrival for row in late_rows])
    reship_days(
        make_df(spark, on_time_rows),
        [day(0), day(1)],
        str(tmp_path),
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "first"),
    )
    assert find_late_days(raw_df, SHOP_FUNNEL.zone) == [day(1)]
    changes_df = reship_days(
        raw_df,
        [day(1)],
        str(tmp_path),
        state,
        SHOP_FUNNEL,
        make_folder_client(tmp_path / "second"),
    )
    assert [row[:3] for row in changes_df.collect()] == [
        ("ann_b_20260722_2", day(1), "added")
    ]
    assert read_received_ids(tmp_path / "second") == [
        make_event_id(1),
        make_event_id(1, 2),
    ]
    assert ledger(state) == {day(0): 1, day(1): 2}
    assert spark.read.parquet(str(tmp_path / "flows_by_day")).count() == 3
