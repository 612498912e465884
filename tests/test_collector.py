"""Tests for sending events to the collector and parsing collector lines."""

from __future__ import annotations

import gzip

import pytest
from flowloom.analytics import collected, continuity
from flowloom.operators.batching import BatchLimits
from flowloom.plans.intake import store_collector_lines
from flowloom.schemas import COLLECTOR_LINES, EVENT
from flowloom.sources.collector import CollectorClient
from flowloom.sources.collector_lines import parse_unique_events
from tests.builders import SHOP_FUNNEL, make_collector_lines, make_event_line, make_df


def make_stub_connection(*statuses: int | None):
    calls = []

    def connection(body: bytes, headers: dict) -> int | None:
        calls.append((body, headers))
        return statuses[len(calls) - 1]

    return connection, calls


def test_batches_respect_line_and_byte_limits():
    client = CollectorClient(
        make_stub_connection()[0], limits=BatchLimits(max_lines=3, max_bytes=1000)
    )
    lines = [b"x" * (size - 1) for size in (400, 400, 400, 1200, 100, 1, 1, 1, 999)]
    assert [len(batch) for batch in client.batches(iter(lines))] == [2, 1, 1, 3, 2]


def test_request_includes_token_channel_and_gzip_encoding():
    connection, calls = make_stub_connection(200, 200)
    # Dummy token for testing.
    CollectorClient(connection, token="not-a-secret", channel="c7").post([b"1", b"2"])
    CollectorClient(connection, compress=False).post([b"1", b"2"])
    (body, headers), uncompressed_request = calls
    assert gzip.decompress(body) == b"1\n2" and headers["Content-Encoding"] == "gzip"
    assert (headers["Authorization"], headers["X-Request-Channel"]) == (
        "Bearer not-a-secret",
        "c7",
    )
    assert uncompressed_request == (b"1\n2", {"Content-Type": "application/json"})


@pytest.mark.parametrize(
    "statuses", [(429, 502, 200), (500, 503, 504), (400,), (None,)]
)
def test_retries_only_transient_http_errors(statuses):
    connection, calls = make_stub_connection(*statuses)
    error = CollectorClient(connection, pause_s=0).post([b"1"])
    assert len(calls) == len(statuses) and (error is None) == (statuses[-1] == 200)


def test_quarantines_malformed_and_invalid_lines(spark, tmp_path):
    # Synthetic lines, corrupted on purpose.
    invalid_fields = [
        {"eventId": 7},
        {"eventId": None},
        {"version": "5"},
        {"day": "2026-02-30"},
        {"day": "2026-7-21"},
    ]
    lines_by_verdict = {
        "malformed": [
            "",
            make_event_line("a")[:-1],
            make_event_line("a") + "}",
            f"[{make_event_line('a')}]",
            "12",
        ],
        "invalid": [
            "{}",
            '{"event":"ping"}',
            '{"event":[1]}',
            *(make_event_line("a", **fields) for fields in invalid_fields),
        ],
        "valid": [
            make_event_line(""),
            make_event_line(
                "b", version=4, novel={}, maxStep="far", steps=7, salva=[1], nSteps=2
            ),
        ],
    }
    raw_lines = [line for lines in lines_by_verdict.values() for line in lines]
    events_df, rejected_df = store_collector_lines(
        make_df(spark, make_collector_lines(*raw_lines), COLLECTOR_LINES), str(tmp_path)
    )
    actual = sorted(
        rejected_df.select("receipt_id", "verdict")
        .union(events_df.select("receipt_id", "verdict"))
        .collect()
    )
    assert [row.verdict for row in actual] == [
        verdict for verdict, lines in lines_by_verdict.items() for _ in lines
    ]
    event = events_df.filter("event_id = 'b'").first().event
    assert (event.version, event.maxStep, event.steps, event.salva, event.nSteps) == (
        4,
        None,
        None,
        None,
        2,
    )


def test_replaying_shipped_flows_reports_rule_differences(either_spark):
    def make_flow_event(flow_id: str, *steps: int) -> str:
        visits = [
            {"stepIndex": step, "actions": [{"seq": n, "startTime": 8000 * n}]}
            for n, step in enumerate(steps)
        ]
        return make_event_line(f"f:{flow_id}", steps=visits)

    raw_lines = [
        make_flow_event("same_user_20260721_1", 1, 1, 2, 6),
        make_flow_event("second alone_20260721_2", 1),
        make_flow_event("reentered_20260721_1", 1, 2, 2, 1),
        make_flow_event("saved twice_20260721_1", 1, 6, 2, 6),
        make_flow_event("no entry_20260721_1", 2),
        make_flow_event("retired step_20260721_1", 1, 9),
    ]
    events_df = parse_unique_events(
        make_df(either_spark, make_collector_lines(*raw_lines), COLLECTOR_LINES),
        "steps",
    )
    assert [
        row[1:]
        for row in continuity.replay_shipped_flows(events_df, SHOP_FUNNEL).collect()
    ] == [(6, 1, 1, 1, 3)]


def test_dashboard_metrics_handle_edge_case_events(spark):
    duplicate_action = {"sessionId": "s", "startTime": 10}
    steps = [
        {
            "pagina": "P",
            "actions": [
                duplicate_action | {"duration": 5, "serverTime": 9},
                {"startTime": 1},
            ],
        },
        {
            "pagina": "P",
            "actions": [
                duplicate_action | {"duration": 999},
                {"sessionId": "s", "startTime": 40},
            ],
        },
        {"actions": [duplicate_action]},
    ]
    raw_lines = [
        make_event_line("a", salva={"elapsedSeconds": 500}),
        make_event_line(
            "a",
            salva={"elapsedSeconds": 5, "userSeconds": 1},
            categories=["x", None, "x"],
            steps=steps,
        ),
        make_event_line("b", salva={"elapsedSeconds": -1}, categories=[]),
        make_event_line("c", salva={"elapsedSeconds": "slow", "userSeconds": 99}),
    ]
    events_df = parse_unique_events(
        make_df(spark, make_collector_lines(*raw_lines), COLLECTOR_LINES), *EVENT.names
    )
    kpis = collected.compute_target_kpis(events_df).filter("target = 'salva'").first()
    assert (
        kpis.events,
        kpis.reached,
        kpis.median_elapsed,
        kpis.mean_machine,
        kpis.mean_user,
    ) == (3, 2, 2.0, None, 1.0)
    buckets = collected.compute_target_duration_histogram(events_df).collect()
    assert len(buckets) == 16 and sorted(row[1:3] for row in buckets if row.events) == [
        ("Altro", 0),
        ("x", 2),
    ]
    assert collected.compute_page_timings(events_df).collect() == [
        ("a", "P", 5, 2, 30, 0, 0, 9, 21)
    ]
