"""Tests for session ID lists, session lookup, the session table and investigations."""

from __future__ import annotations

import pytest

from flowloom.days import DAY_MS, HOUR_MS, TimeRange
from flowloom.operators import sessions
from flowloom.plans.investigate import investigate_sessions
from flowloom.schemas import SESSION_ID_LINES, USER_SESSIONS
from flowloom.sources.id_lists import NoSessionsError, parse_id_list, read_id_lines
from flowloom.sources.session_table import SessionTable
from flowloom.sources.tables import create_local_df
from tests.builders import ENTRY, T0, make_action, make_df, make_timestamp

TIME_RANGE = TimeRange(T0, T0 + DAY_MS)


def make_session(session_id: str, start: int = 1000, end: int = 5000, **fields) -> dict:
    time_fields = {
        "start_time": T0 + start,
        "end_time": T0 + end,
        "arrived_at": make_timestamp(0),
    }
    return {"session_id": session_id, "user_id": "ann_b"} | time_fields | fields


def make_id_lines_df(spark, *lines: str):
    return create_local_df(spark, enumerate(lines), SESSION_ID_LINES)


def test_parses_id_list_from_text_file(spark, tmp_path):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}SessionID,note",
        "# called",
        "",
        ' "a",x\r',
        "\"'a'\"",
        "'\"b\"'",
        '" è "',
    ]
    (tmp_path / "ids.txt").write_text("\n".join(lines), encoding="utf-8")
    ids_df = parse_id_list(
        read_id_lines(spark, str(tmp_path / "ids.txt")), ["a", " extra "]
    )
    assert dict(ids_df.select("session_id", "mentions").collect()) == {
        "a": 2,
        '"b"': 1,
        " è ": 1,
        "extra": 0,
    }
    with pytest.raises(NoSessionsError):
        parse_id_list(make_id_lines_df(spark, "id", " "))


def test_lookup_returns_effective_end_times_and_missing_reasons(spark):
    session_rows = [
        make_session("plain"),
        make_session("plain", end=9000),
        make_session("by duration", end=1000, duration=200),
        make_session("assumed", end=1000, duration=0),
        make_session("ends at the start", -50, 0),
        make_session("no end", end_time=None),
        make_session("blank", user_id="\t"),
        make_session("unlisted"),
    ]
    sessions_df = make_df(spark, session_rows, USER_SESSIONS)
    ids_df = parse_id_list(
        make_id_lines_df(
            spark, "PLAIN", *(row["session_id"] for row in session_rows[:-1])
        )
    )
    matched_df = sessions.lookup_sessions(ids_df, sessions_df, TIME_RANGE)
    end_offsets = {
        row.session_id: row.effective_end - T0 for row in matched_df.collect()
    }
    assert end_offsets == {
        "plain": 9000,
        "by duration": 1200,
        "assumed": 1000 + HOUR_MS,
    }
    expected_reasons = {
        "PLAIN": "unknown",
        "blank": "untagged",
        "ends at the start": "out_of_range",
        "no end": "out_of_range",
    }
    assert (
        dict(sessions.missing_sessions(ids_df, sessions_df, matched_df).collect())
        == expected_reasons
    )


def test_session_attributes_are_selected_before_normalization(spark):
    locations = [(None, None), (" ", None), ("Roma", " IT "), ("Bari", "FR")]
    raw_df = make_df(
        spark,
        [
            make_action(ENTRY, offset_ms, city=city, country=country)
            for offset_ms, (city, country) in enumerate(locations)
        ],
    )
    assert sessions.session_attributes(raw_df).select(
        "city", "country", "bounce"
    ).collect() == [(None, "IT", None)]


def test_denormalize_actions_selects_requested_fields(spark):
    raw_df = make_df(
        spark,
        [
            make_action(ENTRY, 0, city="Roma"),
            make_action(ENTRY, 0, session_id="unknown"),
        ],
    )
    fields = {
        "place": "session.city",
        "offset": "action.start_time - session.start_time",
    }
    denormalized_df = sessions.denormalize_actions(
        raw_df, make_df(spark, [make_session("s1")] * 2, USER_SESSIONS), fields
    )
    assert [row.asDict() for row in denormalized_df.collect()] == [
        {"place": None, "offset": -1000}
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_is_independent_of_batch_order(spark, tmp_path, order):
    later_arrival = {"arrived_at": make_timestamp(5)}
    batches = [
        [
            make_session("a", city="old"),
            make_session("b", city=None),
            make_session("c"),
        ],
        [make_session("a", city=None, **later_arrival), make_session("b", city="tie")],
    ]
    table = SessionTable(spark, str(tmp_path), merge_every=2)
    for batch_index in order:
        table.upsert(make_df(spark, batches[batch_index], USER_SESSIONS))
    assert sorted(table.read().select("session_id", "city").collect()) == [
        ("a", None),
        ("b", "tie"),
        ("c", None),
    ]
