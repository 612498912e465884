"""Edge-case tests for column expressions and date arithmetic."""

from __future__ import annotations

import hashlib
import sys
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flowloom.days import (
    HOUR_MS,
    TimeRange,
    get_consecutive_day_ranges,
    to_epoch_ms,
    get_latest_settled_day,
    get_pending_days,
)
from flowloom.functions import documents, identifiers, numbers, text, times
from flowloom.schemas import DATE, INT, LONG, TEXT, make_schema
from flowloom.sources.tables import create_local_df
from tests.builders import T0, day


def check(spark, expression, cases: dict, data_type=TEXT) -> None:
    input_df = create_local_df(
        spark, [(value,) for value in cases], make_schema(value=data_type)
    )
    assert dict(input_df.select("value", expression("value")).collect()) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - separators
    )


def test_action_key(spark):
    cases = {
        "Loading of page /A//b/?x=1": "/a/b",
        "\N{NO-BREAK SPACE}LOADING OF /È \n": "/è",
        "loading of page loading of /x": "loading of /x",
        "a///b": "a//b",
        "https://x/": "https:/x",
        "/a/ ?b": "/a",
        "/a /": "/a ",
        "~ ": "~",
        "/": "",
        None: "",
    }
    check(spark, text.action_key, cases)


def test_blank_text(spark):
    check(
        spark,
        text.has_text,
        {
            None: False,
            "": False,
            "\t\N{IDEOGRAPHIC SPACE}": False,
            " a": True,
            "代理": True,
        },
    )
    check(spark, text.stripped_or_null, {None: None, " \r": None, " a b ": "a b"})
    check(
        spark,
        text.split_categories,
        {"a,b": ["a", "b"], "Altro": ["Altro"], ",": None, None: None},
    )


def test_lenient_long_and_boolean_casts(spark):
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        " 5 ": 5,
        "1.5E3": 1500,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_inputs = [
        "9223372036854775808",
        "1e400",
        "NaN",
        "Infinity",
        "n/a",
        "0x10",
        "1d",
        "",
        None,
    ]
    valid_cases |= {"0." + "9" * 20: 0, "-7." + "9" * 45 + " ": -7, "1.5e3": 1500}
    check(spark, numbers.to_long, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        spark,
        numbers.to_flag,
        {" YES": True, "1": True, "true": True, "y": False, "": False, None: None},
    )


def test_rounds_half_to_even(spark):
    check(
        spark,
        numbers.rounded_seconds,
        {2675: 2.68, 25: 0.02, 35: 0.04, -25: -0.02, -4: 0.0, None: None},
        LONG,
    )
    pairs = [(a, b) for a in range(-15, 16) for b in range(5)]
    quotients_df = create_local_df(spark, pairs, make_schema(a=LONG, b=LONG)).select(
        numbers.rounded_quotient("a", "b")
    )
    assert [row[0] for row in quotients_df.collect()] == [
        round(Fraction(a, b)) if b else None for a, b in pairs
    ]


def test_local_time_functions_handle_dst_transitions(spark):
    def hours_in_day(column: str):
        start, end = times.day_bounds(column)
        return (end - start) / HOUR_MS

    check(
        spark,
        hours_in_day,
        {date(2026, 3, 29): 23, date(2026, 7, 21): 24, date(2026, 10, 25): 25},
        DATE,
    )
    settlement_cases = {date(2026, 10, 24): to_epoch_ms("2026-10-25T06:00+01:00")}
    check(
        spark,
        lambda column: F.unix_millis(times.settlement_time(column)),
        settlement_cases,
        DATE,
    )
    check(
        spark,
        times.local_hour,
        {to_epoch_ms(f"2026-10-25T02:30+0{offset}:00"): 2 for offset in (1, 2)},
        LONG,
    )
    midnight = to_epoch_ms("2026-10-26T00:00+01:00")
    check(
        spark,
        times.local_day,
        {midnight - 1: date(2026, 10, 25), midnight: date(2026, 10, 26), None: None},
        LONG,
    )


def test_formats_and_parses_iso_timestamps(spark):
    # The last wall-clock time falls in a DST gap in the session time zone.
    iso_strings = [
        "2026-10-05T08:00:00.120000+00:00",
        "1969-12-31T23:59:59.001000+00:00",
        "2026-03-08T02:30:00+00:00",
    ]
    check(
        spark,
        times.iso_text,
        {to_epoch_ms(value): value for value in iso_strings} | {None: None},
        LONG,
    )
    format_cases = dict.fromkeys(
        ["2026-07-21T10:00:00+02:00", "2026-07-21T08:00:00Z", "2026-07-21 08:00:00"], T0
    )
    check(
        spark,
        times.iso_to_ms,
        format_cases | {"2026-07-21": T0 - 8 * HOUR_MS, "soon": None},
    )


def test_identifiers(spark):
    date_cases = {
        "a_b_20260721_3": "2026-07-21",
        "_20261399_": "2026-13-99",
        "20260721_3": None,
        "a_2026_3": None,
    }
    check(spark, identifiers.flow_id_day, date_cases)
    check(
        spark, identifiers.hash_user_id, {"u_1": "78fbe587ae841987", "": "", None: None}
    )
    check(
        spark,
        identifiers.hash_flow_id,
        {"u_1_20260721_12": "78fbe587ae841987_20260721_12"},
    )
    check(
        spark,
        identifiers.query_fingerprint,
        {"q": hashlib.sha256(b"q").hexdigest()[:16]},
    )


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    # Synthetic JSON, corrupted on purpose.
    malformed_inputs = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},"b":{}',
        '{"a":1}]',
    ]
    unsupported_inputs = [
        "{'a':1}",
        '{"a":NaN}',
        '[{"a":1}]',
        '"a"',
        "5",
        "null",
        "<html>",
        "",
        None,
    ]
    valid_cases = {
        ' {"a":1}\n': (1,),
        "{}": (None,),
        '{"a":"1"}': (None,),
        '{"b":[{"a":2}],"a":3}': (3,),
    }
    check(
        spark,
        lambda column: documents.parse_json_object(column, make_schema(a=INT)),
        valid_cases | dict.fromkeys(malformed_inputs + unsupported_inputs),
    )


def test_settlement_and_pending_days():
    assert get_latest_settled_day(
        datetime.fromisoformat("2026-07-22T05:59+02:00")
    ) == day(-1)
    assert get_latest_settled_day(
        datetime.fromisoformat("2026-07-22T06:00+02:00")
    ) == day(0)
    assert get_pending_days(day(3), watermark=day(1), first_day=day(0)) == [
        day(2),
        day(3),
    ]
    assert get_pending_days(day(1), None, first_day=day(0)) == [day(0), day(1)]
    assert get_pending_days(day(3), None) == [day(3)]
    assert get_pending_days(day(3), day(5)) == []


def test_time_and_day_ranges():
    assert TimeRange.of_days(day(0), day(1)).days() == [day(0), day(1)]
    assert get_consecutive_day_ranges([day(4), day(0), day(1)]) == [
        (day(0), day(1)),
        (day(4), day(4)),
    ]
    with pytest.raises(ValueError, match="must end after"):
        TimeRange(5, 5)
