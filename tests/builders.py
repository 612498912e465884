"""A small shop funnel and test data builders. All users, sessions and addresses are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

from flowloom import Funnel, Step, Variant
from flowloom.days import DAY_MS, HOUR_MS
from flowloom.schemas import RAW_ACTIONS_SCHEMA
from flowloom.sources.tables import create_local_df

# T0 is 10:00 Rome time on DAY.
DAY = date(2026, 7, 21)
T0 = 1_784_620_800_000
MIDNIGHT_OFFSET_MS = 14 * HOUR_MS

ENTRY = "Loading of page /shop/checkout"
DETAILS = "/shop/checkout/details/sku-a?ref=1"
ADDRESS = "/Shop/Checkout/Address//zipcode/"
ACCOUNT = "/shop/checkout/account"
QUOTE = "/shop/checkout/account/quote"
SAVE = "/shop/checkout/save"
SIGN = "/shop/checkout/sign"
HELP = "Loading of /help?code=7"
URL = "https://shop.example/checkout"
PRINT_URL = URL + "?stage=Print-Docs"
PREFIXES = ("/shop/checkout", ENTRY)

SHOP_FUNNEL = Funnel(
    steps=(
        Step(1, "Start", "Entry", (Variant((ENTRY.lower(),)),)),
        Step(2, "Start", "Details", (Variant(("/shop/checkout/details",), False),)),
        Step(3, "Start", "Address", (Variant(("/shop/checkout/address",), False),)),
        Step(4, "Save", "Account", (Variant((ACCOUNT,), False),)),
        Step(5, "Save", "Quote", (Variant(("/quote",), False),)),
        Step(6, "Save", "Save", (Variant((SAVE,)),), can_repeat=False),
        Step(
            7,
            "Print",
            "Print",
            (Variant((ENTRY.lower(),), url_fragment="print-docs"),),
            can_repeat=False,
        ),
        Step(8, "Sign", "Sign", (Variant((SIGN,)),), can_repeat=False),
    ),
    categories={"product_a": ("sku-a",), "product_b": ("sku-b",), "retired": ()},
)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_timestamp(offset_ms: int) -> datetime:
    """Return the UTC timestamp ``offset_ms`` milliseconds after ``T0``."""
    return datetime.fromtimestamp(T0 // 1000, UTC) + timedelta(milliseconds=offset_ms)


def make_action(name: str | None, at: int, duration_ms: int = 1000, **fields) -> dict:
    """Build a raw action that starts ``at`` milliseconds after ``T0`` and arrives one minute later."""
    return {
        "session_id": "s1",
        "user_id": "ann_b",
        "action_name": name,
        "start_time": T0 + at,
        "end_time": T0 + at + duration_ms,
        "action_type": "Xhr",
        "duration": duration_ms,
        "target_url": URL,
        "arrived_at": make_timestamp(at + 60_000),
    } | fields


def make_attempt(day_offset: int, **fields) -> list[dict]:
    """Build a completed two-action attempt in its own session."""
    fields = {"session_id": f"s{day_offset}"} | fields
    return [
        make_action(ENTRY, day_offset * DAY_MS, **fields),
        make_action(SAVE, day_offset * DAY_MS + 5000, **fields),
    ]


def make_df(spark, rows: list[dict], schema=RAW_ACTIONS_SCHEMA):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def _make_timings(frontend_ms: int | None, network_ms: int, server_ms: int) -> dict:
    return {
        "frontend_time": frontend_ms,
        "network_time": network_ms,
        "server_time": server_ms,
    }


def make_worked_example() -> list[dict]:
    """Build two attempts with hand-computed metrics. The first spans two sessions and repeats the save step."""
    first_session = {"session_id": "s2", "city": "Milano"}
    second_session = {"session_id": "s1", "city": "Forlì"}
    return [
        make_action(ENTRY, 0, 2000, **first_session, **_make_timings(500, 300, 1000)),
        make_action(
            DETAILS, 10_000, 1000, **first_session, **_make_timings(200, 100, 600)
        ),
        make_action(
            QUOTE,
            20_000,
            3000,
            **first_session,
            **_make_timings(1000, 500, 1000),
            request_error_count=1,
        ),
        make_action(
            SAVE,
            40_000,
            4000,
            **second_session,
            **_make_timings(None, 1000, 2500),
            javascript_error_count=2,
        ),
        make_action(
            SAVE, 50_000, 1000, **second_session, **_make_timings(100, 100, 100)
        ),
        make_action(
            ENTRY,
            60_000,
            1500,
            **second_session,
            **_make_timings(1000, 500, 500),
            target_url=PRINT_URL,
        ),
        make_action(
            ENTRY, 100_000, 1000, **second_session, **_make_timings(100, 100, 100)
        ),
    ]


def generate_edge_case_actions(seed: int, count: int = 500) -> list[dict]:
    """Generate random actions around midnight with many ties, duplicates, nulls, padded strings and blank user ids."""
    choice = random.Random(seed).choice
    names = [
        ENTRY,
        ENTRY,
        f"\N{NO-BREAK SPACE}{ENTRY.upper()}\n",
        DETAILS,
        ADDRESS,
        ACCOUNT,
        QUOTE,
        QUOTE,
    ]
    names += [SAVE, SAVE, SAVE, SIGN, SIGN, HELP, "", None]
    rows = [
        make_action(
            choice(names),
            MIDNIGHT_OFFSET_MS
            + 2500 * choice(range(-60, 60))
            + choice([0] * 9 + [3 * DAY_MS]),
            choice([-1, 0, 15, 25, 4000]),
            user_id=choice(
                ["ann_b", "ann_b", "ann_b", " ann_b", "Bo", f"once{i}", "\t", None]
            ),
            session_id=choice(["s1", "s1", "s2", " ", None]),
            target_url=choice([URL, URL, PRINT_URL, "", None]),
            server_time=choice([5, 70, None]),
            city=choice(["Forlì", " ", None]),
            **choice([{}] * 8 + [{"end_time": None}, {"start_time": None}]),
        )
        for i in range(count)
    ]
    near_duplicates = [
        row | {"target_url": ""} for row in rows[:100] if row["target_url"] is None
    ]
    return (
        rows
        + near_duplicates
        + [row | {"arrived_at": make_timestamp(9 * DAY_MS)} for row in rows[::7]]
    )


def make_event_line(event_id: str, **fields) -> str:
    """Build a JSON collector line containing a minimal event."""
    return json.dumps(
        {"event": {"eventId": event_id, "version": 5, "day": DAY.isoformat()} | fields}
    )


def make_collector_lines(*texts: str) -> list[dict]:
    """Build one collector row per text, with receipt times one day apart."""
    return [
        {"receipt_id": i, "received_at": make_timestamp(i * DAY_MS), "line_text": text}
        for i, text in enumerate(texts)
    ]
