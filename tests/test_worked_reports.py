"""Tests for reports against hand-calculated results, using five attempts by three users."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.days import DAY_MS, TimeRange
from flowloom.operators.manifests import SOURCE_TAG
from flowloom.plans.intake import validate_actions
from flowloom.schemas import FUNNEL_STEPS, TABLES
from tests.builders import (
    DETAILS,
    ENTRY,
    HELP,
    QUOTE,
    SAVE,
    SHOP_FUNNEL,
    make_action,
    make_collector_lines,
    day,
    make_event_line,
    make_timestamp,
)

OTHER_SAVE = "/alt/save"
ENTRY_KEY = "/shop/checkout"
DETAILS_KEY = "/shop/checkout/details/sku-a"

ANN_FIELDS = {
    "user_id": "ann",
    "session_id": "a1",
    "browser_type": "Desk",
    "country": "IT",
}
BO_FIELDS = {"user_id": "bo", "session_id": "b1", "country": "IT"}
SETTLED_ARRIVAL_FIELDS = {"arrived_at": make_timestamp(20 * 3_600_000)}

ACTIONS = [
    make_action(ENTRY, 0, 100, **ANN_FIELDS, apdex="SATISFIED"),
    make_action(
        ENTRY, 0, 100, **ANN_FIELDS, apdex="SATISFIED", **SETTLED_ARRIVAL_FIELDS
    ),
    make_action(DETAILS, 1000, **ANN_FIELDS, request_error_count=1),
    make_action(HELP, 1000, **ANN_FIELDS, end_time=None),
    make_action(ENTRY, 2000, 100, **ANN_FIELDS, apdex="TOLERATING"),
    make_action(QUOTE, 3000, **ANN_FIELDS),
    make_action(SAVE, 5000, **ANN_FIELDS),
    make_action(SAVE, 7000, **ANN_FIELDS),
    make_action(ENTRY, DAY_MS, 300, user_id="ann", session_id="a2"),
    make_action(DETAILS, -500, **BO_FIELDS),
    make_action(ENTRY, 1500, 200, **BO_FIELDS, apdex="satisfied"),
    make_action(DETAILS, 2600, **BO_FIELDS),
    make_action(OTHER_SAVE, 4000, **BO_FIELDS),
    make_action(ENTRY, 9000, -1, user_id="cy", session_id=None, apdex="FRUSTRATED"),
    make_action(HELP, 10, user_id=" ", session_id="x1", **SETTLED_ARRIVAL_FIELDS),
    make_action(None, 0, user_id="bo", session_id="b2", start_time=None),
]


def write_tables(folder, **tables: list[dict]) -> str:
    variants = [
        (step, v.patterns, v.url_fragment, v.match_exact)
        for step in SHOP_FUNNEL.steps
        for v in step.variants
    ]
    variants.append((SHOP_FUNNEL.steps[5], [OTHER_SAVE], None, True))
    step_rows = [
        (n, step.index, step.pagina, step.label, *variant, step.can_repeat)
        for n, (step, *variant) in enumerate(variants)
    ]
    tables["funnel_steps"] = [
        dict(zip(FUNNEL_STEPS.names, row, strict=True)) for row in step_rows
    ]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_full_day_manifest_entry(day_offset: int) -> dict:
    bounds = vars(TimeRange.of_days(day(day_offset), day(day_offset)))
    return {
        "local_day": day(day_offset),
        "kind": "actions",
        "source_mark": SOURCE_TAG,
        **bounds,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    declared_counts = [
        ("a1", 3),
        ("a1", 7),
        ("a2", None),
        ("b1", 5),
        ("b2", 0),
        ("idle", 0),
    ]
    events = [
        ("a", 0, 5),
        ("a", 0, 5),
        ("b", 1, 4),
        ("c", 2, 4),
        ("c", 2, 5),
        ("d", 4, 5),
    ]
    chunks = [(1, SOURCE_TAG, 2), (3, None, 9), (4, SOURCE_TAG, 1), (5, SOURCE_TAG, 0)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        raw_actions=ACTIONS,
        user_sessions=[
            {
                "session_id": session_id,
                "user_action_count": count,
                "arrived_at": make_timestamp(arrival_ms),
            }
            for arrival_ms, (session_id, count) in enumerate(declared_counts)
        ],
        collector_lines=make_collector_lines(
            *(
                make_event_line(event_id, day=str(day(day_offset)), version=version)
                for event_id, day_offset, version in events
            )
        ),
        ship_ledger=[
            {"local_day": day(day_offset), "n_flussi": count}
            for day_offset, count in enumerate([1, 1, 0, 2])
        ],
        staged_actions=[
            make_action(HELP, day_offset * DAY_MS, 7, chunk_id=chunk_id)
            for chunk_id, day_offset in [(1, 1), (1, 1), (2, 0), (3, 2)]
        ],
        chunk_manifest=[
            {"chunk_id": chunk_id, "source_mark": source_tag, "row_count": count}
            for chunk_id, source_tag, count in chunks
        ],
        day_manifest=[
            _make_full_day_manifest_entry(0),
            _make_full_day_manifest_entry(2),
        ],
        category_keywords=[
            {"category": "product_a", "keywords": ["sku-a"]},
            {"category": "capital", "keywords": ["Sku-a", "", None]},
        ],
    )


def test_invalid_actions_are_quarantined(spark, data_dir, tmp_path):
    validate_actions(
        spark.read.parquet(f"{data_dir}/raw_actions.parquet"), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_actions"))
    assert sorted(quarantined_df.select("session_id", "reason").collect()) == [
        ("b2", "no_start_time"),
        ("x1", "untagged"),
    ]
