"""Tests for day store extraction and maintenance: restarts, refreshes, merges and retention."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from flowloom.days import DAY_MS, HOUR_MS, TimeRange
from flowloom.operators.manifests import SOURCE_TAG
from flowloom.plans import maintenance
from flowloom.plans.build import build_flow_tables, extract_and_build
from flowloom.plans.extract import extract_days
from flowloom.schemas import CHUNK_MANIFEST, STAGED_ACTIONS_SCHEMA
from flowloom.scratch import ScratchDirectory, get_checkpoint_root
from flowloom.sources.day_store import DayStore, count_by_day, load_actions
from flowloom.sources.tables import ParquetTable, read_actions
from tests.builders import (
    ENTRY,
    HELP,
    PREFIXES,
    SAVE,
    SHOP_FUNNEL,
    T0,
    make_action,
    make_attempt,
    day,
    make_df,
    make_timestamp,
)
from tests.stand_ins import SimulatedCrash, crash_on_call

THREE_DAYS = TimeRange.of_days(day(0), day(2))
ROWS = [
    *make_attempt(0),
    *make_attempt(0),
    make_action(HELP, 9, session_id="s0", user_id=None),
    make_action(HELP, 9),
    *make_attempt(2),
]


@pytest.fixture
def store(spark, tmp_path):
    return DayStore(spark, str(tmp_path / "store"))


def list_partition_files(store: DayStore, day_offset: int) -> set[Path]:
    return set(Path(store.actions.day_folder(day(day_offset)).path).iterdir())


def make_chunk_entry(chunk_id: int, day_offset: int, row_count: int, **fields) -> dict:
    time_range = TimeRange.of_days(day(day_offset), day(day_offset))
    return {
        "chunk_id": chunk_id,
        "source_mark": SOURCE_TAG,
        "query_fingerprint": "q",
        "start_ms": time_range.start_ms,
        "end_ms": time_range.end_ms,
        "row_count": row_count,
        "fetched_at": make_timestamp(0),
    } | fields


def test_forced_extract_overwrites_only_requested_partitions(spark, store):
    extract_days(make_df(spark, ROWS), store, THREE_DAYS, PREFIXES)
    files_before = list_partition_files(store, 2)
    cross_midnight_range = TimeRange(T0 + 13 * HOUR_MS, T0 + 15 * HOUR_MS)
    extract_days(
        make_df(spark, make_attempt(1)),
        store,
        cross_midnight_range,
        PREFIXES,
        force=True,
    )
    assert count_by_day(store.actions.read()) == {day(1): 2, day(2): 2}
    assert list_partition_files(store, 2) == files_before


def test_day_is_incomplete_until_manifest_covers_full_day(spark, store):
    raw_df = make_df(spark, ROWS)
    extract_days(raw_df, store, TimeRange(T0, T0 + 1000), PREFIXES)
    assert count_by_day(store.actions.read()) == {day(0): 2}
    with crash_on_call(ParquetTable, "append"), pytest.raises(SimulatedCrash):
        extract_days(raw_df, store, [day(0)], PREFIXES)
    assert store.extracts().status([day(0)]) == {day(0): "incomplete"}
    assert extract_days(raw_df, store, [day(0)], PREFIXES) == [day(0)]
    assert count_by_day(store.actions.read()) == {day(0): 3}


def test_only_valid_chunks_are_reused(spark, store):
    staged_rows = [
        make_action(SAVE, 0, chunk_id=1, session_id="s0", start_time=None),
        make_action(SAVE, 0, chunk_id=1, session_id="unwanted"),
        make_action(SAVE, 2 * DAY_MS, chunk_id=2, session_id="s2"),
        make_action(SAVE, 2 * DAY_MS, chunk_id=3, session_id="s2"),
    ]
    manifest_entries = [
        make_chunk_entry(1, 0, 2),
        make_chunk_entry(2, 2, 5),
        make_chunk_entry(3, 2, 1, source_mark=None),
    ]
    store.chunk_manifest.append(make_df(spark, manifest_entries, CHUNK_MANIFEST))
    extract_days(
        make_df(spark, ROWS),
        store,
        THREE_DAYS,
        PREFIXES,
        staged=make_df(spark, staged_rows, STAGED_ACTIONS_SCHEMA),
    )
    assert sorted(store.discovery.read().collect()) == [
        ("s0", "staged", day(0)),
        ("s2", "fetched", day(2)),
    ]
    assert count_by_day(store.actions.read()) == {day(0): 1, day(2): 2}


def test_builds_from_empty_extract_and_stored_day(spark, store, tmp_path):
    raw_df = make_df(spark, ROWS)
    output_dir = str(tmp_path / "tables")
    empty_day_range = TimeRange.of_days(day(1), day(1))
    assert (
        extract_and_build(
            raw_df, store, empty_day_range, PREFIXES, output_dir, SHOP_FUNNEL
        )
        .day_totals()
        .isEmpty()
    )
    extract_days(raw_df, store, THREE_DAYS, PREFIXES)
    result = build_flow_tables(
        spark, str(tmp_path / "store"), output_dir, SHOP_FUNNEL, day=day(2)
    )
    assert [row.flusso_id for row in result.tables.flows.collect()] == [
        "ann_b_20260723_1"
    ]
    assert load_actions(spark, str(tmp_path / "store"), day(1)).isEmpty()
    with pytest.raises(FileNotFoundError):
        build_flow_tables(
            spark, str(tmp_path / "store"), output_dir, SHOP_FUNNEL, day=day(9)
        )


def test_merge_recovers_from_crash_and_is_idempotent(spark, store):
    extract_days(make_df(spark, ROWS), store, THREE_DAYS, PREFIXES)
    files_before = list_partition_files(store, 2)
    chunks = [
        (1, "s0", HELP),
        (2, "s0", ENTRY),
        (2, "s0", ENTRY),
        (1, "new", SAVE),
        (3, None, SAVE),
    ]
    staged_df = make_df(
        spark,
        [
            make_action(name, 0, chunk_id=chunk_id, session_id=session_id)
            for chunk_id, session_id, name in chunks
        ],
        STAGED_ACTIONS_SCHEMA,
    )
    with crash_on_call(ParquetTable, "replace_partitions"), pytest.raises(
        SimulatedCrash
    ):
        maintenance.merge_refetched(store, staged_df)
    # Simulate the worst-case crash: the old rows are deleted but the new ones are not yet written.
    store.actions.write_empty_days([day(0)])
    assert maintenance.merge_refetched(store, staged_df).collect() == [(day(0), 0, 0)]
    merged_df = store.actions.read_days([day(0)]).select("session_id", "action_name")
    assert sorted(merged_df.collect()) == [("new", SAVE), ("s0", ENTRY)]
    assert list_partition_files(store, 2) == files_before


def test_compaction_separates_undated_rows_and_is_idempotent(
    spark, tmp_path, tmp_path_factory
):
    rows = [
        make_action(ENTRY, offset_ms, chunk_id=chunk_id)
        for chunk_id, offset_ms in [(2, 0), (2, DAY_MS), (3, 5)]
    ]
    old_schema_rows = [
        make_action(ENTRY, 0, chunk_id=1),
        make_action(ENTRY, 0, chunk_id=1, start_time=None),
    ]
    chunks_dir = str(tmp_path_factory.mktemp("chunks"))
    for chunk_df in (
        make_df(spark, rows, STAGED_ACTIONS_SCHEMA),
        make_df(spark, old_schema_rows, STAGED_ACTIONS_SCHEMA).drop("apdex"),
    ):
        chunk_df.write.mode("append").parquet(chunks_dir)
    staged_df = read_actions(spark, chunks_dir, merge_schemas=True)
    manifest_df = make_df(
        spark, [make_chunk_entry(1, 0, 2), make_chunk_entry(2, 0, 2)], CHUNK_MANIFEST
    )
    assert (
        maintenance.compact_chunks(
            staged_df, manifest_df, str(tmp_path), dry_run=True
        ).count()
        == 2
    )
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        day_stats_df = maintenance.compact_chunks(staged_df, manifest_df, str(tmp_path))
        assert sorted(day_stats_df.collect()) == [
            (day(0), 2, 2, 1, 1, 1000),
            (day(1), 1, 1, 1, 1, 1000),
        ]
    assert spark.read.parquet(str(tmp_path / "undated")).count() == 1


def test_extract_watermark_never_decreases(spark, tmp_path):
    for end_ms, expected in [(T0, T0), (T0 - 5, T0), (T0 + 5, T0 + 5)]:
        manifest_df = make_df(
            spark, [make_chunk_entry(1, 0, 1, end_ms=end_ms)], CHUNK_MANIFEST
        )
        (watermark,) = maintenance.update_extract_watermarks(
            str(tmp_path), manifest_df
        ).collect()
        assert watermark.high_water_ms == expected


def test_retention_prunes_only_expired_shipped_partitions(spark):
    scratch_dir = ScratchDirectory(spark, "test")
    store = DayStore(spark, scratch_dir.path("store"))
    days = [day(0), day(1), day(9)]
    extract_days(
        make_df(spark, make_attempt(0) + make_attempt(1) + make_attempt(9)),
        store,
        days,
        PREFIXES,
    )
    unrelated_folder = store.actions.folder / "local_day=notes"
    unrelated_folder.create()

    def run_retention(watermark, retention_days=3, **options) -> list[str]:
        results = maintenance.prune_expired_days(
            store, day(12), watermark, retention_days, **options
        )
        return [row.decision for row in results]

    assert run_retention(None, remove=scratch_dir.remove) == [
        "protected",
        "protected",
        "recent",
    ]
    assert run_retention(day(9), 0, remove=scratch_dir.remove) == ["recent"] * 3
    assert (
        run_retention(day(0)) == ["expired", "protected", "recent"]
        and store.actions.days() == days
    )
    assert run_retention(day(0), remove=scratch_dir.remove) == [
        "pruned",
        "protected",
        "recent",
    ]
    assert (
        store.actions.days() == store.discovery.days() == days[1:]
        and unrelated_folder.exists()
    )
    assert store.extracts().status(days[:2]) == {
        day(0): "incomplete",
        day(1): "actions",
    }


def test_scratch_directory_refuses_to_delete_external_paths(spark, tmp_path):
    scratch_dir = ScratchDirectory(spark, "test")
    assert scratch_dir.path("x").startswith(spark.conf.get("spark.checkpoint.dir"))
    for path in (
        str(tmp_path),
        scratch_dir.path("../other"),
        ScratchDirectory(spark, "test").path("x"),
    ):
        with pytest.raises(ValueError, match="not in this run's workspace"):
            scratch_dir.remove(path)


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    checkpoint_dirs = []

    def make_fake_spark(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_spark("yarn"))
    assert [
        get_checkpoint_root(make_fake_spark("local[2]"))
    ] == checkpoint_dirs and Path(checkpoint_dirs[0]).parent == tmp_path
