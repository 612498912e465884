"""Tests for the streaming jobs on edge-case rows, with crashes injected between processing a batch and committing it."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowloom.days import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_ms
from flowloom.operators.sequential import SequentialMatcher, strict_order_rule
from flowloom.schemas import COLLECTOR_LINES, RAW_ACTIONS_SCHEMA, USER_SESSIONS
from flowloom.scratch import ScratchDirectory
from flowloom.sources.change_log import ChangeLog, make_latest_reducer
from flowloom.sources.files import HadoopFolder
from flowloom.streaming.actions import ActionIngestJob, SettledFlowsJob
from flowloom.streaming.base import StreamJob, read_parquet_stream
from flowloom.streaming.completeness import SessionCompletenessJob
from flowloom.streaming.events import (
    EventDedupJob,
    WindowedEventDedupJob,
    TargetTotalsJob,
    drop_recent_duplicates,
)
from flowloom.streaming.health import StepHealthJob
from flowloom.streaming.progress import UserProgressJob
from tests.builders import (
    DETAILS,
    ENTRY,
    SAVE,
    SHOP_FUNNEL,
    T0,
    make_action,
    make_collector_lines,
    day,
    make_event_line,
    make_df,
    make_timestamp,
)
from tests.stand_ins import SimulatedCrash


def feed_micro_batch(
    job: StreamJob,
    *rows_per_stream: list[dict],
    schemas=(RAW_ACTIONS_SCHEMA,),
    crash: bool = True,
) -> None:
    """Append rows to each input stream and run the job. If `crash` is set, fail before the commit so Spark replays the batch."""
    streams = []
    for stream_index, (rows, schema) in enumerate(
        zip(rows_per_stream, schemas, strict=True)
    ):
        input_folder = job.folder / f"inbox-{stream_index}"
        make_df(input_folder.spark, rows, schema).write.mode("append").parquet(
            input_folder.path
        )
        streams.append(read_parquet_stream(input_folder, schema))
    original_apply = job.apply

    def apply_then_crash(*args) -> None:
        original_apply(*args)
        raise SimulatedCrash("crash for the test")

    if crash:
        with mock.patch.object(job, "apply", apply_then_crash):
            with pytest.raises(StreamingQueryException, match="crash for the test"):
                job.start(*streams).awaitTermination()
    job.start(*streams).awaitTermination()


def test_ingest_deduplicates_actions(spark, tmp_path):
    job = ActionIngestJob(spark, str(tmp_path))
    first_action = make_action(None, 0)
    feed_micro_batch(
        job, [first_action, first_action, make_action(ENTRY, 0, user_id=" ")]
    )
    feed_micro_batch(
        job,
        [
            first_action | {"arrived_at": make_timestamp(99 * DAY_MS)},
            make_action("", 0),
            make_action(ENTRY, 0, start_time=None),
        ],
    )
    assert (
        job.result().select("local_day", "action_name").collect() == [(day(0), "")] * 2
    )
    assert sorted(row.reason for row in job.quarantine.read().collect()) == [
        "no_start_time",
        "untagged",
    ]


def test_25_hour_dst_day_is_emitted_once_when_settled(spark, tmp_path):
    job = SettledFlowsJob(spark, str(tmp_path), SHOP_FUNNEL)
    day_start_ms, settle_ms = (
        to_epoch_ms(iso_time) - T0
        for iso_time in ("2026-10-25T00:00+02:00", "2026-10-26T06:00+01:00")
    )
    feed_micro_batch(
        job,
        [
            make_action(ENTRY, day_start_ms),
            make_action(
                DETAILS,
                day_start_ms + 25 * HOUR_MS - 1,
                arrived_at=make_timestamp(settle_ms - 1),
            ),
        ],
    )
    assert job.result().isEmpty()
    feed_micro_batch(
        job, [make_action(SAVE, day_start_ms + 5, arrived_at=make_timestamp(settle_ms))]
    )
    feed_micro_batch(
        job,
        [make_action(SAVE, day_start_ms + 6), make_action(ENTRY, settle_ms)],
        crash=False,
    )
    assert job.result().select("flusso_id", "n_actions", "completed").collect() == [
        ("ann_b_20261025_1", 2, False)
    ]
    assert job.ignored_rows() == 2


def test_late_action_updates_user_progress(spark, tmp_path):
    job = UserProgressJob(spark, str(tmp_path), SHOP_FUNNEL, merge_every=2)
    other_user_actions = [
        make_action(ENTRY, DAY_MS, user_id="bo"),
        make_action(ENTRY, 0, user_id="cy"),
        make_action(SAVE, 0, user_id="no flow"),
    ]
    feed_micro_batch(
        job,
        [
            make_action(ENTRY, 0),
            make_action(ENTRY, 2000),
            make_action(SAVE, 3000),
            *other_user_actions,
        ],
        crash=False,
    )
    assert job.result().filter("user_id = 'ann_b'").first()[1:3] == (
        "ann_b_20260721_1",
        3,
    )
    feed_micro_batch(
        job,
        [
            make_action(DETAILS, 1000),
            make_action(SAVE, 3000),
            make_action(ENTRY, 0, user_id="bo"),
        ],
    )
    assert sorted(job.result().collect()) == [
        ("ann_b", "ann_b_20260721_2", 2, 6, 6, T0 + 3000, True, 2),
        ("bo", "bo_20260722_1", 1, 1, 1, T0 + DAY_MS, False, 2),
        ("cy", "cy_20260721_1", 1, 1, 1, T0, False, 1),
    ]


def test_step_health_handles_duplicates_and_future_timestamps(spark, tmp_path):
    job = StepHealthJob(spark, str(tmp_path), SHOP_FUNNEL)
    failed_actions = [
        make_action(
            SAVE, offset_ms, request_error_count=1, server_time=offset_ms or None
        )
        for offset_ms in (0, 10, 20)
    ]
    feed_micro_batch(
        job,
        [
            failed_actions[0],
            make_action(ENTRY, 30 * DAY_MS, arrived_at=make_timestamp(MINUTE_MS)),
        ],
        crash=False,
    )
    arrival_before_cutoff = {"arrived_at": make_timestamp(6 * HOUR_MS - 1)}
    feed_micro_batch(
        job,
        [
            *(row | arrival_before_cutoff for row in failed_actions),
            make_action(SAVE, -1, **arrival_before_cutoff),
        ],
    )
    expected = [
        (T0 - 15 * MINUTE_MS * window_offset, 6, 3, 3, 15.0, True)
        for window_offset in (3, 2, 1, 0)
    ]
    assert sorted(job.result().filter("step_index = 6").collect()) == expected
    assert job.stale_rows.read().count() == 1


@pytest.mark.parametrize("sessions_ahead", [True, False])
def test_completeness_is_independent_of_stream_arrival_order(
    splitting_spark, tmp_path, sessions_ahead
):
    job = SessionCompletenessJob(splitting_spark, str(tmp_path))
    tolerance_ms = 6 * HOUR_MS
    declared_counts = [
        ("s1", 0, 2),
        ("s1", 0, 3),
        ("s1", 3 * tolerance_ms, 2),
        ("s1", 6 * tolerance_ms, None),
        ("quiet", 0, 0),
    ]
    session_rows = [
        {
            "session_id": session_id,
            "arrived_at": make_timestamp(arrival_ms),
            "user_action_count": count,
        }
        for session_id, arrival_ms, count in declared_counts
    ]
    arrivals_by_action = {
        0: [-tolerance_ms],
        1: [tolerance_ms],
        2: [tolerance_ms + 1],
        3: [-5, 5, tolerance_ms + 5, 5 * tolerance_ms],
        4: [2 * tolerance_ms],
    }
    action_rows = [
        make_action(ENTRY, offset_ms, arrived_at=make_timestamp(arrival_ms))
        for offset_ms, arrivals in arrivals_by_action.items()
        for arrival_ms in arrivals
    ]
    for batch in [(session_rows, []), ([], action_rows)][
        :: 1 if sessions_ahead else -1
    ]:
        feed_micro_batch(
            job,
            *batch,
            schemas=(USER_SESSIONS, RAW_ACTIONS_SCHEMA),
            crash=sessions_ahead,
        )
    results = [row[2:] for row in sorted(job.result().collect())]
    assert results == [(0, 0, True), (3, 3, True), (2, 1, False), (None, 1, None)]


def test_event_dedup_keeps_first_delivery(spark, tmp_path):
    job = EventDedupJob(spark, str(tmp_path))
    base_line = make_event_line("a")
    lines = make_collector_lines(
        base_line,
        make_event_line("a", maxStep=1),
        base_line,
        "",
        make_event_line("a", version=4),
    )
    feed_micro_batch(job, lines[3:0:-1], schemas=[COLLECTOR_LINES])
    feed_micro_batch(job, [lines[0], lines[4]], schemas=[COLLECTOR_LINES])
    assert sorted(
        job.result().select("version", "receipt_id", "max_step").collect()
    ) == [(4, 4, None), (5, 1, 1)]
    assert [row.verdict for row in job.quarantine.read().collect()] == ["malformed"]
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog")) and not list(
        tmp_path.glob("checkpoint/**/*.delta")
    )


def test_resent_event_is_retracted_from_previous_day_totals(spark, tmp_path):
    job = TargetTotalsJob(spark, str(tmp_path))
    original_line = make_event_line(
        "a", completed=True, totalErrors=9, salva={"elapsedSeconds": 50}
    )
    lines = make_collector_lines(
        original_line,
        original_line,
        make_event_line("a", day=str(day(1)), salva={"elapsedSeconds": 2}),
    )
    feed_micro_batch(job, lines[:1], schemas=[COLLECTOR_LINES], crash=False)
    feed_micro_batch(job, lines[2:], schemas=[COLLECTOR_LINES])
    feed_micro_batch(job, lines[1:2], schemas=[COLLECTOR_LINES], crash=False)
    assert job.result().collect() == [(day(1), 1, 0, 0, 1, 0, 0, 2.0)]


def test_recent_duplicates_are_dropped_with_bounded_state(spark, tmp_path):
    input_folder = HadoopFolder(spark, str(tmp_path)) / "inbox"
    lines = make_collector_lines(
        make_event_line("a"), make_event_line("a"), make_event_line("b")
    )
    make_df(spark, lines, COLLECTOR_LINES).write.parquet(input_folder.path)
    deduplicated_df = drop_recent_duplicates(
        read_parquet_stream(input_folder, COLLECTOR_LINES), "7 days"
    ).select("event_id")
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "passed")).awaitTermination()
    assert sorted(spark.read.parquet(str(tmp_path / "passed")).collect()) == [
        ("a",),
        ("b",),
    ]


def test_duplicate_is_emitted_again_exactly_when_dedup_window_expires(spark, tmp_path):
    job = WindowedEventDedupJob(spark, str(tmp_path))
    line_text = make_event_line("a")
    arrival_offsets = [
        0,
        0,
        DAY_MS,
        2 * DAY_MS - 1,
        2 * DAY_MS,
        3 * DAY_MS,
        5 * DAY_MS,
        7 * DAY_MS - 1,
    ]
    lines = [
        {
            "receipt_id": n,
            "received_at": make_timestamp(offset_ms),
            "line_text": line_text,
        }
        for n, offset_ms in enumerate(arrival_offsets)
    ]
    lines += [
        lines[-1] | {"receipt_id": 8, "line_text": make_event_line("a", version=4)}
    ]
    feed_micro_batch(job, lines[:3], schemas=[COLLECTOR_LINES], crash=False)
    feed_micro_batch(
        job,
        [*lines[3:], lines[-1] | {"receipt_id": 9, "line_text": "{"}],
        schemas=[COLLECTOR_LINES],
    )
    assert sorted(job.result().select("receipt_id", "local_day").collect()) == [
        (n, day(0)) for n in (0, 4, 6, 8)
    ]
    assert [row.receipt_id for row in job.quarantine.read().collect()] == [9]


def test_settled_flows_job_uses_custom_matcher_and_deletes_buffered_rows(spark):
    scratch_dir = ScratchDirectory(spark, "test")
    matcher = SequentialMatcher(SHOP_FUNNEL, strict_order_rule(SHOP_FUNNEL))
    job = SettledFlowsJob(
        spark,
        scratch_dir.path("job"),
        SHOP_FUNNEL,
        matcher=matcher,
        remove=scratch_dir.remove,
    )
    feed_micro_batch(
        job,
        [
            make_action(ENTRY, 0),
            make_action(SAVE, 1),
            make_action(DETAILS, 2),
            make_action(ENTRY, DAY_MS),
        ],
        crash=False,
    )
    feed_micro_batch(job, [make_action(DETAILS, DAY_MS + 1)], crash=False)
    assert job.result().select("local_day", "max_step").collect() == [(day(0), 2)]
    assert (job.folder / "waiting").subfolders() == [f"local_day={day(1)}"]


@pytest.mark.parametrize(
    "kind", [ActionIngestJob, UserProgressJob, SessionCompletenessJob, TargetTotalsJob]
)
def test_single_row_batch_does_not_rewrite_unrelated_rows(spark, tmp_path, kind):
    job = (
        kind(spark, str(tmp_path), SHOP_FUNNEL)
        if kind is UserProgressJob
        else kind(spark, str(tmp_path))
    )
    schemas_by_job = {
        SessionCompletenessJob: [USER_SESSIONS, RAW_ACTIONS_SCHEMA],
        TargetTotalsJob: [COLLECTOR_LINES],
    }
    schemas = schemas_by_job.get(kind, [RAW_ACTIONS_SCHEMA])
    lines = make_collector_lines(
        *(make_event_line(f"e{n}") for n in range(20)),
        make_event_line("e0", completed=True),
    )
    rows = [
        make_action(ENTRY, n, user_id=f"u{n % 20}", session_id=f"s{n % 20}") | line
        for n, line in enumerate(lines)
    ]
    feed_micro_batch(job, *[rows[:20]] * len(schemas), schemas=schemas, crash=False)
    files_before = set(tmp_path.rglob("*.parquet"))
    feed_micro_batch(job, *[rows[20:]] * len(schemas), schemas=schemas, crash=False)
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 6
    )


def test_change_log_preserves_all_keys_across_compactions_and_replays(spark, tmp_path):
    def make_update_df(batch_id: int):
        return spark.range(2).selectExpr(
            f"id * {batch_id} AS key", f"{batch_id} AS version"
        )

    change_log = ChangeLog(
        HadoopFolder(spark, str(tmp_path)),
        make_update_df(0).schema,
        make_latest_reducer("version", "key"),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        change_log.put(make_update_df(batch_id), batch_id)
    assert dict(change_log.read().collect()) == {0: 4, 1: 1, 2: 2, 3: 3, 4: 4}


def test_change_log_is_single_table_and_deletes_compacted_batches(spark):
    def make_update_df(batch_id: int):
        return spark.range(0 if batch_id in (0, 5) else 2).selectExpr(
            f"id * {batch_id} AS key", f"{batch_id} AS version"
        )

    scratch_dir = ScratchDirectory(spark, "test")
    folder = HadoopFolder(spark, scratch_dir.path("log"))
    change_log = ChangeLog(
        folder,
        make_update_df(0).schema,
        make_latest_reducer("version", "key"),
        3,
        scratch_dir.remove,
    )
    assert change_log.read().collect() == []
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        change_log.put(make_update_df(batch_id), batch_id)
    assert dict(change_log.read().collect()) == {0: 6, 1: 1, 2: 2, 3: 3, 4: 4, 6: 6}
    assert dict(spark.read.parquet(folder.path).groupBy("batch").count().collect()) == {
        5: 5,
        6: 2,
    }
