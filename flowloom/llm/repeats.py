"""Shared helpers for word-level and byte-level substring deduplication.

Both algorithms scan fixed-length sliding windows. A window's *minimizer* is the minimum hash of the shorter n-grams
it contains (Schleimer et al., "Winnowing", 2003). Identical windows have the same minimizer, and adjacent windows
usually do too, so shuffling one row per run of windows is enough to co-locate all identical windows. Hash collisions
add work but do not affect correctness.

Each task compares the windows within a *shard* by content. A passage with too many occurrences for one shard is
salted across several, each of which emits a digest per distinct window so that duplicates can be matched across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.llm.arrays import (
    TextBuffer,
    mark_group_starts,
    iter_chunks,
    ragged_indices,
    unnest,
)
from flowloom.operators.ordered import frame_before_current, frame_through_current

# A row with a digest is a single window pending cross-shard matching; a null digest marks a run of repeated windows.
FINDINGS_SCHEMA = "doc_id long, start long, end long, digest binary"

# Periodic text can keep the same minimizer indefinitely, so longer runs are split.
MAX_RUN_LENGTH = 256


def find_minimizer_runs(
    minimizers: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first window and window count of each run of equal minimizers within a single text."""
    boundaries = np.append(mark_group_starts(minimizers), True)
    boundaries[np.clip(offsets, 0, len(minimizers))] = True
    boundaries = np.flatnonzero(boundaries)
    starts, ends = boundaries[:-1], boundaries[1:]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.maximum(
        np.minimum(ends, offsets[text_idx + 1] - width + 1) - starts, 0
    )
    run, part = ragged_indices(-(-n_windows // MAX_RUN_LENGTH))
    return (
        text_idx[run],
        starts[run] + part * MAX_RUN_LENGTH,
        np.minimum(n_windows[run] - part * MAX_RUN_LENGTH, MAX_RUN_LENGTH),
    )


def shard_columns(key: str, num_shards: Column) -> list[Column]:
    """Return the ``shard`` and ``split`` columns, salting ``key`` across ``num_shards`` by ``doc_id`` and ``start``."""
    salt = F.pmod(F.xxhash64("doc_id", "start"), num_shards)
    return [F.xxhash64(key, salt).alias("shard"), (num_shards > 1).alias("split")]


def compare_shards(
    passages: DataFrame, compare_fn: Callable, batch_bytes: int
) -> DataFrame:
    """Repartition ``passages`` by shard, apply ``compare_fn`` to batches of complete shards and return its findings."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches, "passage", batch_bytes):
            batch = pa.concat_batches([*carryover, chunk])
            shard_ids = batch["shard"].to_numpy()
            last_shard_start = int(np.searchsorted(shard_ids, shard_ids[-1]))
            carryover = [batch.slice(last_shard_start)]
            if last_shard_start:
                yield from compare_fn(batch.slice(0, last_shard_start))
        for batch in carryover:
            yield from compare_fn(batch)

    return (
        passages.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(compare_partition, FINDINGS_SCHEMA)
    )


def _build_findings(
    passages: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    digests,
) -> pa.RecordBatch:
    offset = passages["start"].to_numpy()[row_idx]
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(row_idx),
            "start": offset + start,
            "end": offset + end,
            "digest": digests,
        }
    )


def build_repeated_run_findings(
    passages: pa.RecordBatch, row_idx: np.ndarray, pos: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build findings for repeated windows, merging consecutive ones. Input must be sorted by row and position."""
    is_start = mark_group_starts(row_idx, pos - np.arange(len(pos)))
    is_end = np.roll(is_start, -1)
    return _build_findings(
        passages,
        row_idx[is_start],
        pos[is_start],
        pos[is_end] + width,
        pa.nulls(is_start.sum(), pa.binary()),
    )


def build_pending_window_findings(
    passages: pa.RecordBatch,
    row_idx: np.ndarray,
    pos: np.ndarray,
    width: int,
    byte_ranges: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Build findings for windows that may also occur in another shard. ``byte_ranges`` index the concatenated passages."""
    data = memoryview(TextBuffer.of(passages["passage"]).data)
    starts, ends = (offsets.tolist() for offsets in byte_ranges)
    digests = [
        hashlib.sha256(data[start:end]).digest()[:16]
        for start, end in zip(starts, ends)
    ]
    return _build_findings(
        passages, row_idx, pos, pos + width, pa.array(digests, pa.binary())
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into a sorted ``spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    is_span_start = F.coalesce(
        F.col("start") > F.max("end").over(frame_before_current(doc_window)),
        F.lit(True),
    )
    return (
        ranges.select("doc_id", "start", "end", is_span_start.alias("opens"))
        .withColumn("span", F.count_if("opens").over(frame_through_current(doc_window)))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join ``spans`` onto ``texts``, defaulting to an empty array."""
    return texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def mask_outside_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the elements outside all spans, and the number of covered elements per text."""
    row_idx, flat_spans = unnest(spans)
    start = flat_spans["start"].to_numpy()
    end = flat_spans["end"].to_numpy()
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([offsets[row_idx] + start, offsets[row_idx] + end]).ravel(),
            offsets[-1:],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return keep_mask, np.bincount(row_idx, end - start, len(spans)).astype(np.int64)
