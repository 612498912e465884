"""Exact substring deduplication using suffix arrays: remove long byte strings that occur more than once in the corpus.

A suffix array over the whole corpus would not fit on one machine. Texts are instead split into overlapping fragments,
one per run of windows with the same minimizer (see ``repeats``), and sharded by that minimizer, which co-locates
suffixes that share a full window. Fragments whose minimizer occurs only once cannot match, so their text is never
shuffled. A two-stage suffix sort runs on each batch of shards; adjacent suffixes with a long common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.llm.arrays import (
    TextBuffer,
    uint64_windows,
    iter_chunks,
    sizes_to_offsets,
    ragged_indices,
    unnest,
    window_hashes,
    window_minima,
)
from flowloom.llm.corpus import (
    select_unique_texts,
    materialize_lookup_table,
    configure_arrow_batch_size,
)
from flowloom.llm.repeats import (
    compare_shards,
    merge_spans,
    find_minimizer_runs,
    mask_outside_spans,
    build_pending_window_findings,
    build_repeated_run_findings,
    shard_columns,
    with_spans,
)
from flowloom.llm.suffix_sort import build_lcp_array, build_suffix_array
from flowloom.scratch import ScratchDirectory

_HASH_BATCH_BYTES = 2**16
_SORT_BATCH_BYTES = 2**17


def _locate_fragments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's location and whether it may contain the same window twice, as in periodic text."""
    gram_size = max(8, width // 4)
    grams_per_window = width - gram_size + 1
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        fragment_batches = []
        for block_start in range(0, len(texts.data) - width + 1, _HASH_BATCH_BYTES):
            block = texts.data[
                block_start : block_start + _HASH_BATCH_BYTES + width - 1
            ]
            gram_hashes = window_hashes(
                uint64_windows(block)[:-7].copy(), gram_size, covered=8
            )
            minimizers = window_minima(gram_hashes, grams_per_window)
            text_idx, run_starts, n_windows = find_minimizer_runs(
                minimizers, texts.offsets - block_start, width
            )
            # If a window repeats within a run, the run's minimizer occurs at two nearby positions.
            positions = np.flatnonzero(gram_hashes <= minimizers.max())
            positions = positions[np.argsort(gram_hashes[positions], kind="stable")]
            repeats_nearby = (np.diff(gram_hashes[positions]) == 0) & (
                np.diff(positions) < n_windows.max(initial=0)
            )
            columns = {
                "doc_id": chunk["doc_id"].take(text_idx),
                "start": block_start + run_starts - texts.offsets[text_idx],
                "windows": n_windows.astype(np.int32),
                "minimizer": minimizers[run_starts].view(np.int64),
                "periodic": np.isin(
                    minimizers[run_starts], gram_hashes[positions[1:][repeats_nearby]]
                ),
            }
            fragment_batches.append(pa.record_batch(columns))
        if fragment_batches:
            yield pa.concat_batches(fragment_batches)


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        row_idx, candidates = unnest(chunk["wanted"])
        sizes = candidates["windows"].to_numpy() + width - 1
        padded = np.concatenate([texts.data, np.zeros(sizes.max(), np.uint8)])
        byte_matrix = sliding_window_view(padded, sizes.max())[
            texts.offsets[row_idx] + candidates["start"].to_numpy()
        ]
        passages = TextBuffer(
            byte_matrix[np.arange(sizes.max()) < sizes[:, None]],
            sizes_to_offsets(sizes),
        )
        location_cols = {name: candidates[name] for name in ("start", "shard", "split")}
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                **location_cols,
                "passage": passages.to_arrow(),
            }
        )


def _compare_fragments(
    fragments: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows with a suffix array. Identical fragments are indexed once and share their suffixes."""
    encoded = fragments["passage"].dictionary_encode()
    distinct = TextBuffer.of(encoded.dictionary)
    fragment_ids = encoded.indices.to_numpy()
    suffix_array = build_suffix_array(distinct.data, width)
    interval_by_pos = np.empty_like(suffix_array)
    interval_by_pos[suffix_array] = np.cumsum(
        build_lcp_array(distinct.data, suffix_array, width) < width
    )

    row_idx, pos = ragged_indices(np.diff(distinct.offsets)[fragment_ids] - width + 1)
    interval_ids = interval_by_pos[distinct.offsets[fragment_ids][row_idx] + pos]
    is_repeated = np.bincount(interval_ids)[interval_ids] > 1
    yield build_repeated_run_findings(
        fragments, row_idx[is_repeated], pos[is_repeated], width
    )

    if fragments["split"].true_count:
        split_idx = np.flatnonzero(
            fragments["split"].to_numpy(zero_copy_only=False)[row_idx]
        )
        pending_idx = split_idx[
            np.unique(interval_ids[split_idx], return_index=True)[1]
        ]
        starts = (
            TextBuffer.of(fragments["passage"]).offsets[row_idx[pending_idx]]
            + pos[pending_idx]
        )
        yield build_pending_window_findings(
            fragments,
            row_idx[pending_idx],
            pos[pending_idx],
            width,
            (starts, starts + width),
        )


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        keep_mask, n_removed = mask_outside_spans(chunk["spans"], texts.offsets)
        sizes = np.diff(texts.offsets)
        deduped_bytes = TextBuffer(
            texts.data[keep_mask], sizes_to_offsets(sizes - n_removed)
        ).to_arrow()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "n_removed": n_removed,
                "spans": chunk["spans"],
                "kept": deduped_bytes,
            }
        )


def _find_repeated_spans(
    texts: DataFrame, width: int, shard_fragments: int
) -> DataFrame:
    with ScratchDirectory(texts.sparkSession, "suffix-dedup") as scratch:
        schema = (
            "doc_id long, start long, windows int, minimizer long, periodic boolean"
        )
        fragments = scratch.keep(
            texts.mapInArrow(partial(_locate_fragments, width=width), schema),
            "fragments",
        )
        repeated_minimizers = (
            fragments.groupBy("minimizer")
            .agg(F.sum(1 + F.col("periodic").cast("int")).alias("seen"))
            .filter(F.col("seen") > 1)
        )
        location = F.struct(
            "start",
            "windows",
            *shard_columns("minimizer", F.ceil(F.col("seen") / shard_fragments)),
        )
        candidates = (
            fragments.join(scratch.keep(repeated_minimizers, "shared"), "minimizer")
            .groupBy("doc_id")
            .agg(F.collect_list(location).alias("wanted"))
        )
        passages = texts.join(candidates, "doc_id").mapInArrow(
            partial(_extract_fragments, width=width),
            "doc_id long, start long, shard long, split boolean, passage binary",
        )
        findings = scratch.keep(
            compare_shards(
                passages, partial(_compare_fragments, width=width), _SORT_BATCH_BYTES
            ),
            "findings",
        )

        pending = findings.filter(F.col("digest").isNotNull())
        shared_digests = (
            pending.groupBy("digest")
            .count()
            .filter(F.col("count") > 1)
            .select("digest")
        )
        cross_shard_repeats = pending.join(
            materialize_lookup_table(shared_digests, scratch), "digest", "left_semi"
        )
        return materialize_lookup_table(
            merge_spans(
                findings.filter(F.col("digest").isNull()).unionByName(
                    cross_shard_repeats
                )
            )
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_fragments: int = 512
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns one
    row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed ``spans`` as UTF-8 byte offsets,
    and the remaining bytes in ``kept``, which is binary because a span may end inside a multi-byte character.
    ``shard_fragments`` sets the target shard size and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows are deduplicated by id
    (see ``corpus.deduplicate_by_id``), extra columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    configure_arrow_batch_size(docs.sparkSession)
    texts = select_unique_texts(docs)
    return with_spans(
        texts, _find_repeated_spans(texts, min_bytes, shard_fragments)
    ).mapInArrow(
        _remove,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary",
    )
