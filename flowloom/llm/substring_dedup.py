"""Cross-document deduplication of word sequences using a compacted de Bruijn graph.

The graph is sparse, as in minimizer-based genome assemblers (Rautiainen and Marschall, 2021): its edges are the
word k-mers that are the minimizer of some window (see ``repeats``). With k just over half the window width,
consecutive edges of a document overlap, so each document forms a walk. Edges shared by multiple documents are joined
back to those walks, and each non-branching segment is compacted into one path. The words of a path are then extracted
by source offset, once per occurrence regardless of its length, and the windows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowloom.llm.arrays import (
    TextBuffer,
    rows_to_binary,
    mark_group_starts,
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
from flowloom.operators.ordered import frame_through_current
from flowloom.scratch import ScratchDirectory

_COMPARE_BATCH_BYTES = 2**18

# Force a new path at about one in this many edges, to limit path length when very long documents are duplicated.
_EDGES_PER_PATH = 1024


def _build_edge_walks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's edges in order, with the previous edge and the range of windows each edge represents."""
    k = width // 2 + 1
    for chunk in iter_chunks(batches):
        words = TextBuffer.of(chunk["text"]).words()
        minimizers = window_minima(window_hashes(words.hashes(), k), width - k + 1)
        text_idx, run_starts, n_windows = find_minimizer_runs(
            minimizers, words.offsets, width
        )
        edges = minimizers[run_starts].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_idx),
                "start": run_starts - words.offsets[text_idx],
                "windows": n_windows.astype(np.int32),
                "edge": edges,
                "before": np.where(mark_group_starts(text_idx), 0, np.roll(edges, 1)),
            }
        )


def _find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with their occurrence count and whether they have a single predecessor."""
    return (
        walks.groupBy("edge")
        .agg(
            F.count("*").alias("uses"),
            (F.min("before") == F.max("before")).alias("one_way_in"),
            (F.min("doc_id") < F.max("doc_id")).alias("repeated"),
        )
        .filter("repeated")
        .drop("repeated")
    )


def compact_paths(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per occurrence of a repeated non-branching path, identified by its first edge.

    An edge extends a path if it has a single predecessor and the same occurrence count as that predecessor, which
    means no walk enters, leaves or ends between them. Every walk therefore traverses a path in full, so one pass
    over the walks compacts all paths and avoids the iterative joins of pointer doubling.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("windows")
    is_adjacent = F.col("start") == F.lag(end).over(doc_window)
    is_non_branching = F.col("one_way_in") & (
        F.col("uses") == F.lag("uses").over(doc_window)
    )
    extends_path = (
        is_adjacent
        & is_non_branching
        & (F.pmod(F.xxhash64("edge"), F.lit(_EDGES_PER_PATH)) > 0)
    )
    return (
        walks.join(edges, "edge")
        .withColumn("opens", ~F.coalesce(extends_path, F.lit(False)))
        .withColumn(
            "occurrence", F.count_if("opens").over(frame_through_current(doc_window))
        )
        .groupBy("doc_id", "occurrence")
        .agg(
            F.min_by("edge", "start").alias("path"),
            F.min("uses").alias("uses"),
            F.count("*").alias("edges"),
            F.min("start").alias("start"),
            F.sum("windows").alias("windows"),
        )
        .drop("occurrence")
    )


def _extract_spans(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TextBuffer.of(chunk["text"]).words()
        row_idx, candidates = unnest(chunk["wanted"])
        sizes = candidates["windows"].to_numpy() + width - 1
        span_idx, pos = ragged_indices(sizes)
        passages = words.joined(
            (words.offsets[row_idx] + candidates["start"].to_numpy())[span_idx] + pos,
            sizes_to_offsets(sizes),
        )
        location_cols = {name: candidates[name] for name in ("start", "shard", "split")}
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                **location_cols,
                "passage": passages,
            }
        )


def _verify_spans(spans: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    words = TextBuffer.of(spans["passage"]).words()
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    row_idx, pos = ragged_indices(words.counts - width + 1)
    first_word = words.offsets[row_idx] + pos
    window_ids = (
        rows_to_binary(sliding_window_view(word_ids, width)[first_word])
        .dictionary_encode()
        .indices.to_numpy()
    )

    doc_ids = spans["doc_id"].to_numpy()[row_idx]
    min_doc_ids = np.full(len(window_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_repeated = min_doc_ids[window_ids] < doc_ids
    yield build_repeated_run_findings(
        spans, row_idx[is_repeated], pos[is_repeated], width
    )

    if spans["split"].true_count:
        is_pending = (
            ~is_repeated & spans["split"].to_numpy(zero_copy_only=False)[row_idx]
        )
        byte_ranges = (
            words.starts[first_word[is_pending]],
            words.ends[first_word[is_pending] + width - 1],
        )
        yield build_pending_window_findings(
            spans, row_idx[is_pending], pos[is_pending], width, byte_ranges
        )


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TextBuffer.of(chunk["text"]).words()
        keep_mask, n_removed = mask_outside_spans(chunk["spans"], words.offsets)
        deduped_text = words.joined(
            np.flatnonzero(keep_mask), sizes_to_offsets(words.counts - n_removed)
        ).view(pa.string())
        counts = {"n_words": words.counts, "n_removed": n_removed}
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **counts,
                "spans": chunk["spans"],
                "text": deduped_text,
            }
        )


def _find_repeated_spans(texts: DataFrame, width: int, shard_words: int) -> DataFrame:
    with ScratchDirectory(texts.sparkSession, "substring-dedup") as scratch:
        schema = "doc_id long, start long, windows int, edge long, before long"
        walks = scratch.keep(
            texts.mapInArrow(partial(_build_edge_walks, width=width), schema), "walks"
        )
        paths = compact_paths(walks, scratch.keep(_find_repeated_edges(walks), "edges"))

        # An edge represents a quarter of the window width on average. All occurrences of a path get the same estimate.
        estimated_words = F.col("uses") * width * (1 + F.col("edges") / 4)
        location = F.struct(
            "start",
            "windows",
            *shard_columns("path", F.ceil(estimated_words / shard_words)),
        )
        candidates = paths.groupBy("doc_id").agg(
            F.collect_list(location).alias("wanted")
        )
        passages = texts.join(candidates, "doc_id").mapInArrow(
            partial(_extract_spans, width=width),
            "doc_id long, start long, shard long, split boolean, passage binary",
        )
        findings = scratch.keep(
            compare_shards(
                passages, partial(_verify_spans, width=width), _COMPARE_BATCH_BYTES
            ),
            "findings",
        )

        pending = findings.filter(F.col("digest").isNotNull())
        shared_digests = (
            pending.groupBy("digest")
            .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
            .filter(F.col("earliest") < F.col("latest"))
        )
        cross_shard_repeats = pending.join(
            materialize_lookup_table(shared_digests, scratch), "digest"
        ).filter(F.col("earliest") < F.col("doc_id"))
        all_repeats = findings.filter(F.col("digest").isNull()).unionByName(
            cross_shard_repeats.select(findings.columns)
        )
        return materialize_lookup_table(merge_spans(all_repeats))


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_words: int = 50_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    The earliest document keeps all its occurrences of a passage. Words are split on ASCII whitespace and compared
    exactly. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the merged removed ``spans`` as
    word offsets, and ``text``, the remaining words joined by single spaces. ``shard_words`` sets the target shard
    size and does not affect the result.

    Null texts are treated as empty, and no words are removed from texts shorter than ``min_words``. Rows are
    deduplicated by id (see ``corpus.deduplicate_by_id``), extra columns are ignored, and empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    texts = select_unique_texts(docs)
    return with_spans(
        texts, _find_repeated_spans(texts, min_words, shard_words)
    ).mapInArrow(
        _remove,
        "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text string",
    )
