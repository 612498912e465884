"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flowloom.llm.arrays import rows_to_binary, mark_group_starts, sizes_to_offsets

_COMPARE_BATCH_SIZE = 2048


def _prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _is_s_type_suffix(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Within a run of equal bytes, the byte after the run determines the type."""
    run_starts = np.flatnonzero(mark_group_starts(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty byte array, sorted by their first ``depth`` bytes (zero-padded).

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They fill the tail of the
    bucket for their first byte. L-type suffixes are placed by induced sorting: each sorts after its successor, so a
    single scan over the buckets reaches the successor first and appends the suffix to the head section of its bucket.
    """
    is_s_type = _is_s_type_suffix(text)
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=256))
    suffix_array = np.empty(len(text), np.int64)

    def append_to_buckets(suffixes: np.ndarray, next_free: np.ndarray) -> None:
        first_bytes = text[suffixes]
        sizes = np.bincount(first_bytes, minlength=256)
        next_free += sizes
        suffix_array[
            (next_free - np.cumsum(sizes))[first_bytes] + np.arange(len(suffixes))
        ] = suffixes

    s_suffixes = np.flatnonzero(is_s_type)
    sort_idx = pc.array_sort_indices(
        rows_to_binary(_prefix_windows(text, depth)[s_suffixes])
    ).to_numpy()
    append_to_buckets(
        s_suffixes[sort_idx],
        bucket_offsets[1:] - np.bincount(text[s_suffixes], minlength=256),
    )

    bucket_heads = bucket_offsets[:-1].copy()
    prev_is_l_type = np.concatenate([[False], ~is_s_type])

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[prev_is_l_type[successors]] - 1
        append_to_buckets(
            suffixes[np.argsort(text[suffixes], kind="stable")], bucket_heads
        )

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_pos = bucket_offsets[byte]
        while scan_pos < bucket_heads[byte]:
            successors, scan_pos = (
                suffix_array[scan_pos : bucket_heads[byte]],
                bucket_heads[byte],
            )
            induce(successors)
        induce(suffix_array[scan_pos : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one, capped at ``depth``."""
    prefixes = _prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp
