"""Vectorized Smith-Waterman local alignment for batches of token sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowloom.llm.arrays import ragged_indices

MATCH, MISMATCH, GAP = 2, -1, -1

_CELLS_PER_STEP = 2**16

# Each cell packs its score in the high 32 bits and its alignment start in the low 32, so no traceback is needed.
_SCORE_SCALE = 2**32


def _pad_to_matrix(sequences: pa.Array, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max()), pad_value)
    matrix[ragged_indices(lengths)] = sequences.flatten().to_numpy()
    return matrix


def _align_block(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    row = best = np.tile(initial_row, (len(passages), 1))
    for tokens in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == tokens[:, None], MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row + GAP * _SCORE_SCALE, initial_row)
        row[:, 1:] = np.maximum(row[:, 1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    end = (best // _SCORE_SCALE).argmax(axis=1)
    return np.array([*np.divmod(best[np.arange(len(best)), end], _SCORE_SCALE), end])


def align(passages: pa.Array, items: pa.Array) -> np.ndarray:
    """Align two columns of token lists, returning each pair's best score and its start and end offsets in the passage.

    Pairs are bucketed by length and processed in batches, one scoring matrix row at a time.
    """
    results = np.zeros((3, len(items)), np.int64)
    length_buckets = np.ceil(
        np.log2(
            passages.value_lengths().to_numpy() + items.value_lengths().to_numpy() + 1
        )
    )
    for bucket in np.unique(length_buckets):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        batch_size = max(1, _CELLS_PER_STEP >> int(bucket))
        for rows in np.split(
            bucket_rows, np.arange(batch_size, len(bucket_rows), batch_size)
        ):
            results[:, rows] = _align_block(
                _pad_to_matrix(passages.take(rows), -1),
                _pad_to_matrix(items.take(rows), -2),
            )
    return results
