"""Vectorized text operations on flat NumPy arrays, which avoid Python loops over the bytes or words of a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
SPACE = 0x20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes in ``column`` to bound a task's memory usage."""
    for batch in batches:
        chunk_ids = (
            sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1] // limit
        )
        for start, stop in pairwise(
            [*np.flatnonzero(mark_group_starts(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten a list-of-structs column, returning the parent row indices and the structs as a record batch."""
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_idx, pa.RecordBatch.from_struct_array(lists.flatten())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects the whole output."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _reduce_windows(
    values: np.ndarray, covered: int, width: int, combine: Callable
) -> np.ndarray:
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given input hashes that each span ``covered`` items."""
    return _reduce_windows(
        hashes,
        covered,
        width,
        lambda left, right: (left ^ (left >> 29)) * _MIX_MULTIPLIERS[0] + right,
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(values, 1, width, np.minimum)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a fixed-size binary value that Arrow can sort or dictionary-encode."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in one contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def ascii_lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.offsets
        )

    def words(self) -> WordSpans:
        """Tokenize the texts on ASCII whitespace."""
        return self._runs((self.data != SPACE) & (self.data - ord("\t") > 4))

    def terms(self, digits: bool = True) -> WordSpans:
        """Tokenize the texts into runs of letters and, optionally, digits, treating punctuation as a delimiter.

        All non-ASCII characters count as letters, except Latin-1 symbols and the General Punctuation block.
        """
        data = self.data
        token_mask = ((data | 0x20) - ord("a") < 26) | (data >= 0x80)
        if digits:
            token_mask |= data - ord("0") < 10
        symbol_idx = np.flatnonzero(data[:-1] == 0xC2)
        punct_idx = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] <= 0x81))
        token_mask[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        return self._runs(token_mask)

    def _runs(self, token_mask: np.ndarray) -> WordSpans:
        padded = np.concatenate([[False], token_mask, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & padded[1:])
        ends = np.flatnonzero(is_boundary & padded[:-1])
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        byte_offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + byte_offset.view(np.uint64))
        )
        return hashes

    def to_arrow(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words_and_gaps = TextBuffer(self.data, boundaries).to_arrow()
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build each text ``i`` by joining the words ``indices[offsets[i]:offsets[i + 1]]`` with single spaces."""
        return pc.binary_join(to_list_array(self.to_arrow(indices), offsets), b" ")
