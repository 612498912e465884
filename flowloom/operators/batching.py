"""Exact greedy, in-order packing of lines into batches, without reading a whole day in one task.

A batch's end depends only on its start and the next ``max_lines`` lines, so each day is split into blocks that
overlap the next block by that many lines. Each block computes its exit offset for every possible entry offset.
Chaining these transitions gives each block's actual entry offset, and the blocks are then packed in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.operators.ordered import with_global_row_number
from flowloom.operators.skew import get_heavy_row_threshold

_BLOCK_KEYS = ["local_day", "block"]
_BLOCK_TRANSITION_SCHEMA = (
    "local_day date, block long, exits array<int>, batches array<int>"
)
_BLOCK_OFFSET_SCHEMA = "local_day date, block long, entry int, batches_before int"
_BATCH_SCHEMA = "local_day date, batch_no int, first_receipt_id long, last_receipt_id long, n_lines long, n_bytes long"


@dataclass(frozen=True)
class BatchLimits:
    """The collector's per-request limits. Line sizes include the newline; an oversized line gets its own batch."""

    max_lines: int = 500
    max_bytes: int = 900_000

    def ends(self, sizes: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of a batch starting at each line."""
        positions = np.arange(len(sizes))
        cumulative_bytes = np.cumsum(sizes)
        byte_limit_ends = np.searchsorted(
            cumulative_bytes, cumulative_bytes - sizes + self.max_bytes, side="right"
        )
        return np.clip(byte_limit_ends, positions + 1, positions + self.max_lines)

    def borders(
        self, sizes: np.ndarray, start: int = 0, stop: int | None = None
    ) -> list[int]:
        """Return the batch start indices from ``start`` up to ``stop``, followed by the end of the last batch."""
        ends = self.ends(sizes)
        boundaries = [start]
        while boundaries[-1] < (len(sizes) if stop is None else min(stop, len(sizes))):
            boundaries.append(int(ends[boundaries[-1]]))
        return boundaries


def _resolve_block_offsets(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block")
    offsets = []
    entry_offset = batches_before = 0
    for exit_offsets, batch_counts in zip(
        blocks["exits"], blocks["batches"], strict=True
    ):
        offsets.append((entry_offset, batches_before))
        entry_offset, batches_before = (
            exit_offsets[entry_offset],
            batches_before + batch_counts[entry_offset],
        )
    blocks[["entry", "batches_before"]] = offsets
    return blocks.drop(columns=["exits", "batches"])


def pack_batches(lines: DataFrame, limits: BatchLimits = BatchLimits()) -> DataFrame:
    """Pack each day's lines into batches in ``receipt_id`` order. ``lines`` also needs ``local_day`` and ``size``."""
    block_size = max(get_heavy_row_threshold(lines.sparkSession), limits.max_lines)

    def compute_transitions(block: pd.DataFrame) -> pd.DataFrame:
        ends = limits.ends(block.sort_values("receipt_id")["size"].to_numpy())
        block_end = min(block_size, len(block))
        positions = np.arange(limits.max_lines)
        batch_counts = np.zeros(limits.max_lines, int)
        while (in_block := positions < block_end).any():
            positions[in_block] = ends[positions[in_block]]
            batch_counts += in_block
        return (
            block[_BLOCK_KEYS]
            .head(1)
            .assign(exits=[positions - block_end], batches=[batch_counts])
        )

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("receipt_id")
        ids = block["receipt_id"].to_numpy()
        sizes = block["size"].to_numpy()
        first_row = block.iloc[0]
        boundaries = np.array(limits.borders(sizes, first_row["entry"], block_size))
        return pd.DataFrame(
            {
                "local_day": first_row["local_day"],
                "batch_no": first_row["batches_before"] + np.arange(1, len(boundaries)),
                "first_receipt_id": ids[boundaries[:-1]],
                "last_receipt_id": ids[boundaries[1:] - 1],
                "n_lines": np.diff(boundaries),
                "n_bytes": np.diff(np.append(0, np.cumsum(sizes))[boundaries]),
            }
        )

    numbered = with_global_row_number(
        lines, ["local_day"], ["receipt_id"], ["receipt_id", "size"]
    )
    block_id = F.floor((F.col("place") - 1) / block_size)
    in_overlap = (block_id > 0) & ((F.col("place") - 1) % block_size < limits.max_lines)
    blocks = numbered.select(
        "local_day",
        F.explode(
            F.when(in_overlap, F.array(block_id, block_id - 1)).otherwise(
                F.array(block_id)
            )
        ).alias("block"),
        "receipt_id",
        F.col("size").cast("long"),
    )
    offsets = (
        blocks.groupBy(_BLOCK_KEYS)
        .applyInPandas(compute_transitions, _BLOCK_TRANSITION_SCHEMA)
        .groupBy("local_day")
        .applyInPandas(_resolve_block_offsets, _BLOCK_OFFSET_SCHEMA)
    )
    return (
        blocks.join(offsets, _BLOCK_KEYS)
        .groupBy(_BLOCK_KEYS)
        .applyInPandas(pack_block, _BATCH_SCHEMA)
    )
