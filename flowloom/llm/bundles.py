"""Shuffle many small integer records as a few compressed rows.

Each shuffle row costs Spark tens of bytes and at least a microsecond, which is too expensive for every shingle in a
corpus. Each task therefore packs its records for a bucket into one binary value (a bundle), and Spark shuffles those.
When there are so many buckets that a task has few records for each, the shuffle runs in two stages: first by bucket
range, then by bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.llm.arrays import mark_group_starts, mix64

BUNDLE_SCHEMA = "bucket int, records long, data binary"

MAX_FAN_OUT = 4096


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly into ``num_buckets`` buckets."""
    return (mix64(keys.view(np.uint64)) % num_buckets).view(np.int64)


def pack_bundles(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed row per bucket, preserving their order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    records = np.stack([column[order] for column in columns], dtype=np.int64)
    offsets = np.append(np.flatnonzero(mark_group_starts(bucket_ids)), len(bucket_ids))
    # XOR delta encoding followed by splitting into byte planes produces long runs of zeros, which compress well.
    deltas = records ^ np.roll(records, 1, axis=1)
    deltas[:, offsets[:-1]] = records[:, offsets[:-1]]
    byte_planes = (
        deltas.view(np.uint8)
        .reshape(len(columns), len(bucket_ids), 8)
        .transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd")
    data = [
        codec.compress(byte_planes[:, :, start:stop].tobytes(), asbytes=True)
        for start, stop in pairwise(offsets)
    ]
    metadata = {
        "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
        "records": np.diff(offsets),
    }
    return pa.record_batch({**metadata, "data": pa.array(data, pa.binary())})


def unpack_bundles(bundles: pa.Table, num_columns: int) -> np.ndarray:
    """Decode bundles back into records, returning one array per column."""
    codec = pa.Codec("zstd")
    parts = [np.empty((num_columns, 0), np.int64)]
    for num_records, data in zip(
        bundles["records"].to_pylist(), bundles["data"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            codec.decompress(data, 8 * num_columns * num_records), np.uint8
        ).reshape(num_columns, 8, num_records)
        deltas = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[
            :, :, 0
        ]
        parts.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.concatenate(parts, axis=1)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to buckets directly, or via relays when there are too many for a task to fill a bundle each."""

    buckets: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def _relays_per_range(self) -> int:
        return math.isqrt(self.buckets) if self.buckets > self.max_fan_out else 0

    def pack(self, bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into bundles for the first shuffle stage."""
        if self._relays_per_range:
            return pack_bundles(
                bucket_ids // self._relays_per_range, bucket_ids, *columns
            )
        return pack_bundles(bucket_ids, *columns)

    def by_bucket(self, packed_df: DataFrame, num_columns: int) -> DataFrame:
        """Regroup the output of ``pack`` into single-bucket bundles. Each relay handles about one bucket's volume."""
        if not self._relays_per_range:
            return packed_df

        def repack_by_bucket(bundles: pa.Table) -> pa.Table:
            return pa.table(pack_bundles(*unpack_bundles(bundles, 1 + num_columns)))

        salted_df = packed_df.withColumn(
            "relay", F.spark_partition_id() % self._relays_per_range
        )
        return salted_df.groupBy("bucket", "relay").applyInArrow(
            repack_by_bucket, BUNDLE_SCHEMA
        )
