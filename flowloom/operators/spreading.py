"""Repartitioning helpers that scale the partition count with input size, keeping wide rows per task constant."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.sources.files import HadoopFolder

TASK_BYTES_CONF = "spark.flowloom.storedBytesPerTask"

# An action is about twenty times larger in memory than on disk.
DEFAULT_TASK_BYTES = 8 << 20

_MAX_SAMPLED_FILES = 32
_PREFILTER_BUCKETS = 1 << 22


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from a sample."""
    files = sorted(df.inputFiles())
    sampled_files = [
        HadoopFolder(df.sparkSession, unquote(file))
        for file in files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    return (
        sum(file.size() for file in sampled_files if file.exists())
        * len(files)
        // max(len(sampled_files), 1)
    )


def _num_partitions_args(df: DataFrame) -> list[int]:
    """Return the partition count as a leading argument, or no arguments for small inputs so Spark can coalesce them."""
    spark = df.sparkSession
    target_partitions = _estimate_input_bytes(df) // int(
        spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        [max(target_partitions, shuffle_partitions)]
        if target_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else []
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys``."""
    return df.repartition(*_num_partitions_args(df), *keys)


def repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set the partition count for a join on ``keys``; Spark matches it on the other side. No-op for small inputs."""
    partition_args = _num_partitions_args(df)
    return df.repartition(*partition_args, *keys) if partition_args else df


def repartition_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_cols``. Spark makes an extra pass over ``df`` to sample the boundaries."""
    return df.repartitionByRange(*_num_partitions_args(df), *order_cols)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return ``df.distinct()``, optimised for data with few duplicates.

    By default, Spark pre-aggregates each input split in a hash table, which here removes almost nothing and holds the
    whole split. Shuffling first bounds that table. All duplicates of a row stream through one task and use one entry.
    """
    return repartition_by_keys(df, df.columns).distinct()


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, num_buckets: int = _PREFILTER_BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Only the first part needs an exact join. At most ``num_buckets`` values are broadcast regardless of the key count;
    more keys only add false positives. The key columns must have the same types on both sides.
    """
    bucket = F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_buckets))
    key_buckets_df = F.broadcast(keys_df.select(bucket.alias("_bucket")).distinct())
    join_condition = bucket == F.col("_bucket")
    return df.join(key_buckets_df, join_condition, "left_semi"), df.join(
        key_buckets_df, join_condition, "left_anti"
    )
