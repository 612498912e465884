"""Shared Spark helpers for corpus operators: deduplication by document ID, and joins that avoid shuffling text."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowloom.scratch import ScratchDirectory, checkpoint_eagerly

BROADCAST_BYTES_CONF_KEY = "spark.flowloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    The default allows up to 64 MiB per batch, and the executor and Python worker each hold several off-heap copies.
    DataFrames are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return 24 + F.coalesce(element_bytes, F.lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    return F.lit(8)


def materialize_lookup_table(
    df: DataFrame, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Materialize ``df`` to shared storage for use as the smaller side of later joins.

    Without ``scratch`` the table is checkpointed, so Spark can clean it up once no plan references it.
    It gets a broadcast hint only if its estimated size is within ``spark.flowloom.broadcastBytes``. Larger tables
    use a shuffle join, where adaptive query execution can split skewed keys because this side is a plain scan.
    """
    spark = df.sparkSession
    materialized_df = (
        scratch.keep(df, uuid.uuid4().hex) if scratch else checkpoint_eagerly(df)
    )
    size_bytes = (
        materialized_df.agg(
            F.sum(
                _estimate_bytes(
                    F.struct(*materialized_df.columns), materialized_df.schema
                )
            )
        ).first()[0]
        or 0
    )
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        F.broadcast(materialized_df)
        if size_bytes <= broadcast_threshold
        else materialized_df
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID cannot be referenced and are dropped. Among rows that share an ID, the one whose text
    sorts last is kept. If the IDs are already unique, only the ID column is scanned.
    """
    non_null_df = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        non_null_df.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return non_null_df
    duplicate_ids = materialize_lookup_table(duplicate_ids)
    row = F.struct("*")
    deduplicated_df = (
        non_null_df.join(duplicate_ids, "doc_id", "left_semi")
        .select(
            "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return non_null_df.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        checkpoint_eagerly(deduplicated_df)
    )


def select_unique_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
        )
    )


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df``."""
    ids = materialize_lookup_table(excluded_df.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def with_rewritten_text(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Rewrite ``text`` for each document that has a matching ``doc_id`` in ``edits``.

    ``rewrite`` receives the text column and can reference columns of ``edits`` without colliding with those of ``docs``.
    """
    text = F.col("_row.text")
    rewritten = F.when(F.col("_edited"), rewrite(text)).otherwise(text)
    return (
        docs.select("doc_id", F.struct("*").alias("_row"))
        .join(edits.withColumn("_edited", F.lit(True)), "doc_id", "left")
        .select(
            *[
                (rewritten if name == "text" else F.col("_row")[name]).alias(name)
                for name in docs.columns
            ]
        )
    )
