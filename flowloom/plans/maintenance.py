"""Maintain stored actions: compact chunks, upsert refetched sessions, update watermarks and prune expired days."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE
from flowloom.functions.columns import alias_columns
from flowloom.operators.actions import (
    aggregate_actions,
    conform_actions,
    with_local_day,
    deduplicate_actions,
)
from flowloom.operators.manifests import (
    extract_watermarks,
    merge_watermarks,
    has_source_tag,
)
from flowloom.operators.sessions import find_heavy_sessions
from flowloom.operators.skew import HeavyKeys
from flowloom.operators.spreading import prefilter_by_key_hash
from flowloom.schemas import ACTION_SCHEMA, SOURCE_COLUMNS
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly
from flowloom.sources.day_store import DATED_ACTION, DayStore, count_by_day
from flowloom.sources.files import HadoopFolder, DeleteFn
from flowloom.sources.tables import DayPartitionedTable, ParquetTable

RETENTION_DAYS = 14

RECENT = "recent"
PROTECTED = "protected"
PRUNED = "pruned"
EXPIRED = "expired"


def compact_chunks(
    staged: DataFrame,
    chunk_manifest: DataFrame,
    output_dir: str,
    zone: str = DEFAULT_ZONE,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Compact unpartitioned chunks written by this library into deduplicated daily partitions.

    Rows without a start time go to a separate table. Read chunk files with differing schemas using
    ``read_actions(..., merge_schemas=True)``. Returns per-day input chunk and row counts and, unless
    it is a dry run, output totals.
    """
    tagged_entries = chunk_manifest.filter(has_source_tag())
    actions = HeavyKeys.find(staged, "chunk_id").join(
        conform_actions(staged), tagged_entries, ["chunk_id"], "left_semi"
    )
    dated_actions = with_local_day(actions, zone)
    input_stats = dated_actions.groupBy("local_day").agg(
        *alias_columns(chunks=F.count_distinct("chunk_id"), rows_in=F.count("*"))
    )
    if dry_run:
        return input_stats
    output_folder = HadoopFolder(staged.sparkSession, output_dir)
    compacted_table = DayPartitionedTable(output_folder / "compacted", DATED_ACTION)
    compacted_table.replace_partitions(
        deduplicate_actions(dated_actions, ["local_day"])
    )
    undated_table = ParquetTable(output_folder / "undated", ACTION_SCHEMA)
    undated_table.append(
        deduplicate_actions(actions.filter(F.isnull("start_time"))).subtract(
            undated_table.read()
        )
    )
    output_stats = aggregate_actions(
        compacted_table.read(), "local_day"
    ).withColumnRenamed("action_rows", "rows_out")
    return input_stats.join(
        output_stats.select("local_day", "rows_out", "sessions", "duration_ms"),
        "local_day",
    )


def merge_refetched(store: DayStore, staged: DataFrame) -> DataFrame:
    """Upsert refetched sessions, replacing the stored rows for each (day, session) with those from its latest chunk.

    Only the affected day partitions are rewritten. Returns ``rows_removed`` and ``rows_added`` for each of those days.
    """
    merge_keys = ["local_day", "session_id"]
    scratch = ScratchDirectory(store.spark, "merge")
    refetched_df = with_local_day(
        conform_actions(staged).filter(F.isnotnull("session_id")), store.zone
    )
    latest_chunks = refetched_df.groupBy(merge_keys).agg(
        F.max("chunk_id").alias("chunk_id")
    )
    latest_df = find_heavy_sessions(refetched_df).join(
        refetched_df, latest_chunks, [*merge_keys, "chunk_id"], "left_semi"
    )
    updates_df = scratch.keep(deduplicate_actions(latest_df, ["local_day"]), "fresh")

    store.actions.finish_rewrite()
    existing_df = store.actions.read_days(count_by_day(updates_df))
    update_keys_df = updates_df.select(merge_keys).distinct()
    heavy_sessions = find_heavy_sessions(existing_df)
    candidates_df, unmatched_df = prefilter_by_key_hash(existing_df, update_keys_df)
    replaced_df = heavy_sessions.join(
        candidates_df, update_keys_df, merge_keys, "left_semi"
    ).withColumn("change", F.lit(-1))
    change_counts = checkpoint_eagerly(
        replaced_df.unionByName(updates_df.withColumn("change", F.lit(1)))
        .groupBy("local_day", *SOURCE_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .groupBy("local_day")
        .agg(
            *alias_columns(
                rows_removed=F.count_if(F.col("change") < 0),
                rows_added=F.count_if(F.col("change") > 0),
            )
        )
    )
    retained_df = unmatched_df.unionByName(
        heavy_sessions.join(candidates_df, update_keys_df, merge_keys, "left_anti")
    )
    store.actions.rewrite_partitions(retained_df.unionByName(updates_df))
    scratch.discard()
    return change_counts


def update_extract_watermarks(
    watermarks_dir: str, *manifests: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Persist the manifests' high watermarks and return all stored watermarks. A watermark never moves backwards."""
    watermarks = extract_watermarks(*manifests, zone=zone)
    table = ParquetTable(
        HadoopFolder(watermarks.sparkSession, watermarks_dir) / "extract_marks",
        watermarks.schema,
    )
    table.append(watermarks.subtract(table.read()))
    return merge_watermarks(table.read())


class RetentionDecision(NamedTuple):
    """Retention outcome for a stored day. If it is expired or pruned, ``size`` is the total bytes in ``folders``."""

    local_day: date
    decision: str
    size: int = 0
    folders: tuple[str, ...] = ()


def prune_expired_days(
    store: DayStore,
    today: date,
    watermark: date | None,
    retention_days: int = RETENTION_DAYS,
    *,
    remove: DeleteFn | None = None,
) -> list[RetentionDecision]:
    """Find stored days that are past retention and already shipped, and delete their folders with ``remove``.

    The library never deletes caller-provided folders itself. Without ``remove`` this is a dry run that reports
    such days as ``expired`` instead of ``pruned``. Days past retention are ``protected`` if they are after the
    watermark or there is no watermark. A retention of 0 or less keeps everything.
    """
    decisions = []
    tables = (store.actions, store.discovery, store.staged_entries, store.staged_rows)
    for day in sorted({day for table in tables for day in table.days()}):
        if retention_days <= 0 or day >= today - timedelta(days=retention_days):
            decisions.append(RetentionDecision(day, RECENT))
        elif watermark is None or day > watermark:
            decisions.append(RetentionDecision(day, PROTECTED))
        else:
            partition_folders = (table.day_folder(day) for table in tables)
            size_by_path = {
                folder.path: folder.size()
                for folder in partition_folders
                if folder.exists()
            }
            decisions.append(
                RetentionDecision(
                    day,
                    PRUNED if remove else EXPIRED,
                    sum(size_by_path.values()),
                    tuple(size_by_path),
                )
            )
            for path in size_by_path if remove else ():
                remove(path)
    return decisions
