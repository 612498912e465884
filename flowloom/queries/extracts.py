"""Queries on source extraction and the day-partitioned extract store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.times import local_day
from flowloom.operators import actions, fetch_windows, manifests
from flowloom.operators.actions import (
    aggregate_actions,
    with_local_day,
    deduplicate_by_time_range,
)
from flowloom.operators.sessions import lookup_sessions
from flowloom.plans import erasure, intake, maintenance
from flowloom.plans.build import extract_and_build
from flowloom.plans.extract import extract_days
from flowloom.queries.dataset import (
    DISCOVERY_PREFIXES,
    EXTRA_SESSION_IDS,
    FIRST_DAY,
    LAST_DAY,
    LOOKUP_RANGE,
    NOW,
    Dataset,
)
from flowloom.schemas import DATE, LONG, TEXT, make_schema
from flowloom.sources.api_pages import COMPLETE, judge_pages
from flowloom.sources.day_store import DayStore, count_by_day
from flowloom.sources.files import HadoopFolder
from flowloom.sources.id_lists import parse_id_list
from flowloom.sources.tables import ParquetTable, create_local_df


def extract_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the funnel sessions for all days into a day store and return totals per day and session."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    extract_days(data.raw, store, data.all_days, DISCOVERY_PREFIXES)
    totals_df = aggregate_actions(store.actions.read(), "local_day", "session_id")
    return totals_df.select(
        "local_day",
        "session_id",
        "action_rows",
        "first_start",
        "last_start",
        "duration_ms",
    )


def extract_and_build_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the source to the flow tables, and return daily totals."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    tables_dir = data.workspace.path("tables")
    result = extract_and_build(
        data.raw,
        store,
        data.all_days,
        DISCOVERY_PREFIXES,
        tables_dir,
        data.funnel_with_goods,
    )
    return result.day_totals()


def resume_interrupted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume extraction of incomplete days, reusing valid staged chunks, and return each session's origin and totals."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    store.adopt(data.extracts)
    days = extract_days(
        data.raw,
        store,
        data.all_days,
        DISCOVERY_PREFIXES,
        staged=data.table("staged_actions"),
    )
    session_keys = ["local_day", "session_id"]
    totals_df = aggregate_actions(store.actions.read_days(days), *session_keys).join(
        store.discovery.read_days(days), session_keys
    )
    return totals_df.select(*session_keys, "origin", "action_rows", "duration_ms")


def validate_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw API response. Responses that are not complete are quarantined."""
    data = Dataset(spark, data_dir)
    validated_df = intake.validate_pages(
        data.table("api_pages"), data.workspace.path("intake")
    )
    return validated_df.select(
        "page_id", "fetch_id", "verdict", "n_rows", "missing_names"
    )


def decode_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the complete API responses into one typed table of deduplicated actions, write it and return it."""
    data = Dataset(spark, data_dir)
    return intake.store_decoded_pages(
        data.table("api_pages"), data.workspace.path("intake")
    )


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches have gaps in their time range and the resume point for each."""
    pages_df = Dataset(spark, data_dir).table("api_pages")
    return fetch_windows.fetch_coverage(
        pages_df, judge_pages(pages_df).filter(F.col("verdict") == COMPLETE)
    )


def plan_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full refetch as time windows that each fit within the source's row limit."""
    return fetch_windows.plan_fetch_windows(Dataset(spark, data_dir).raw)


def day_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day in the reporting period as complete, confirmed empty or incomplete."""
    data = Dataset(spark, data_dir)
    return manifests.day_status(
        data.table("day_manifest"), data.table("chunk_manifest"), FIRST_DAY, LAST_DAY
    )


def extract_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the extract watermark for each source query and day."""
    data = Dataset(spark, data_dir)
    manifest_dfs = data.table("day_manifest"), data.table("chunk_manifest")
    return maintenance.update_extract_watermarks(
        data.workspace.path("marks"), *manifest_dfs
    )


def audit_staged_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged chunk against its manifest entry."""
    data = Dataset(spark, data_dir)
    return manifests.audit_chunks(
        data.table("staged_actions"), data.table("chunk_manifest")
    )


def compact_staged_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact overlapping chunks into day partitions and return input and output totals per day."""
    data = Dataset(spark, data_dir)
    staged_df = data.table("staged_actions")
    manifest_df = data.table("chunk_manifest")
    return maintenance.compact_chunks(
        staged_df, manifest_df, data.workspace.path("chunks")
    )


def merge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the raw actions and the staged chunks."""
    data = Dataset(spark, data_dir)
    return actions.merge_chunks(data.raw, data.table("staged_actions"))


def load_cached_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from the consolidated extract, falling back to staged chunks for days without one."""
    data = Dataset(spark, data_dir)
    totals_df = aggregate_actions(
        data.extracts.with_fallback(data.table("staged_actions")), "local_day", "tier"
    )
    return totals_df.select(
        "local_day", "tier", "action_rows", "sessions", "users", "duration_ms"
    )


def merge_refetched_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions partitioned by day, upsert the refetched sessions and return row count changes per day."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    store.actions.replace_partitions(
        with_local_day(deduplicate_by_time_range(data.raw)), clustered=True
    )
    changes_df = maintenance.merge_refetched(store, data.table("staged_actions"))
    totals_df = (
        aggregate_actions(store.actions.read(), "local_day")
        .join(changes_df, "local_day", "left")
        .fillna(0)
    )
    rows_before = F.col("action_rows") + F.col("rows_removed") - F.col("rows_added")
    return totals_df.select(
        "local_day",
        *alias_columns(rows_before=rows_before),
        "rows_removed",
        "rows_added",
        *alias_columns(rows_after=F.col("action_rows")),
        "duration_ms",
    )


def prune_expired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions partitioned by day, delete shipped days past retention and return the decision per day."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    store.actions.replace_partitions(with_local_day(data.raw))
    (watermark,) = data.table("ship_watermark").agg(F.max("last_settled_day")).first()
    counts_before = count_by_day(store.actions.read())
    decisions = maintenance.prune_expired_days(
        store, NOW.date(), watermark, remove=data.workspace.remove
    )
    counts_after = count_by_day(store.actions.read())
    rows = [
        (day, decision, counts_before[day], counts_after.get(day, 0), bytes_freed)
        for day, decision, bytes_freed, _ in decisions
    ]
    schema = make_schema(
        local_day=DATE,
        decision=TEXT,
        rows_before=LONG,
        rows_after=LONG,
        bytes_freed=LONG,
    )
    return create_local_df(spark, rows, schema)


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four day-partitioned tables, erase the listed sessions' users and return deletions per table and day."""
    data = Dataset(spark, data_dir)
    timestamp_columns = dict.fromkeys(
        ["raw_actions", "staged_actions", "user_sessions"], F.col("start_time")
    )
    tables = {}
    for name, timestamp_ms in (
        timestamp_columns | {"collector_lines": F.unix_millis("received_at")}
    ).items():
        df = data.table(name).withColumn("local_day", local_day(timestamp_ms))
        tables[name] = ParquetTable(
            HadoopFolder(spark, data.workspace.path(name)), df.schema, ("local_day",)
        )
        tables[name].append(df)
    session_ids_df = parse_id_list(data.table("session_id_lines"), EXTRA_SESSION_IDS)
    users_df = lookup_sessions(
        session_ids_df, data.table("user_sessions"), LOOKUP_RANGE
    )
    return erasure.erase_users(users_df, tables, data.workspace.path("erasure"))
