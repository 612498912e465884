"""Erase users from stored tables, including the anonymous rows in their sessions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.text import stripped_or_null
from flowloom.operators.skew import HeavyKeys
from flowloom.schemas import LONG, TEXT, make_schema
from flowloom.scratch import ScratchDirectory
from flowloom.sources.collector_lines import VALID, parse_lines
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import ParquetTable, create_local_df

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ERASURE_AUDIT_SCHEMA = make_schema(
    store=TEXT,
    local_day=TEXT,
    rows_before=LONG,
    erased_direct=LONG,
    erased_linked=LONG,
    rows_after=LONG,
)


def _with_erasure_keys(df: DataFrame) -> DataFrame:
    """Add the join keys ``_user`` (trimmed) and ``_session`` (hashed). Invalid lines may still contain a user ID."""
    if "line_text" not in df.columns:
        return df.withColumns(
            {
                "_user": stripped_or_null("user_id"),
                "_session": F.sha2("session_id", 256),
            }
        )
    fallback_user_id = F.regexp_extract("line_text", '"userId":"([^"]*)"', 1)
    user_id = stripped_or_null(
        F.when(F.col("verdict") == VALID, F.col("event.userId")).otherwise(
            fallback_user_id
        )
    )
    parsed_df = parse_lines(
        df.select("line_text", F.struct("*").alias("row")), ["userId"]
    )
    return parsed_df.select(
        "row.*", *alias_columns(_user=user_id, _session=F.lit(None).cast(TEXT))
    )


def _flag_matching_rows(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    (join_key,) = keys_df.columns
    joined_df = HeavyKeys.find(df, join_key).join(
        df, keys_df.withColumn(flag_col, F.lit(True)), [join_key], "left"
    )
    return joined_df.fillna(False, flag_col)


def _erase_from(
    table: ParquetTable, df: DataFrame, sessions: DataFrame, dry_run: bool
) -> list[tuple]:
    """Erase matching rows and return ``(day, rows_before, erased_direct, erased_linked, rows_after)`` per partition."""
    day_col = F.coalesce(F.col("local_day").cast("string"), F.lit(_NULL_PARTITION))
    df = _flag_matching_rows(df, sessions, "_in_session")
    is_linked = F.col("_in_session") & F.isnull("_user")
    daily_counts = (
        df.groupBy(day_col)
        .agg(F.count("*"), F.count_if("_direct"), F.count_if(is_linked))
        .collect()
    )
    remaining_counts = {
        day: n_before - n_direct - n_linked
        for day, n_before, n_direct, n_linked in daily_counts
    }
    if not dry_run:
        affected_days = [
            day
            for day, n_before, _, _ in daily_counts
            if remaining_counts[day] < n_before
        ]
        if days_to_rewrite := [day for day in affected_days if remaining_counts[day]]:
            table.rewrite_partitions(
                df.filter(
                    day_col.isin(days_to_rewrite) & ~F.col("_direct") & ~is_linked
                )
            )
        for day in set(affected_days) - set(days_to_rewrite):
            table.empty_partition(f"local_day={day}")
        remaining_counts = dict(table.read().groupBy(day_col).count().collect())
    return [(*counts, remaining_counts.get(counts[0], 0)) for counts in daily_counts]


def erase_users(
    users: DataFrame,
    tables: Mapping[str, ParquetTable],
    state_dir: str,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Erase each ``user_id`` in ``users`` from tables partitioned by ``local_day``, and return an audit report.

    Each table must have either ``user_id`` and ``session_id``, or the collector's ``line_text``. User IDs are trimmed
    before comparison. Anonymous rows are also erased if they share a session with an erased row in any table. Hashes
    of those session IDs are first journaled in ``state_dir``, so a restart finds them even after the users' rows are
    deleted. Only affected partitions are rewritten. The report has the row counts before, erased and after for each
    table and day; a dry run only counts.
    """
    spark = users.sparkSession
    journal = ParquetTable(
        HadoopFolder(spark, state_dir) / "erased_sessions", make_schema(_session=TEXT)
    )
    with ScratchDirectory(spark, "erasure") as scratch:
        user_ids = scratch.keep(
            users.select(stripped_or_null("user_id").alias("_user"))
            .dropna()
            .distinct(),
            "users",
        )
        flagged_dfs = {}
        for name, table in tables.items():
            table.finish_rewrite()
            flagged_dfs[name] = _flag_matching_rows(
                _with_erasure_keys(table.read()), user_ids, "_direct"
            )
        session_dfs = (
            df.filter("_direct").select("_session") for df in flagged_dfs.values()
        )
        sessions = scratch.keep(
            reduce(DataFrame.union, session_dfs, journal.read()).dropna().distinct(),
            "sessions",
        )
        if not dry_run:
            journal.append(sessions.subtract(journal.read()))
        audit_rows = [
            (name, *counts)
            for name in tables
            for counts in _erase_from(
                tables[name], flagged_dfs[name], sessions, dry_run
            )
        ]
    return create_local_df(spark, audit_rows, _ERASURE_AUDIT_SCHEMA).withColumn(
        "local_day", F.col("local_day").try_cast("date")
    )
