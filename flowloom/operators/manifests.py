"""Day status, query watermarks and chunk audits, derived from the manifests of stored extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE
from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import null_to_zero, sum_or_zero
from flowloom.functions.times import day_bounds, local_day
from flowloom.operators.actions import conform_actions
from flowloom.schemas import SOURCE_COLUMNS

# Identifies manifest entries written by this library. Entries written by other tools are not trusted.
SOURCE_TAG = "rum-table-api"

DISCOVERY, ACTIONS = "discovery", "actions"
EMPTY, INCOMPLETE = "empty", "incomplete"


def has_source_tag() -> Column:
    """Return true for manifest entries with this library's source tag. The result is never null."""
    return F.col("source_mark").eqNullSafe(SOURCE_TAG)


def covers_day(zone: str) -> Column:
    """Return true for entries whose time window exactly matches their ``local_day``."""
    start, end = day_bounds("local_day", zone)
    return (F.col("start_ms") == start) & (F.col("end_ms") == end)


def day_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per ``local_day`` from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("local_day")
    )


def day_status(
    day_manifest: DataFrame,
    chunk_manifest: DataFrame,
    start_date: date,
    end_date: date,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return the bounds, staged chunk and row counts, and fetch ``status`` of each day in the inclusive date range.

    ``actions`` means that the whole day was stored. ``empty`` means that discovery ran over the whole day and
    found no rows. Everything else is ``incomplete``, so a failed fetch is never mistaken for a day without data.
    """
    entries = day_manifest.filter(has_source_tag() & covers_day(zone)).select(
        "local_day", "kind", "row_count"
    )
    chunks = chunk_manifest.filter(has_source_tag()).select(
        *alias_columns(
            local_day=local_day("start_ms", zone), chunk_rows=F.col("row_count")
        )
    )
    spine = day_spine(day_manifest.sparkSession, start_date, end_date)
    is_discovery_empty = F.bool_and(
        F.when(F.col("kind") == DISCOVERY, F.col("row_count") == 0)
    )
    status = (
        F.when(F.bool_or(F.col("kind") == ACTIONS), ACTIONS)
        .when(is_discovery_empty & (F.count("chunk_rows") == 0), EMPTY)
        .otherwise(INCOMPLETE)
    )
    start, end = day_bounds("local_day", zone)
    return (
        entries.unionByName(chunks, allowMissingColumns=True)
        .unionByName(spine, allowMissingColumns=True)
        .filter(F.col("local_day").between(start_date, end_date))
        .groupBy("local_day")
        .agg(
            *alias_columns(
                start_ms=start,
                end_ms=end,
                status=status,
                staged_chunks=F.count("chunk_rows"),
                staged_rows=sum_or_zero("chunk_rows"),
            )
        )
    )


def extract_watermarks(*manifests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the fetch high-water mark for each day and source query in the given manifests."""
    columns = (
        "source_mark",
        "query_fingerprint",
        "start_ms",
        "end_ms",
        "row_count",
        "fetched_at",
    )
    entries = manifests[0].select(*columns)
    for manifest in manifests[1:]:
        entries = entries.unionByName(manifest.select(*columns))
    return (
        entries.filter(has_source_tag() & F.isnotnull("query_fingerprint"))
        .groupBy(local_day("start_ms", zone).alias("local_day"), "query_fingerprint")
        .agg(
            *alias_columns(
                entries=F.count("*"),
                declared_rows=F.sum("row_count"),
                high_water_ms=F.max("end_ms"),
                last_fetched_at=F.max("fetched_at"),
            )
        )
    )


def merge_watermarks(watermarks: DataFrame) -> DataFrame:
    """Merge watermark snapshots into one row per day and query, taking each column's maximum so none regresses."""
    keys = ("local_day", "query_fingerprint")
    return watermarks.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in watermarks.columns if name not in keys]
    )


def audit_chunks(staged: DataFrame, chunk_manifest: DataFrame) -> DataFrame:
    """Reconcile each chunk with its manifest entry, reporting ``ok``, ``no_entry``, ``foreign`` or ``count_differs``."""
    chunk_counts = (
        conform_actions(staged)
        .groupBy("chunk_id", *SOURCE_COLUMNS)
        .count()
        .groupBy("chunk_id")
        .agg(*alias_columns(stored_rows=F.sum("count"), distinct_rows=F.count("*")))
    )
    stored_rows = null_to_zero("stored_rows")
    audit_status = (
        F.when(F.isnull("row_count"), "no_entry")
        .when(~has_source_tag(), "foreign")
        .when(stored_rows != F.col("row_count"), "count_differs")
        .otherwise("ok")
    )
    return chunk_counts.join(chunk_manifest, "chunk_id", "full").select(
        "chunk_id",
        *alias_columns(
            stored_rows=stored_rows,
            distinct_rows=null_to_zero("distinct_rows"),
            declared_rows=F.col("row_count"),
            verdict=audit_status,
        ),
    )


def reusable_chunks(
    staged: DataFrame, chunk_manifest: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the ``chunk_id`` and ``local_day`` of complete chunks that this library fetched for exactly one day."""
    chunk_counts = staged.groupBy("chunk_id").agg(F.count("*").alias("row_count"))
    entries = chunk_manifest.withColumn("local_day", local_day("start_ms", zone))
    valid_entries = entries.filter(has_source_tag() & covers_day(zone)).join(
        chunk_counts, ["chunk_id", "row_count"], "left_semi"
    )
    return valid_entries.select("chunk_id", "local_day")
