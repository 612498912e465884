"""Ingest raw data: write valid records to typed tables and quarantine the rest with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE, SETTLEMENT_LAG_HOURS
from flowloom.functions.documents import parse_json_object
from flowloom.operators.quality import quality_report, unusable_actions
from flowloom.schemas import TEXT_ARRAY, make_schema
from flowloom.sources.api_pages import COMPLETE, decode_pages, judge_pages
from flowloom.sources.collector_lines import VALID, parse_lines
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import DayPartitionedTable, write_table


def validate_actions(
    raw_df: DataFrame,
    output_dir: str,
    lag_hours: float = SETTLEMENT_LAG_HOURS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Quarantine rows that lack a user or a start time, and return a data quality report for all rows."""
    write_table(
        unusable_actions(raw_df),
        HadoopFolder(raw_df.sparkSession, output_dir) / "quarantined_actions",
    )
    return quality_report(raw_df, lag_hours, zone)


def validate_pages(pages: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine incomplete API responses, and return every page with its validation status in ``verdict``."""
    validated_df = judge_pages(pages).drop("answer")
    output_folder = HadoopFolder(pages.sparkSession, output_dir)
    write_table(
        validated_df.filter(F.col("verdict") != COMPLETE),
        output_folder / "quarantined_pages",
    )
    return validated_df


def store_decoded_pages(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the deduplicated actions from complete API responses, and return the stored table."""
    return write_table(
        decode_pages(judge_pages(pages)),
        HadoopFolder(pages.sparkSession, output_dir) / "decoded_actions",
    )


def store_collector_lines(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed events partitioned by day, quarantine the rest, and return both stored tables.

    The partitions for the days in ``lines`` are overwritten, so pass all lines for a day in one call.
    """
    output_folder = HadoopFolder(lines.sparkSession, output_dir)
    # Steps that are not JSON objects do not match the event schema, but still count towards n_steps.
    raw_steps = parse_json_object(
        "line_text", make_schema(event=make_schema(steps=TEXT_ARRAY))
    )["event"]["steps"]
    n_steps = F.coalesce(F.array_size("event.steps"), F.array_size(raw_steps))
    valid_df = (
        parse_lines(lines)
        .filter(F.col("verdict") == VALID)
        .withColumn("n_steps", n_steps)
        .drop("line_text")
    )
    table = DayPartitionedTable(output_folder / "collected_events", valid_df.schema)
    table.replace_partitions(valid_df)
    # Only the identity fields are needed to validate a line.
    rejected_df = (
        parse_lines(lines, fields=())
        .filter(F.col("verdict") != VALID)
        .select(*lines.columns, "verdict")
    )
    return table.read(), write_table(rejected_df, output_folder / "quarantined_lines")
