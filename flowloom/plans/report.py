"""Export the timing report, traces and flows from stored flow tables as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.analytics.report import (
    build_flow_documents,
    build_flow_traces,
    build_metrics_report,
)
from flowloom.analytics.timings import compute_timing_statistics
from flowloom.funnel import Funnel
from flowloom.sources.files import HadoopFolder
from flowloom.sources.flow_tables import read_flow_tables
from flowloom.sources.json_files import (
    as_document,
    read_json_arrays,
    stream_json_arrays,
    write_json_lines,
)
from flowloom.sources.tables import write_table


def _write_and_reload_json(
    df: DataFrame, folder: HadoopFolder, compression: str
) -> DataFrame:
    stream_json_arrays(df.select(as_document(df)), folder, compression=compression)
    return read_json_arrays(folder, df.schema)


def write_traces(
    assignments: DataFrame, funnel: Funnel, output_dir: str, compression: str = "none"
) -> DataFrame:
    """Write one trace per flow to JSON array files, and return the stored traces.

    Traces are many times larger than the actions table, so set ``compression`` to ``gzip`` for long date ranges.
    """
    folder = HadoopFolder(assignments.sparkSession, output_dir) / "traces"
    return _write_and_reload_json(
        build_flow_traces(assignments, funnel), folder, compression
    )


def write_metrics_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    funnel: Funnel,
    compression: str = "none",
) -> DataFrame:
    """Write the report, the flows and their traces as JSON, and return the report's unrounded statistics.

    ``compression`` applies to the flows and traces.
    """
    tables = read_flow_tables(spark, tables_dir)
    output_folder = HadoopFolder(spark, output_dir)
    statistics = write_table(
        compute_timing_statistics(tables.matched_actions, tables.flows),
        output_folder / "statistics",
    )
    write_json_lines(
        build_metrics_report(tables, statistics, funnel), output_folder / "report"
    )
    _write_and_reload_json(
        build_flow_documents(tables.flows, funnel),
        output_folder / "flows_json",
        compression,
    )
    write_traces(tables.matched_actions, funnel, output_dir, compression)
    return statistics
