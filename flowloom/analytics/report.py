"""Build the timing report and per-flow traces as nested documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.analytics.conversion import (
    compute_funnel_by_step,
    compute_funnel_overview,
)
from flowloom.analytics.timings import (
    ACTION_MEASURES,
    FLOW_MEASURES,
    RANKINGS,
    STATISTICS,
    get_action_measures,
    get_action_record_columns,
    get_slowest_assignments,
    compute_slowest_key_statistics,
)
from flowloom.functions.columns import (
    ColumnOrName,
    as_column,
    collect_in_order,
    alias_columns,
    count_distinct_via_set,
)
from flowloom.functions.numbers import null_to_zero
from flowloom.functions.times import iso_text
from flowloom.funnel import Funnel
from flowloom.operators.flows import FLOW_COLUMNS, compute_flow_metrics, step_dwell
from flowloom.operators.quantiles import REPORT_QUANTILES
from flowloom.operators.reconstruction import FlowTables
from flowloom.operators.segmentation import FLOW_KEY
from flowloom.operators.spreading import repartition_by_keys

_REPORT_STATISTICS = ("min", "max", "mean", "median", "p90", "p95", "sum")

# Maps flow table column names to document field names, where they differ.
_DOCUMENT_FIELD_NAMES = {
    "user_id": "userId",
    "session_ids": "sessionIds",
    "session_id": "sessionId",
    "n_actions": "n_matched_actions",
}


def _format_statistics(
    measure: str, count: ColumnOrName, statistics: Iterable[ColumnOrName]
) -> Column:
    """Build a document's statistics struct, rounding seconds to 3 decimal places and milliseconds to 1."""
    scale = 1000 if measure.endswith("_s") else 10
    rounded = [
        (F.rint(as_column(value) * scale) / scale).alias(name)
        for name, value in zip(_REPORT_STATISTICS, statistics, strict=True)
    ]
    return F.struct(null_to_zero(count).alias("count"), *rounded)


def _aggregate_statistics(measure: str, value: Column) -> Column:
    """Aggregate ``value`` into a statistics struct. Groups fit in one document, so the built-in percentile suffices."""
    quantiles = F.percentile(value, list(REPORT_QUANTILES.values()))
    quantile_columns = [quantiles[index] for index in range(len(REPORT_QUANTILES))]
    return _format_statistics(
        measure,
        F.count(value),
        [F.min(value), F.max(value), F.avg(value), *quantile_columns, F.sum(value)],
    )


def build_flow_traces(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Build one diagnostic document per flow, with its metrics and each step's timings and actions."""
    # Partial aggregation doesn't reduce shuffle size for lists and percentiles, so repartition the rows by flow first.
    assignments = repartition_by_keys(assignments, FLOW_KEY)
    timings = {
        name: _aggregate_statistics(name, value)
        for name, value in get_action_measures().items()
    }
    step_struct = F.struct(
        "step_index",
        F.col("step_label").alias("label"),
        "pagina",
        "n_actions",
        *alias_columns(start=iso_text("step_start"), end=iso_text("step_end")),
        "dwell_s",
        "wait_to_next_step_s",
        *timings,
        "actions",
    )
    steps = (
        step_dwell(
            assignments,
            **timings,
            actions=collect_in_order(
                "action_no", F.struct(*get_action_record_columns())
            ),
        )
        .select(*FLOW_KEY, step_struct.alias("step"))
        .groupBy(*FLOW_KEY)
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )
    # Rename to avoid a collision with the flow-level duration_s, which is the flow's elapsed time.
    flow_timings = {
        "action_duration_s" if name == "duration_s" else name: value
        for name, value in timings.items()
    }
    flows = compute_flow_metrics(
        assignments,
        funnel,
        n_unique_actions=count_distinct_via_set("action_key"),
        **flow_timings,
    )
    return (
        flows.join(steps, list(FLOW_KEY))
        .select(*FLOW_COLUMNS, *flow_timings, "steps")
        .withColumnsRenamed(_DOCUMENT_FIELD_NAMES)
    )


def build_flow_documents(flows: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the flows table with its columns renamed to the document field names."""
    renames = {
        name: field_name
        for name, field_name in _DOCUMENT_FIELD_NAMES.items()
        if name != "n_actions"
    }
    return flows.select(*FLOW_COLUMNS, *funnel.targets).withColumnsRenamed(renames)


def _pivot_measures(measures: Iterable[str]) -> list[Column]:
    """Return aggregates that pivot a group's per-measure statistics rows into one struct column per measure."""
    columns = []
    for measure in measures:
        row = F.max(
            F.when(F.col("measure") == measure, F.struct("n_values", *STATISTICS))
        )
        columns.append(
            _format_statistics(
                measure, row["n_values"], [row[name] for name in STATISTICS]
            ).alias(measure)
        )
    return columns


def _as_struct_subquery(single_row_df: DataFrame) -> Column:
    return single_row_df.select(F.struct("*")).scalar()


def _as_array_subquery(
    df: DataFrame, order_by: str, fields: Sequence[ColumnOrName]
) -> Column:
    return df.agg(collect_in_order(order_by, F.struct(*fields))).scalar()


def build_metrics_report(
    tables: FlowTables, statistics: DataFrame, funnel: Funnel
) -> DataFrame:
    """Build the report as one nested row. ``statistics`` is the ``compute_timing_statistics`` output for ``tables``.

    Each section is a scalar subquery, so Spark evaluates them in parallel.
    """
    matched = tables.matched_actions
    timings = _pivot_measures(ACTION_MEASURES)

    def get_section(name: str) -> DataFrame:
        return statistics.filter(F.col("section") == name)

    by_type = (
        get_section("by_action_type")
        .groupBy("group_name")
        .agg(F.struct(F.max("n_rows").alias("n"), *timings))
    )
    step_timings = (
        get_section("by_step")
        .groupBy(F.col("group_name").try_cast("int").alias("step_index"))
        .agg(*timings)
    )
    step_fields = [
        "step_index",
        F.col("step_label").alias("label"),
        "n_flussi",
        "n_actions",
        "reach_rate",
        _format_statistics(
            "dwell_s", "dwell_count", [f"dwell_{name}" for name in _REPORT_STATISTICS]
        ).alias("dwell_s"),
        *ACTION_MEASURES,
    ]
    top_keys = (
        compute_slowest_key_statistics(matched)
        .groupBy("place", F.col("action_key").alias("actionKey"))
        .agg(F.max("n_rows").alias("n"), *timings)
    )
    slow_action_fields = [
        "flusso_id",
        "step_index",
        F.col("step_label").alias("label"),
        *get_action_record_columns(),
    ]
    sections = alias_columns(
        overview=_as_struct_subquery(compute_funnel_overview(matched, funnel)),
        flusso_timings=_as_struct_subquery(
            get_section("flows").agg(*_pivot_measures(FLOW_MEASURES))
        ),
        action_timings=_as_struct_subquery(get_section("actions").agg(*timings)),
        by_action_type=by_type.agg(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("*"))))
        ).scalar(),
        by_step=_as_array_subquery(
            compute_funnel_by_step(matched).join(step_timings, "step_index"),
            "step_index",
            step_fields,
        ),
        top_action_keys_by_mean_duration=_as_array_subquery(
            top_keys, "place", top_keys.columns[1:]
        ),
        **{
            f"slowest_actions_by_{ranking}": _as_array_subquery(
                get_slowest_assignments(matched, column), "place", slow_action_fields
            )
            for ranking, column in RANKINGS.items()
        },
        n_step_breakdown_rows=tables.step_breakdown.agg(F.count("*")).scalar(),
    )
    return matched.sparkSession.range(1, numPartitions=1).select(*sections)
