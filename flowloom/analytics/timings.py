"""Latency statistics for actions and flows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import error_count, null_to_zero, rounded_quotient
from flowloom.functions.times import iso_text
from flowloom.operators.quantiles import summarize_distribution

# Maps the report name of each action timing measure to its source column (in milliseconds).
ACTION_MEASURES = {
    "duration_s": "duration",
    "frontend_ms": "frontend_time",
    "network_ms": "network_time",
    "server_ms": "server_time",
}
FLOW_MEASURES = ("duration_s", "active_s", "dead_time_s")
STATISTICS = ("min_value", "max_value", "mean", "median", "p90", "p95", "total")

RANKINGS = {"duration": "duration", "server": "server_time"}


def get_action_measures() -> dict[str, Column]:
    """Return the four action timing measures, each converted to the unit in its name suffix."""
    return {
        name: F.col(column) / 1000 if name.endswith("_s") else F.col(column)
        for name, column in ACTION_MEASURES.items()
    }


def get_action_record_columns() -> list[Column]:
    """Return the columns of an action record in reports and traces."""
    return alias_columns(
        start=iso_text("start_time"),
        end=iso_text("end_time"),
        **get_action_measures(),
        actionKey=F.col("action_key"),
        actionType=F.col("action_type"),
        actionName=F.col("action_name"),
        sessionId=F.col("session_id"),
        request_errors=null_to_zero("request_error_count"),
        js_errors=null_to_zero("javascript_error_count"),
    )


def _unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    measure_columns = [
        column.cast("double").alias(name) for name, column in measures.items()
    ]
    return df.select(*keys, *measure_columns).unpivot(
        list(keys), list(measures), "measure", "value"
    )


def compute_action_statistics(assignments: DataFrame, *keys: str) -> DataFrame:
    """Apply ``summarize_distribution`` to the four action timings, returning one row per group and ``measure``."""
    return summarize_distribution(
        _unpivot_measures(assignments, keys, get_action_measures()),
        [*keys, "measure"],
        "value",
    )


def compute_timing_statistics(assignments: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute timing statistics for actions (overall, by type and by step) and flows, one row per group and measure."""

    def build_group_key(section: str, group_name: Column) -> Column:
        return F.struct(*alias_columns(section=F.lit(section), group_name=group_name))

    keys = ["section", "group_name"]
    action_groups = F.array(
        build_group_key("actions", F.lit("all")),
        build_group_key("by_action_type", F.col("action_type")),
        build_group_key("by_step", F.col("step_index").cast("string")),
    )
    action_timings = _unpivot_measures(
        assignments.select("*", F.inline(action_groups)), keys, get_action_measures()
    )
    flow_timings = _unpivot_measures(
        flows.select("*", F.inline(F.array(build_group_key("flows", F.lit("all"))))),
        keys,
        {name: F.col(name) for name in FLOW_MEASURES},
    )
    return summarize_distribution(
        action_timings.unionByName(flow_timings), [*keys, "measure"], "value"
    )


def compute_slowest_key_statistics(
    assignments: DataFrame, top_n: int = 15
) -> DataFrame:
    """Apply ``compute_action_statistics`` to the ``top_n`` action keys by mean duration.

    The result includes each key's rank (``place``) and mean duration. Means are rounded to whole milliseconds
    before ranking, and quantiles are computed only for the selected keys.
    """
    mean_duration = rounded_quotient(F.sum("duration"), F.count("duration")) / 1000
    order = (null_to_zero("mean_duration_s").desc(), "action_key")
    top = (
        assignments.groupBy("action_key")
        .agg(mean_duration.alias("mean_duration_s"))
        .orderBy(*order)
        .limit(top_n)
    )
    ranked = top.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return compute_action_statistics(
        assignments.join(F.broadcast(ranked), "action_key"), *ranked.columns
    )


def get_top_action_keys(assignments: DataFrame, top_n: int = 15) -> DataFrame:
    """Return one summary row for each of the ``top_n`` action keys by mean duration."""

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(statistic)))

    return (
        compute_slowest_key_statistics(assignments, top_n)
        .groupBy("place", "action_key")
        .agg(
            *alias_columns(
                n_actions=F.max("n_rows"),
                mean_duration_s=F.max("mean_duration_s"),
                median_duration_s=pivot_statistic("duration_s", "median"),
                p95_duration_s=pivot_statistic("duration_s", "p95"),
                mean_frontend_ms=pivot_statistic("frontend_ms", "mean"),
                mean_network_ms=pivot_statistic("network_ms", "mean"),
                mean_server_ms=pivot_statistic("server_ms", "mean"),
            )
        )
    )


def get_slowest_assignments(
    assignments: DataFrame, sort_column: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` assignments by descending ``sort_column``, with their rank in ``place``."""
    order = (F.desc(sort_column), "flusso_id", "step_index", "action_no")
    top = assignments.filter(F.isnotnull(sort_column)).orderBy(*order).limit(top_n)
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def get_slowest_actions(assignments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the slowest assignments by duration and by server time, labelled by the ``ranking`` column."""
    by_duration, by_server = (
        get_slowest_assignments(assignments, column, top_n).withColumn(
            "ranking", F.lit(ranking)
        )
        for ranking, column in RANKINGS.items()
    )
    return by_duration.unionByName(by_server).select(
        "ranking",
        "place",
        "flusso_id",
        "step_index",
        "step_label",
        "session_id",
        "action_key",
        "action_type",
        "start_time",
        *alias_columns(
            duration_s=F.col("duration") / 1000,
            server_ms=F.col("server_time"),
            request_errors=null_to_zero("request_error_count"),
            js_errors=null_to_zero("javascript_error_count"),
        ),
    )


def compute_apdex_by_action_key(actions: DataFrame) -> DataFrame:
    """Count the source's satisfaction ratings and compute the Apdex score per day and action key."""
    satisfied, tolerating, frustrated = (
        F.count_if(F.col("apdex") == rating)
        for rating in ("SATISFIED", "TOLERATING", "FRUSTRATED")
    )
    return actions.groupBy("local_day", "action_key").agg(
        *alias_columns(
            actions=F.count("*"),
            satisfied=satisfied,
            tolerating=tolerating,
            frustrated=frustrated,
            apdex_score=F.try_divide(
                satisfied + tolerating / 2, satisfied + tolerating + frustrated
            ),
            with_errors=F.count_if(error_count() > 0),
        )
    )


def detect_step_latency_regressions(
    assignments: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each step's daily p95 server time with its rolling median over the preceding days to flag regressions."""
    with_server_time = assignments.filter(F.isnotnull("server_time"))
    daily_p95 = summarize_distribution(
        with_server_time,
        ["local_day", "step_index"],
        "server_time",
        {"p95_server_ms": 0.95},
    )
    lookback_window = (
        Window.partitionBy("step_index")
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_days = F.count("*").over(lookback_window).cast("int")
    baseline = F.when(
        baseline_days >= min_days,
        F.percentile("p95_server_ms", 0.5).over(lookback_window),
    )
    return (
        daily_p95.select("local_day", "step_index", "n_values", "p95_server_ms")
        .withColumns({"baseline_days": baseline_days, "baseline_ms": baseline})
        .withColumn(
            "regressed",
            F.coalesce(
                F.col("p95_server_ms") > factor * F.col("baseline_ms"), F.lit(False)
            ),
        )
    )
