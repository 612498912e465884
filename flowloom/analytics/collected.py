"""Dashboard metrics computed from collector events, for days whose raw actions are no longer retained.

The ``events`` argument is always the output of ``sources.collector_lines.parse_unique_events``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import null_to_zero, sum_or_zero
from flowloom.funnel import DEFAULT_CATEGORY, TARGET_STEPS
from flowloom.operators.quantiles import summarize_distribution
from flowloom.schemas import EVENT_VERSION

TARGETS = tuple(TARGET_STEPS)
BUCKET_EDGES_S = (2, 5, 15, 30, 60, 120, 300)


def _explode_targets(events: DataFrame) -> DataFrame:
    pages = [
        F.struct(*alias_columns(target=F.lit(name), page=F.col("event")[name]))
        for name in TARGETS
    ]
    return events.select("*", F.inline(F.array(*pages))).withColumn(
        "elapsed", F.col("page.elapsedSeconds")
    )


def compute_target_kpis(events: DataFrame) -> DataFrame:
    """Compute reach counts and page timings per day and target. Requires the ``TARGETS`` fields."""
    page = F.when(F.isnotnull("elapsed"), F.col("page"))
    quantiles = {"median_elapsed": 0.5, "p90_elapsed": 0.9, "p95_elapsed": 0.95}
    metrics = summarize_distribution(
        _explode_targets(events),
        ["local_day", "target"],
        "elapsed",
        quantiles,
        machine_s=F.sum(page["machineSeconds"]),
        n_machine=F.count(page["machineSeconds"]),
        user_s=F.sum(page["userSeconds"]),
        n_user=F.count(page["userSeconds"]),
    )
    return metrics.select(
        "local_day",
        "target",
        *alias_columns(events=F.col("n_rows"), reached=F.col("n_values")),
        *quantiles,
        *alias_columns(
            mean_machine=F.try_divide("machine_s", "n_machine"),
            mean_user=F.try_divide("user_s", "n_user"),
        ),
    )


def compute_target_duration_histogram(
    events: DataFrame, edges: Sequence[float] = BUCKET_EDGES_S
) -> DataFrame:
    """Compute a time-on-page histogram per target and goods category. Requires ``categories`` and ``TARGETS``."""
    distinct_categories = F.array_distinct(F.array_compact("event.categories"))
    categories = F.when(
        F.array_size(distinct_categories) > 0, distinct_categories
    ).otherwise(F.array(F.lit(DEFAULT_CATEGORY)))
    bucket = sum(((F.col("elapsed") >= edge).cast("int") for edge in edges), F.lit(0))
    histogram = F.array(
        *[F.count_if(F.col("bucket") == index) for index in range(len(edges) + 1)]
    )
    return (
        _explode_targets(events)
        .filter(F.isnotnull("elapsed"))
        .select("target", *alias_columns(bucket=bucket, category=F.explode(categories)))
        .groupBy("target", "category")
        .agg(*alias_columns(histogram=histogram, counted=F.count("*")))
        .select(
            "target",
            "category",
            "counted",
            F.posexplode("histogram").alias("bucket", "events"),
        )
        .select(
            "target",
            "category",
            "bucket",
            "events",
            (F.col("events") / F.col("counted")).alias("share"),
        )
    )


def explode_event_steps(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per event ``step``, with its array index (``step_place``) and ``passthrough_columns``."""
    return events.select(
        *passthrough_columns, F.posexplode("event.steps").alias("step_place", "step")
    )


def compute_page_timings(events: DataFrame) -> DataFrame:
    """Compute the timing breakdown per event and page from the nested actions. Requires ``steps``.

    Also supports version 4 events, which have no target objects.
    """
    steps = explode_event_steps(events, "event_id", "version").withColumn(
        "pagina", F.col("step.pagina")
    )
    return aggregate_time_budgets(
        steps.filter(F.isnotnull("pagina")), "event_id", "pagina", "version"
    )


def aggregate_time_budgets(steps: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate ``explode_event_steps`` output into a timing breakdown per group, in milliseconds.

    Actions are deduplicated by session and start time, keeping the first occurrence.
    """
    actions = steps.select(
        *group_keys, "step_place", F.posexplode("step.actions").alias("place", "action")
    )
    actions = actions.filter(
        F.isnotnull("action.sessionId") & F.isnotnull("action.startTime")
    )
    unique_actions = actions.groupBy(
        *group_keys, "action.sessionId", "action.startTime"
    ).agg(F.min_by("action", F.struct("step_place", "place")).alias("action"))
    timings = unique_actions.groupBy(*group_keys).agg(
        *alias_columns(
            action_count=F.count("*"),
            elapsed_ms=F.max(F.col("startTime") + null_to_zero("action.duration"))
            - F.min("startTime"),
            frontend_ms=sum_or_zero("action.frontendTime"),
            network_ms=sum_or_zero("action.networkTime"),
            server_ms=sum_or_zero("action.serverTime"),
        )
    )
    machine_ms = F.col("frontend_ms") + F.col("network_ms") + F.col("server_ms")
    return timings.withColumn(
        "user_ms", F.greatest(F.col("elapsed_ms") - machine_ms, F.lit(0))
    )


def reconcile_ledger(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile daily ledger counts with the collected events and flag the days that need a backfill."""
    collected_counts = events.groupBy("local_day").agg(
        *alias_columns(
            events=F.count("*"),
            deliveries=F.sum("deliveries"),
            old_version_events=F.count_if(F.col("version") < EVENT_VERSION),
        )
    )
    ledger_counts = ledger.select("local_day", F.col("n_flussi").alias("ledger_flussi"))
    status = (
        F.when(F.isnull("ledger_flussi"), "unrecorded")
        .when(F.col("events") < F.col("ledger_flussi"), "short")
        .when(F.col("events") > F.col("ledger_flussi"), "over")
        .otherwise("equal")
    )
    return (
        ledger_counts.join(collected_counts, "local_day", "full")
        .fillna(0, collected_counts.columns[1:])
        .withColumn("verdict", status)
        .withColumn(
            "needs_backfill",
            (F.col("verdict") == "short") | (F.col("old_version_events") > 0),
        )
    )
