"""Flow-, step- and page-level metrics, computed from the assignments of any matcher."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import rounded_seconds, sum_or_zero
from flowloom.functions.text import contains_any
from flowloom.functions.times import local_day
from flowloom.funnel import Funnel
from flowloom.operators.matching import step_names
from flowloom.operators.occurrences import flag_representatives
from flowloom.operators.ordered import with_group_min
from flowloom.operators.segmentation import FLOW_KEY, flusso_id
from flowloom.operators.skew import count_distinct
from flowloom.schemas import FLOW, LONG, PAGE_BUDGET, TIMING_COLUMNS, make_schema

STEP_FIELDS = ("step_index", "step_label", "pagina")

ASSIGNMENT_COLUMNS = (
    "flusso_id",
    "action_no",
    "step_index",
    "step_label",
    *FLOW_KEY,
    "session_id",
    "action_key",
    "action_type",
    "start_time",
    "end_time",
    "duration",
    *TIMING_COLUMNS,
    "request_error_count",
    "javascript_error_count",
)

FLOW_COLUMNS = tuple(FLOW.names)

_PAGE_OVERRIDE_PREFIX = "page_of_"


def matcher_override_columns(assignments: DataFrame) -> list[str]:
    """Return the columns a custom matcher uses to override the funnel. They must be kept with its assignments."""
    return [
        name
        for name in assignments.columns
        if name == "categorie_beni" or name.startswith(_PAGE_OVERRIDE_PREFIX)
    ]


def with_target_page_overrides(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Add a column per target with the page of that step in the flow, for matchers that supply their own page names."""
    step, page = F.col("step_index"), F.col("pagina")
    pages = {
        _PAGE_OVERRIDE_PREFIX + name: F.when(step == target_step, page)
        for name, target_step in funnel.targets.items()
    }
    return with_group_min(assignments, FLOW_KEY, **pages) if pages else assignments


def _is_on_page(assignments: DataFrame, funnel: Funnel, target: str) -> Column:
    """Return true for assignments on the target's page.

    The page name comes from the flow's override, falling back to the funnel. A step is on that page if either the
    flow or the funnel maps it there.
    """
    page = F.lit(funnel.page_of(funnel.targets[target]))
    if _PAGE_OVERRIDE_PREFIX + target not in assignments.columns:
        return F.col("pagina") == page
    page = F.coalesce(_PAGE_OVERRIDE_PREFIX + target, page)
    return (F.col("pagina") == page) | (step_names(funnel)["pagina"] == page)


def flows_schema(funnel: Funnel) -> StructType:
    """Return the schema of the ``build_flows`` columns that are persisted when flows are stored by day."""
    return make_schema(
        FLOW,
        block_start=LONG,
        block_end=LONG,
        **dict.fromkeys(funnel.targets, PAGE_BUDGET),
    )


def flow_outcomes(
    assignments: DataFrame, funnel: Funnel, **extra_aggs: Column
) -> DataFrame:
    """Return one narrow row per flow with its time range, action count, furthest step, completion and ``extra_aggs``."""
    return assignments.groupBy(*FLOW_KEY).agg(
        flusso_id(),
        *alias_columns(
            block_start=F.min("start_time"),
            block_end=F.max("end_time"),
            n_actions=F.count("*"),
            max_step=F.max("step_index"),
            completed=F.max("step_index") >= funnel.completion_step,
            **extra_aggs,
        ),
    )


def aggregate_outcomes(flows: DataFrame, *keys: str) -> DataFrame:
    """Count the flows, assignments, completed flows and abandoned flows in each group."""
    return flows.groupBy(*keys).agg(
        *alias_columns(
            n_flussi=F.count("*"),
            matched_rows=sum_or_zero("n_actions"),
            completed=F.count_if("completed"),
            abandoned=F.count_if(~F.col("completed")),
        )
    )


@lru_cache
def _matched_categories(funnel: Funnel) -> Column:
    """Return an aggregate of the sorted categories that have a keyword in any of the flow's action keys."""
    category_matches = [
        F.when(F.bool_or(contains_any("action_key", keywords)), category)
        for category, keywords in sorted(funnel.categories.items())
    ]
    return F.array_compact(F.array(*category_matches).cast("array<string>"))


@lru_cache
def _page_time_breakdown(target_step: int, mark: str) -> Column:
    """Return an aggregate that breaks down the time on a target's page, over rows whose ``mark`` column is true."""
    is_included = F.col(mark)

    def value_on_page(name: str) -> Column:
        return F.when(is_included, F.col(name))

    elapsed = F.max(value_on_page("end_time")) - F.min(value_on_page("start_time"))
    frontend, network, server = (
        sum_or_zero(value_on_page(name)) for name in TIMING_COLUMNS
    )
    machine = frontend + network + server
    metrics = alias_columns(
        elapsed_seconds=rounded_seconds(elapsed),
        machine_seconds=rounded_seconds(machine),
        user_seconds=rounded_seconds(F.greatest(elapsed - machine, F.lit(0))),
        frontend_seconds=rounded_seconds(frontend),
        network_seconds=rounded_seconds(network),
        server_seconds=rounded_seconds(server),
        action_count=F.count_if(is_included),
    )
    return F.when(
        (F.max("step_index") >= target_step) & elapsed.isNotNull(), F.struct(*metrics)
    )


def compute_flow_metrics(
    assignments: DataFrame, funnel: Funnel, **extra_aggs: Column
) -> DataFrame:
    """Return one row per flow with ``FLOW_COLUMNS``, the ``flow_outcomes`` columns, ``n_days`` and ``extra_aggs``.

    Sums are computed over assignments, so an action assigned to two steps counts twice. Goods categories are
    matched by keyword, unless the assignments already have a ``categorie_beni`` column.
    """
    if "categorie_beni" in assignments.columns:
        categories = F.min_by(
            "categorie_beni", F.when(F.isnotnull("categorie_beni"), F.col("step_index"))
        )
    else:
        categories = F.array_join(_matched_categories(funnel), ",")
    aggregates = {
        "session_ids": F.sort_array(F.collect_set("session_id")),
        "n_unique_actions": count_distinct(assignments, "action_key"),
        "n_steps": F.array_size(F.collect_set("step_index")),
        "n_days": F.array_size(F.collect_set(local_day("start_time", funnel.zone))),
        "request_errors": sum_or_zero("request_error_count"),
        "js_errors": sum_or_zero("javascript_error_count"),
        "_active_ms": sum_or_zero("duration"),
        "_categories": categories,
    }
    flows = flow_outcomes(assignments, funnel, **aggregates | extra_aggs)
    elapsed = F.col("block_end") - F.col("block_start")
    errors = F.col("request_errors") + F.col("js_errors")
    non_empty_categories = F.when(F.col("_categories") != "", F.col("_categories"))
    derived_cols = {
        "session_id": F.get("session_ids", 0),
        "duration_s": rounded_seconds(elapsed),
        "active_s": rounded_seconds("_active_ms"),
        "dead_time_s": rounded_seconds(elapsed - F.col("_active_ms")),
        "abandoned": ~F.col("completed"),
        "total_errors": errors,
        "has_error": errors > 0,
        "categorie_beni": non_empty_categories.otherwise(funnel.default_category),
    }
    extra_cols = [
        name
        for name in flows.columns
        if name not in FLOW_COLUMNS and not name.startswith("_")
    ]
    return flows.withColumns(derived_cols).select(*FLOW_COLUMNS, *extra_cols)


def build_flows(
    assignments: DataFrame, funnel: Funnel, **extra_aggs: Column
) -> DataFrame:
    """Build the flows table: ``compute_flow_metrics`` plus the metrics that count each occurrence once.

    These are ``n_occurrences``, their total duration ``occurrence_ms``, and one struct per target with the time
    spent on its page, which is null if the flow did not reach the target.
    """
    page_conditions = {
        f"_on_{name}": _is_on_page(assignments, funnel, name) for name in funnel.targets
    }
    return compute_flow_metrics(
        flag_representatives(assignments, _leads=F.lit(True), **page_conditions),
        funnel,
        n_occurrences=F.count_if("_leads"),
        occurrence_ms=sum_or_zero(F.when(F.col("_leads"), F.col("duration"))),
        **{
            name: _page_time_breakdown(step, f"_on_{name}")
            for name, step in funnel.targets.items()
        },
        **extra_aggs,
    )


def target_page_metrics(flows: DataFrame, funnel: Funnel) -> DataFrame:
    """Unpivot the target structs of the flows table into one row per flow and target reached."""
    target_structs = [
        F.struct(F.lit(name).alias("target"), F.col(name).alias("budget"))
        for name in funnel.targets
    ]
    per_target = flows.select("flusso_id", F.inline(F.array(*target_structs)))
    return per_target.filter(F.isnotnull("budget")).select(
        "flusso_id", "target", "budget.*"
    )


def category_flags(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per flow and goods category, with ``flag`` 1 if the flow matched the category and 0 otherwise."""
    all_categories = F.array(*map(F.lit, funnel.categories)).cast("array<string>")
    return (
        flow_outcomes(assignments, funnel, touched=_matched_categories(funnel))
        .withColumn("category", F.explode(all_categories))
        .select(
            "flusso_id",
            "category",
            F.array_contains("touched", F.col("category")).cast("int").alias("flag"),
        )
    )


def step_breakdown(assignments: DataFrame) -> DataFrame:
    """Return one row per flow and step reached, with its page, label, first session and action count."""
    steps = assignments.groupBy(*FLOW_KEY, *STEP_FIELDS).agg(
        *alias_columns(
            step_start=F.min("start_time"),
            session_id=F.min_by("session_id", "action_no"),
            matched_actions=F.count("*"),
        )
    )
    return steps.select(
        flusso_id(),
        "step_index",
        *FLOW_KEY,
        F.min("step_start").over(Window.partitionBy(*FLOW_KEY)).alias("block_start"),
        "pagina",
        "step_label",
        "session_id",
        "matched_actions",
    )


def step_dwell(assignments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per flow and step reached, with dwell time, wait until the next step reached, and ``extra_aggs``.

    The wait is negative when steps overlap or were revisited.
    """
    steps = assignments.groupBy(*FLOW_KEY, *STEP_FIELDS).agg(
        flusso_id(),
        *alias_columns(
            n_actions=F.count("*"),
            step_start=F.min("start_time"),
            step_end=F.max("end_time"),
            **extra_aggs,
        ),
    )
    next_start = F.lead("step_start").over(
        Window.partitionBy(*FLOW_KEY).orderBy("step_index")
    )
    return steps.withColumns(
        {
            "dwell_s": (F.col("step_end") - F.col("step_start")) / 1000,
            "wait_to_next_step_s": (next_start - F.col("step_end")) / 1000,
        }
    )
