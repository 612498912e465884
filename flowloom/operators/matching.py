"""Match actions to funnel steps.

The step catalogue is compiled into a single expression, so matching needs no join and runs in the scan stage:
actions outside the funnel are filtered out before the first shuffle. The result is ``steps``, a bitmask with one
bit per step.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    with_pushdown_barrier,
    lookup_text,
)
from flowloom.functions.text import contains_any, folded, null_to_empty
from flowloom.funnel import Funnel, Variant
from flowloom.operators.actions import conform_actions, normalize_timed_actions

ENTRY_BIT = 1

_NORMALIZED_NAME_COL = "_folded_name"


def _matches_variant(variant: Variant) -> Column:
    matches_name = (
        F.col(_NORMALIZED_NAME_COL).isin(*variant.patterns)
        if variant.match_exact
        else contains_any(_NORMALIZED_NAME_COL, variant.patterns)
    )
    if not variant.url_fragment:
        return matches_name
    return matches_name & F.lower(null_to_empty("target_url")).contains(
        variant.url_fragment
    )


@lru_cache
def _matched_step_mask(funnel: Funnel) -> Column:
    # A later page can have the same name as the entry page, so disambiguate them by URL.
    matches_later_step_by_url = any_of(
        _matches_variant(v)
        for step in funnel.steps[1:]
        for v in step.variants
        if v.url_fragment
    )
    mask = F.lit(0).cast("long")
    for step in funnel.steps:
        matches_step = any_of(_matches_variant(variant) for variant in step.variants)
        if funnel.bit(step) == ENTRY_BIT:
            matches_step = matches_step & ~matches_later_step_by_url
        mask = mask.bitwiseOR(F.when(matches_step, funnel.bit(step)).otherwise(0))
    return mask


def has_any_step(step_mask: ColumnOrName, bits: int | Column) -> Column:
    """Return true when ``step_mask`` has any of ``bits`` set."""
    return as_column(step_mask).bitwiseAND(bits) != 0


@lru_cache
def step_names(funnel: Funnel) -> dict[str, Column]:
    """Return expressions that look up ``step_label`` and ``pagina`` by the row's ``step_index``."""
    return {
        "step_label": lookup_text(
            "step_index", {step.index: step.label for step in funnel.steps}
        ),
        "pagina": lookup_text(
            "step_index", {step.index: step.pagina for step in funnel.steps}
        ),
    }


def with_step_mask(actions: DataFrame, funnel: Funnel) -> DataFrame:
    """Add ``steps``, a bitmask of the steps that each row matches by name and URL; 0 means no match."""
    normalized = conform_actions(actions).withColumn(
        _NORMALIZED_NAME_COL, folded("action_name")
    )
    matched = normalized.withColumn("steps", _matched_step_mask(funnel)).drop(
        _NORMALIZED_NAME_COL
    )
    return matched.withColumn("steps", with_pushdown_barrier(F.col("steps")))


def filter_funnel_actions(raw: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the rows that match at least one step, with their ``steps`` bitmask."""
    return with_step_mask(raw, funnel).filter("steps != 0")


def explode_steps(
    actions: DataFrame, funnel: Funnel, mask_col: str = "steps"
) -> DataFrame:
    """Explode the bitmask in ``mask_col`` into one row per action and ``step_index``, and drop the mask."""
    step_indexes_sql = ", ".join(
        f"if(({mask_col} & {funnel.bit(step)}) != 0, {step.index}, null)"
        for step in funnel.steps
    )
    exploded = actions.withColumn(
        "step_index", F.expr(f"explode(cast(array({step_indexes_sql}) AS array<int>))")
    )
    return exploded.filter(F.isnotnull("step_index")).drop(mask_col)


def match_steps(raw: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per normalized action and matched ``step_index``, with the first matching variant's ``entry_no``."""
    actions = normalize_timed_actions(
        filter_funnel_actions(raw, funnel), funnel.zone, ["steps"]
    )
    matches = explode_steps(
        actions.withColumn(_NORMALIZED_NAME_COL, folded("action_name")), funnel
    )
    entry_no_candidates = [
        F.when(
            (F.col("step_index") == step.index) & _matches_variant(variant),
            variant.entry_no,
        )
        for step in funnel.steps
        for variant in step.variants
    ]
    return matches.withColumn(
        "entry_no", F.coalesce(*entry_no_candidates, F.lit(None)).cast("long")
    ).drop(_NORMALIZED_NAME_COL)
