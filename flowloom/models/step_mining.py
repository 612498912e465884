"""Infer a step catalogue from raw action sequences, for a site that does not have one yet.

Action keys are grouped by path prefix into *families*, at the depth where session counts indicate separate stages.
Each family is linked to the page from which most of its sessions first reach it, and the entry is the page with the
most linked steps per session. The funnel's steps are the families that sessions rarely reach without loading the
entry first. All ratios are computed over the relevant sessions only, so unrelated site traffic has no effect. The
result is a draft for manual review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.text import LOAD_PREFIXES, folded
from flowloom.operators.actions import clean_actions
from flowloom.operators.components import connected_components
from flowloom.operators.ordered import (
    frame_through_current,
    with_group_min,
    with_lag,
    with_running_total,
)
from flowloom.operators.sessions import find_heavy_sessions
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import checkpoint_eagerly

PAGE_LOAD_PREFIX = LOAD_PREFIXES[0]

# Sibling paths that each get at least this share of their parent's sessions are separate stages, not options of one step.
_STAGE_SHARE = 0.45

# Additive smoothing: score each entry with this many extra empty sessions, so one long session cannot define a funnel.
_IDLE_SESSIONS = 20


def _is_page_load(column: str) -> Column:
    return F.col(column).startswith(PAGE_LOAD_PREFIX)


def _first_visits(raw: DataFrame) -> DataFrame:
    """Return the first visit time per session and ``name``: the action key, or a page load's name and URL stage."""
    stage = F.nullif(
        F.regexp_extract(F.lower("target_url"), r"[?&]([a-z_]+=[a-z_-]+)\z", 1),
        F.lit(""),
    )
    page = F.concat_ws("?", F.concat(F.lit(PAGE_LOAD_PREFIX), "action_key"), stage)
    name = (
        F.when(folded("action_name").startswith(PAGE_LOAD_PREFIX), page)
        .otherwise(F.col("action_key"))
        .alias("name")
    )
    actions = (
        clean_actions(raw)
        .dropna(subset=["session_id", "start_time"])
        .filter(F.col("action_key") != "")
    )
    return actions.groupBy("session_id", name).agg(
        F.min("start_time").alias("first_at")
    )


def _explode_path_prefixes(df: DataFrame) -> DataFrame:
    """Explode the path in ``name`` into one row per prefix (``branch``), with its parent prefix (``stem``)."""
    with_depth = df.filter(~_is_page_load("name")).selectExpr(
        "*", "explode(sequence(1, size(split(name, '/')))) AS depth"
    )
    prefix_exprs = (
        "substring_index(name, '/', depth) AS branch",
        "substring_index(name, '/', depth - 1) AS stem",
    )
    return with_depth.selectExpr("*", *prefix_exprs)


def _first_visits_by_family(visits: DataFrame) -> DataFrame:
    """Return the first visit time per session and ``family``: a key truncated at its deepest split into stages."""
    prefix_counts = (
        _explode_path_prefixes(visits)
        .groupBy("branch", "stem", "depth")
        .agg(F.count_distinct("session_id").alias("n"))
    )
    parent_counts = prefix_counts.select(
        F.col("branch").alias("stem"), F.col("n").alias("stem_n")
    )
    split_points = (
        prefix_counts.filter("depth > 1")
        .join(parent_counts, "stem")
        .filter(F.col("n") >= _STAGE_SHARE * F.col("stem_n"))
        .groupBy(F.col("stem").alias("branch"))
        .agg(
            ((F.count("*") > 1) | F.bool_or(F.col("n") == F.col("stem_n"))).alias(
                "parts"
            )
        )
        .filter("parts")
    )
    # Stages may be nested under a prefix dominated by unrelated traffic, so use the deepest split point.
    paths = _explode_path_prefixes(visits.select("name").distinct()).join(
        split_points, "branch", "left"
    )
    depth = F.greatest(F.max(F.when(F.col("parts"), F.col("depth"))), F.lit(1)) + 1
    families = paths.groupBy("name").agg(
        F.call_function("substring_index", "name", F.lit("/"), depth).alias("family")
    )
    joined = HeavyKeys.find(visits, "name").join(visits, families, ["name"], "left")
    return joined.groupBy(
        "session_id", F.coalesce("family", "name").alias("family")
    ).agg(F.min("first_at").alias("at"))


def _infer_entry_step(
    visits: DataFrame, support: DataFrame, heavy_sessions: HeavyKeys
) -> str | None:
    session_keys = ["session_id"]
    is_load = _is_page_load("family")
    order_by = ["at", ~is_load, "family"]
    numbered = with_running_total(
        heavy_sessions.sliced(visits, "at"),
        session_keys,
        order_by,
        "loads",
        is_load.cast("int"),
    )
    with_page = with_group_min(
        numbered, [*session_keys, "loads"], page=F.when(is_load, F.col("family"))
    )
    edges = (
        with_lag(with_page, session_keys, order_by, "reached_from", "page")
        .filter(F.isnotnull("reached_from"))
        .groupBy("family", "reached_from")
        .count()
        .join(support, "family")
        .filter(2 * F.col("count") > F.col("support"))
        .select(
            *alias_columns(
                node=F.greatest("family", "reached_from"),
                parent=F.least("family", "reached_from"),
            )
        )
    )
    components = support.join(
        connected_components(edges).withColumnRenamed("node", "family"),
        "family",
        "left",
    )
    timestamp_sums = (
        visits.filter(is_load)
        .groupBy("family")
        .agg(F.sum(F.col("at").cast("decimal(38,0)")).alias("lateness"))
    )
    # Among pages loaded by exactly the same sessions, the one loaded first is the root.
    root = F.min(
        F.when(
            is_load,
            F.struct(
                (-F.col("support")).alias("rank"), "lateness", "family", "support"
            ),
        )
    )
    best = (
        components.join(timestamp_sums, "family", "left")
        .groupBy(F.coalesce("parent", "family"))
        .agg(
            *alias_columns(
                entry=root["family"],
                steps=F.sum("support") / (root["support"] + _IDLE_SESSIONS),
            )
        )
        .orderBy(F.desc("steps"), "entry")
        .first()
    )
    return best and best.entry


def suggest_funnel_steps(
    raw: DataFrame,
    min_reach: float = 0.1,
    min_dependence: float = 0.7,
    entry: str | None = None,
) -> DataFrame:
    """Return a step catalogue in ``load_funnel`` format, with each step's ``sessions`` and ``reach_rate``.

    A step must follow the entry in at least ``min_reach`` of the entry's sessions and ``min_dependence`` of its own.
    Steps are ordered by when sessions first reach them. ``entry`` names the entry's page load, if known.
    """
    visits = checkpoint_eagerly(
        _first_visits_by_family(checkpoint_eagerly(_first_visits(raw)))
    )
    support = visits.groupBy("family").agg(F.count("*").alias("support"))
    heavy_sessions = find_heavy_sessions(visits)
    is_entry = F.col("family") == (
        entry or _infer_entry_step(visits, support, heavy_sessions)
    )
    entry_visits = visits.filter(is_entry).select(
        "session_id", F.col("at").alias("entered_at")
    )
    visits_since_entry = heavy_sessions.join(
        visits, entry_visits, ["session_id"]
    ).filter(F.col("at") >= F.col("entered_at"))
    steps = (
        visits_since_entry.groupBy("family")
        .count()
        .join(support, "family")
        .filter(
            F.col("count")
            >= F.greatest(
                min_dependence * F.col("support"),
                F.lit(min_reach * entry_visits.count()),
            )
        )
    )

    # From here on each session has at most one row per step.
    visit_rank = F.row_number().over(
        Window.partitionBy("session_id").orderBy(~is_entry, "at", "family")
    )
    # Sessions that resume an attempt reach late steps early and bias the mean, so it only breaks ties on the median.
    step_stats = (
        HeavyKeys.find(visits, "family")
        .join(visits_since_entry, steps, ["family"], "left_semi")
        .withColumn("turn", visit_rank)
        .groupBy("family")
        .agg(
            *alias_columns(
                sessions=F.count("*"),
                typical_turn=F.struct(F.median("turn"), F.avg("turn")),
            )
        )
    )
    step_window = Window.orderBy("typical_turn", "family")
    is_load = _is_page_load("family")
    step_number = F.row_number().over(step_window)
    step_name = F.regexp_extract("family", r"([^/=]*)\z", 1)
    family_parts = F.split("family", r"\?")
    page = F.last(
        F.when(is_load, F.replace("family", F.lit(PAGE_LOAD_PREFIX))), ignorenulls=True
    ).over(frame_through_current(step_window))
    return step_stats.select(
        *alias_columns(
            entry_no=step_number.cast("long"),
            step_index=step_number,
            pagina=page,
            step_label=F.concat_ws(
                " ", step_number.cast("string"), F.initcap(step_name)
            ),
            patterns=F.slice(family_parts, 1, 1),
            target_url=F.get(family_parts, 1),
            match_exact=is_load,
            can_repeat=F.lit(True),
            sessions=F.col("sessions"),
            reach_rate=F.col("sessions") / F.first("sessions").over(step_window),
        )
    )
