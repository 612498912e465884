"""Tests for action normalisation, step matching, flow segmentation and flow metrics."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flowloom import (
    Funnel,
    Step,
    Variant,
    assign_steps,
    load_funnel,
    normalize_actions,
    reconstruct_flows,
)
from flowloom.operators.actions import MissingColumnsError, merge_chunks
from flowloom.operators.flows import FLOW_COLUMNS, build_flows, step_dwell
from flowloom.operators.occurrences import flow_occurrences
from flowloom.operators.reconstruction import match_flows
from flowloom.operators.sequential import (
    SequentialMatcher,
    MatchDecision,
    strict_order_rule,
)
from flowloom.operators.skew import SLICE_COL
from flowloom.schemas import CATEGORY_KEYWORDS, FUNNEL_STEPS
from flowloom.sources.tables import create_local_df
from tests import brute_force
from tests.builders import (
    ACCOUNT,
    DAY,
    DETAILS,
    ENTRY,
    QUOTE,
    SAVE,
    SHOP_FUNNEL,
    SIGN,
    make_action,
    make_df,
    generate_edge_case_actions,
    make_worked_example,
)
from tests.comparing import assert_same_rows, collect_dicts

# The entry step is non-repeatable. Some actions match two non-repeatable steps, or one repeatable and one non-repeatable.
STRICT_SHOP_FUNNEL = replace(
    SHOP_FUNNEL,
    steps=(
        *(replace(step, can_repeat=step.index in (2, 3)) for step in SHOP_FUNNEL.steps),
        Step(
            70,
            "Extra",
            "Extra",
            (Variant(("/details", SAVE, SIGN, ENTRY.lower()), False),),
            can_repeat=False,
        ),
    ),
)


def test_worked_example(either_spark):
    tables = reconstruct_flows(
        make_df(either_spark, make_worked_example()), SHOP_FUNNEL
    )
    first, second = sorted(tables.flows.collect())
    assert [first[name] for name in FLOW_COLUMNS] == [
        *(
            "ann_b_20260721_1",
            "ann_b",
            DAY,
            ["s1", "s2"],
            "s1",
            6,
            4,
            61.5,
            14.5,
            47.0,
            7,
            6,
        ),
        *(True, False, 2, 2, 4, True, "product_a"),
    ]
    assert first.salva == (24.0, 6.0, 18.0, 1.0, 1.5, 3.5, 2)
    assert first.stampa == (1.5, 2.0, 0.0, 1.0, 0.5, 0.5, 1)
    assert first.firma is None
    assert (
        second.n_actions,
        second.duration_s,
        second.abandoned,
        second.categorie_beni,
    ) == (1, 1.0, True, "Altro")
    dwell_rows = (
        step_dwell(tables.matched_actions)
        .filter("flusso_number = 1")
        .orderBy("step_index")
        .collect()
    )
    assert [row.wait_to_next_step_s for row in dwell_rows] == [
        8.0,
        9.0,
        -3.0,
        17.0,
        16.0,
        None,
    ]


@pytest.mark.parametrize(
    "funnel", [SHOP_FUNNEL, STRICT_SHOP_FUNNEL], ids=["usual", "strict"]
)
@pytest.mark.parametrize("across_days", [False, True])
def test_assignments_match_brute_force(any_spark, funnel, across_days):
    rows = generate_edge_case_actions(seed=across_days + len(funnel.steps))
    actual_df = assign_steps(
        make_df(any_spark, rows).repartition(5), funnel, across_days=across_days
    )
    assert_same_rows(
        actual_df.select(*brute_force.ASSIGNMENT_COLUMNS),
        brute_force.assignments(rows, funnel, across_days),
    )


@pytest.mark.parametrize("pace_ms", [1000, 0], ids=["busy user", "stuck clock"])
def test_skewed_user_with_one_long_flow_is_split_across_tasks(slicing_spark, pace_ms):
    rows = [
        make_action(ENTRY, -1),
        *(make_action(DETAILS, n * pace_ms, session_id=f"s{n}") for n in range(600)),
    ]
    assignments_df = assign_steps(make_df(slicing_spark, rows), SHOP_FUNNEL)
    slice_stats = (
        assignments_df.groupBy(SLICE_COL)
        .agg(F.count("*"), F.max("action_no"))
        .collect()
    )
    assert (
        max(size for _, size, _ in slice_stats) < 200
        and max(max_action_no for _, _, max_action_no in slice_stats) == 601
    )


@pytest.mark.parametrize(
    "rule", [None, strict_order_rule(SHOP_FUNNEL)], ids=["built in", "own matcher"]
)
def test_session_with_identical_timestamps_is_split_across_tasks(
    spark, slicing_spark, rule
):
    rows = [
        make_action(ENTRY, -1),
        *(make_action([DETAILS, DETAILS, QUOTE][n % 3], 0, n) for n in range(600)),
        make_action(SAVE, 5),
    ]
    rows += [
        make_action(ACCOUNT, 0, session_id=None),
        make_action(DETAILS, 0, session_id="s2"),
    ]
    matcher = rule and SequentialMatcher(SHOP_FUNNEL, rule)
    unsliced_df, sliced_df = (
        match_flows(make_df(session, rows), SHOP_FUNNEL, matcher)
        for session in (spark, slicing_spark)
    )
    expected = (
        brute_force.assign_flows_by_rule(rows, SHOP_FUNNEL, rule, None)
        if rule
        else brute_force.assignments(rows, SHOP_FUNNEL)
    )
    assert_same_rows(sliced_df.select(*brute_force.ASSIGNMENT_COLUMNS), expected)
    assert (
        max(
            size
            for _, size in sliced_df.groupBy(SLICE_COL)
            .agg(F.count_distinct("action_no"))
            .collect()
        )
        < 200
    )
    assert_same_rows(flow_occurrences(sliced_df), flow_occurrences(unsliced_df))
    assert (
        build_flows(sliced_df, SHOP_FUNNEL).collect()
        == build_flows(unsliced_df, SHOP_FUNNEL).collect()
    )


def test_non_repeatable_steps_are_assigned_once_per_flow_across_slices(splitting_spark):
    names = [
        ENTRY,
        ENTRY,
        ENTRY,
        SAVE,
        DETAILS,
        SAVE,
        SIGN,
        SAVE,
        SIGN,
        DETAILS,
        ENTRY,
        SAVE,
    ]
    rows = [make_action(name, 15_000 * index) for index, name in enumerate(names)] * 2
    actual_df = assign_steps(make_df(splitting_spark, rows), SHOP_FUNNEL)
    assert_same_rows(
        actual_df.select(*brute_force.ASSIGNMENT_COLUMNS),
        brute_force.assignments(rows, SHOP_FUNNEL),
    )


def every_third_match_opens(count: int, step: int) -> tuple[int, MatchDecision]:
    """Open a flow on every third match, even mid-action. The state always depends on the full match history."""
    return (count + 1) % 3, (
        MatchDecision.OPEN
        if count == 2
        else MatchDecision.IGNORE if step == 6 else MatchDecision.ASSIGN
    )


@pytest.mark.parametrize(
    ("rule", "initial"),
    [(strict_order_rule(SHOP_FUNNEL), None), (every_third_match_opens, 0)],
)
def test_sequential_matcher_matches_brute_force(either_spark, rule, initial):
    rows = generate_edge_case_actions(seed=5)
    tables = reconstruct_flows(
        make_df(either_spark, rows),
        SHOP_FUNNEL,
        matcher=SequentialMatcher(SHOP_FUNNEL, rule, initial),
    )
    expected = brute_force.assign_flows_by_rule(rows, SHOP_FUNNEL, rule, initial)
    assert_same_rows(
        tables.matched_actions.select(*brute_force.ASSIGNMENT_COLUMNS), expected
    )


def test_flow_tables_join_on_action_id(spark):
    tables = reconstruct_flows(make_df(spark, make_worked_example()), SHOP_FUNNEL)
    unassigned_df = tables.actions.join(tables.assignments, "action_id", "left_anti")
    assert [row.action_name for row in unassigned_df.collect()] == [SAVE]
    assert (
        tables.matched_actions.join(tables.actions, ["action_id", "start_time"]).count()
        == 7
    )


def test_rejects_assignment_with_unknown_action_id(spark):
    def assign_unknown_action_id(actions_df):
        constants = dict.fromkeys(
            ["flusso_number", "action_no", "step_index"], F.lit(1)
        )
        return None, actions_df.withColumns(constants | {"action_id": F.lit(b"\x07")})

    with pytest.raises(PySparkException, match="unknown action_id 07"):
        match_flows(
            make_df(spark, make_worked_example()), SHOP_FUNNEL, assign_unknown_action_id
        ).count()


def test_rejects_rule_with_unbounded_state_space(spark):
    matcher = SequentialMatcher(
        SHOP_FUNNEL, lambda count, step: (count + 1, MatchDecision.OPEN), 0
    )
    with pytest.raises(ValueError, match="states"):
        reconstruct_flows(make_df(spark, []), SHOP_FUNNEL, matcher=matcher)


def test_custom_matcher_can_set_pages_and_categories(spark):
    def assign_all_to_save_step(actions_df):
        constants = {
            "flusso_number": 1,
            "step_index": 6,
            "step_label": "Mine",
            "pagina": " ",
            "categorie_beni": "x,y",
        }
        assignments_df = actions_df.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        return assignments_df.limit(0), assignments_df.withColumn(
            "action_no", (F.col("start_time") % 1_000_000).cast("int")
        )

    tables = reconstruct_flows(
        make_df(spark, make_worked_example()),
        SHOP_FUNNEL,
        matcher=assign_all_to_save_step,
    )
    (flow,) = tables.flows.collect()
    assert (flow.n_actions, flow.categorie_beni, flow.salva.action_count) == (
        7,
        "x,y",
        7,
    )
    assert tables.matched_actions.select(
        "step_label", "pagina"
    ).distinct().collect() == [("Mine", "Save")]


def test_flow_completes_when_save_step_is_skipped(spark):
    (flow,) = reconstruct_flows(
        make_df(spark, [make_action(ENTRY, 0), make_action(SIGN, 5000)]), SHOP_FUNNEL
    ).flows.collect()
    assert flow.completed and flow.firma and not flow.salva and not flow.stampa


def test_actions_with_same_session_and_timestamp_form_one_occurrence(spark):
    rows = [
        make_action(ENTRY, 0),
        make_action(ACCOUNT, 50, 7),
        make_action(DETAILS, 50, 9),
        make_action(ACCOUNT, 50, 3, session_id=None),
    ]
    occurrences_df = flow_occurrences(assign_steps(make_df(spark, rows), SHOP_FUNNEL))
    expected = [(1, "s1", 1, 1000, 1), (2, "s1", 2, 9, 2), (3, None, 4, 3, 1)]
    assert (
        sorted(
            occurrences_df.select(
                "seq", "session_id", "step_index", "duration", "n_assignments"
            ).collect()
        )
        == expected
    )


def test_normalize_actions_validates_and_coerces_columns(spark):
    raw_df = make_df(
        spark,
        [
            make_action(None, 0),
            make_action("", 0),
            make_action(ENTRY, 0, user_id="\t"),
            make_action(ENTRY, 0, user_id="\t"),
        ],
    )
    mistyped_df = raw_df.withColumns(
        {"duration": F.lit("abc"), "server_time": F.lit(12.7), "bounce": F.lit("YES")}
    )
    normalized_df = normalize_actions(mistyped_df.drop("apdex")).select(
        "action_name", "apdex", "duration", "server_time", "bounce"
    )
    assert normalized_df.collect() == [("", None, None, 12, True)] * 2
    observation = Observation()
    normalize_actions(raw_df, report=observation).collect()
    assert observation.get == {"untagged_actions": 1}
    with pytest.raises(MissingColumnsError, match="session_id, target_url"):
        normalize_actions(raw_df.drop("target_url", "session_id"))


def test_merge_chunks_unions_by_name_and_drops_only_exact_duplicates(spark):
    chunk_df = make_df(
        spark, [make_action(ENTRY, 0), make_action(SAVE, 1, apdex="SATISFIED")]
    )
    old_schema_df = chunk_df.select(*reversed(chunk_df.columns)).drop("apdex")
    assert merge_chunks(chunk_df, old_schema_df).count() == 3


@pytest.mark.parametrize(
    "funnel", [SHOP_FUNNEL, Funnel(steps=())], ids=["no actions", "no steps"]
)
def test_empty_input_or_funnel_returns_empty_tables(spark, funnel):
    tables = reconstruct_flows(
        make_df(spark, [] if funnel.steps else make_worked_example()), funnel
    )
    assert collect_dicts(tables.flows) == collect_dicts(tables.step_breakdown) == []


def test_load_funnel_normalizes_steps_and_keywords(spark):
    step_rows = [
        (3, 2, "Late", "Second way", ["/b"], "Stage=X", None, True),
        (1, 0, "Unused", "No patterns", [" ", None], None, True, True),
        (2, 2, "Page", "First way", [" /A ", "/a"], None, False, False),
    ]
    keywords_df = create_local_df(
        spark, [("goods", ["", None, "Sku"])], CATEGORY_KEYWORDS
    )
    funnel = load_funnel(create_local_df(spark, step_rows, FUNNEL_STEPS), keywords_df)
    variants = (
        Variant(("/a", "/a"), False, "", 2),
        Variant(("/b",), True, "stage=x", 3),
    )
    assert funnel == Funnel(
        (Step(2, "Page", "First way", variants, False),), {"goods": ("Sku",)}
    )
