"""Tests for connected components, user tag linking and completion probabilities against reference solutions."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from flowloom.analytics.navigation import (
    compute_completion_probability_by_action,
    link_user_tags,
    count_navigation_transitions,
)
from flowloom.operators.absorption import NotConvergedError, solve_absorbing_chain
from flowloom.operators.components import connected_components
from flowloom.queries.dataset import Dataset
from tests import brute_force
from tests.builders import SAVE, SHOP_FUNNEL, make_action, make_df


def test_connected_components_of_chain_star_and_clique(any_spark):
    nodes = random.Random(6).sample(range(-500, 500), 130)
    chain = nodes[:80]
    star = sorted(nodes[80:120])
    clique = nodes[120:]
    pairs = [*itertools.pairwise(chain), *((star[-1], leaf) for leaf in star[:-1])]
    pairs += 2 * list(itertools.combinations(clique, 2))
    edges_df = any_spark.createDataFrame(
        sorted((max(pair), min(pair)) for pair in pairs), "node long, parent long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_links_user_tags_in_long_chains_and_stars(either_spark):
    chain = [f"c{n:02}" for n in random.Random(7).sample(range(24), 24)]
    pairs = [
        (f"link{n}", tag)
        for n, edge in enumerate(itertools.pairwise(chain))
        for tag in edge
    ]
    pairs += [
        ("shared", tag)
        for tag in ["😀", "\N{FULLWIDTH TILDE}", *(f"é{n}" for n in range(8))]
    ]
    pairs += [
        (None, "alone"),
        (None, "c00"),
        ("shared", " "),
        ("link0", " "),
        ("own", "é3"),
    ]
    raw_df = make_df(
        either_spark,
        [
            make_action("x", 0, session_id=session, user_id=tag)
            for session, tag in pairs
        ],
    )
    groups = {row.user_id: row[1:] for row in link_user_tags(raw_df).collect()}
    assert groups.pop("alone") == ("alone", 1, 0)
    assert {groups.pop(tag) for tag in chain} == {("c00", 24, 23)}
    assert list(groups.values()) == [("é0", 10, 2)] * 10


def test_completion_probabilities_solve_empirical_markov_chain(either_spark):
    rng = random.Random(8)
    names = [f"/page{n}" for n in range(7)] * 6 + [SAVE] * 4
    walks = [rng.choices(names, k=rng.randrange(1, 9)) for _ in range(150)]
    walks += [
        ["/rare1", "/rare2", "/page0", "/rare3", SAVE],
        ["/stuck"] * 40,
        [SAVE, "/after"],
    ]
    rows = [
        make_action(name, 4000 * (index // 2), session_id=f"s{n}", duration=index)
        for n, walk in enumerate(walks)
        for index, name in enumerate(walk)
    ]

    actions_by_session = defaultdict(list)
    for row in brute_force.get_ordered_actions(rows):
        actions_by_session[row["session_id"]].append(row["action_name"])
    absorbed_walks = [
        [*walk[: walk.index(SAVE)], "won"] if SAVE in walk else [*walk, "lost"]
        for walk in actions_by_session.values()
    ]
    keys = sorted({key for walk in absorbed_walks for key in walk[:-1]})
    counts = np.zeros((len(keys), len(keys) + 2))
    columns = [*keys, "won", "lost"]
    for key, next_key in (
        transition for walk in absorbed_walks for transition in itertools.pairwise(walk)
    ):
        counts[keys.index(key), columns.index(next_key)] += 1
    visits = counts.sum(axis=1)
    solution = np.linalg.solve(
        np.diag(visits) - counts[:, :-2], np.column_stack([counts[:, -2], visits])
    )

    raw_df = make_df(either_spark, rows)
    actual = sorted(
        compute_completion_probability_by_action(raw_df, SHOP_FUNNEL).collect()
    )
    assert [row.action_key for row in actual] == keys
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        np.column_stack([visits, solution]),
        rtol=1e-9,
        atol=1e-10,
    )


def test_completion_probabilities_match_dense_solver_on_sample_data(spark, tables):
    dataset = Dataset(spark, tables("sf0.01"))
    transitions_df = count_navigation_transitions(dataset.raw, dataset.funnel)
    actual = sorted(solve_absorbing_chain(transitions_df).collect())
    state_index = {row.state: index for index, row in enumerate(actual)}
    coefficients = np.zeros((len(state_index), len(state_index)))
    rhs = np.zeros((len(state_index), 2))
    for state, next_state, is_success, n in transitions_df.collect():
        coefficients[state_index[state], state_index[state]] += n
        rhs[state_index[state]] += [n * is_success, n]
        if next_state is not None:
            coefficients[state_index[state], state_index[next_state]] -= n
    np.testing.assert_allclose(
        [row[2:] for row in actual],
        np.linalg.solve(coefficients, rhs),
        rtol=1e-9,
        atol=1e-10,
    )


def test_solver_converges_quickly_on_long_chain_and_raises_when_max_passes_exceeded(
    spark,
):
    chain = [(f"s{n}", f"s{n + 1}", False, 1) for n in range(300)] + [
        ("s300", None, True, 1)
    ]
    cycle = [
        ("a", "b", False, 5),
        ("a", "s0", False, 1),
        ("b", "a", False, 4),
        ("b", "s9", False, 1),
    ]
    schema = "state string, next_state string, wins boolean, n long"
    solution_df = solve_absorbing_chain(
        spark.createDataFrame(chain, schema), max_passes=3
    )
    assert solution_df.filter("state = 's0'").first()[2:] == pytest.approx((1, 301))
    with pytest.raises(NotConvergedError):
        solve_absorbing_chain(
            spark.createDataFrame(chain[-1:] + cycle, schema), max_passes=1
        )
    assert solve_absorbing_chain(spark.createDataFrame([], schema)).isEmpty()
