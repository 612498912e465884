"""Absorption probabilities for a Markov chain with two absorbing states, *won* and *lost*.

Solves the sparse linear system ``x = b + P x``. Each iteration joins the transitions with the current values once.
The next values are the combination of recent iterates that minimises the residual (Anderson acceleration), so only
a small matrix of dot products is collected to the driver. The same method is used for chains of any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import null_to_zero, sum_or_zero
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly

TOLERANCE = 1e-12
MAX_ITERATIONS = 1000

_UNKNOWNS = ("won", "moves")
_ANDERSON_DEPTH = 16


class NotConvergedError(ArithmeticError):
    """Raised when the solver does not converge within the iteration limit."""


def _build_equations(
    transitions: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the states with their constant terms, and the edges with their transition probability (``share``).

    Self-loops are eliminated algebraically. A state with a single successor stores it in ``next_state``.
    """
    n = F.col("n")
    changes_state = F.col("next_state") != F.col("state")
    outgoing_count = sum_or_zero(F.when(F.coalesce(changes_state, F.lit(True)), n))
    terms = alias_columns(
        visits=F.sum(n),
        leaving=outgoing_count,
        won=sum_or_zero(F.when(F.isnull("next_state") & F.col("wins"), n))
        / outgoing_count,
        moves=F.sum(n) / outgoing_count,
        next_state=F.when(
            F.count_if(changes_state) == 1,
            F.max(F.when(changes_state, F.col("next_state"))),
        ),
        share=sum_or_zero(F.when(changes_state, n)) / outgoing_count,
    )
    states = _compress_chains(
        scratch.keep(transitions.groupBy("state").agg(*terms), "states"), scratch
    )
    branching_states = states.filter(F.isnull("next_state")).select("state", "leaving")
    branch_transitions = HeavyKeys.find(transitions, "state").join(
        transitions.filter(changes_state), branching_states, ["state"]
    )
    edges = branch_transitions.select(
        "state", "next_state", (n / F.col("leaving")).alias("share")
    )
    edges = edges.unionByName(
        states.filter(F.isnotnull("next_state")).select(edges.columns)
    )
    return states.select("state", "visits", *_UNKNOWNS), scratch.keep(edges, "links")


def _compress_chains(states: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Compress chains of single-successor states by pointer jumping, to avoid one solver iteration per state."""
    for iteration in range(64):
        successors = states.filter(F.isnotnull("next_state") & (F.col("share") > 0))
        successors = successors.select(
            F.col("state").alias("next_state"), F.struct("*").alias("ahead")
        )
        joined = states.join(successors, "next_state", "left")
        observation = Observation()
        terms = {
            name: F.col(name) + F.col("share") * null_to_zero(f"ahead.{name}")
            for name in _UNKNOWNS
        }
        edge_updates = {
            "next_state": F.coalesce("ahead.next_state", "next_state"),
            "share": F.col("share") * F.coalesce("ahead.share", F.lit(1)),
        }
        compressed = joined.withColumns(terms | edge_updates).observe(
            observation, F.count("ahead").alias("states")
        )
        states = scratch.keep(compressed.drop("ahead"), f"stride-{iteration}")
        if not observation.get["states"]:
            break
    return states


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimise the combined residual norm, given the residuals' Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return np.eye(len(norms))[norms.argmin()].tolist()
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms)), 1 / norms
        )
        / norms
    )
    return (weights / weights.sum()).tolist()


def _combine_iterates(name: str, weights: list[float]) -> Column:
    weights_sql = ", ".join(f"{weight!r}D" for weight in weights)
    return F.expr(
        f"aggregate(zip_with({name}_images, array({weights_sql}), (x, w) -> nvl(x * w, 0)), 0D, (a, b) -> a + b)"
    )


def _progress(name: str) -> list[Column]:
    """Build aggregates for the maximum relative residual and the latest residual's dot products with stored ones."""
    dot_products = (
        f"sum(visits * {name}_residuals[0] * get({name}_residuals, {lag}))"
        for lag in range(_ANDERSON_DEPTH)
    )
    return [
        F.expr(
            f"nvl(max(abs({name}_residuals[0]) / greatest(abs({name}_images[0]), 1)), 0) AS {name}_error"
        ),
        F.expr(f"array_compact(array({', '.join(dot_products)})) AS {name}_products"),
    ]


def solve_absorbing_chain(
    transitions: DataFrame,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each state's ``visits``, win probability (``won``) and expected steps to absorption (``moves``).

    ``transitions`` has one row per ``state``, ``next_state`` and ``wins``, with its count ``n``. A null ``next_state``
    marks absorption, which must be reachable from every state. Raises ``NotConvergedError`` unless both equations of
    every state hold within ``tolerance`` after at most ``max_passes`` iterations.
    """
    with ScratchDirectory(transitions.sparkSession, "absorption") as scratch:
        states, edges = _build_equations(scratch.keep(transitions, "moves"), scratch)
        heavy_targets = HeavyKeys.find(edges, "next_state")
        for name in _UNKNOWNS:
            states = states.withColumns(
                {
                    f"{name}_images": F.array(name),
                    f"{name}_residuals": F.expr("array(0D)"),
                }
            )
        weights = dict.fromkeys(_UNKNOWNS, [1.0])
        gram_matrices = dict.fromkeys(_UNKNOWNS, np.zeros((0, 0)))
        for iteration in range(max_passes):
            values = states.withColumns(
                {
                    f"{name}_value": _combine_iterates(name, weights[name])
                    for name in _UNKNOWNS
                }
            )
            targets = values.select(
                F.col("state").alias("next_state"),
                *(f"{name}_value" for name in _UNKNOWNS),
            )
            sum_exprs = [
                F.expr(f"sum(share * {name}_value) AS {name}_pulled")
                for name in _UNKNOWNS
            ]
            weighted_sums = (
                heavy_targets.join(edges, targets, ["next_state"])
                .groupBy("state")
                .agg(*sum_exprs)
            )
            history_size, updates = min(iteration, _ANDERSON_DEPTH - 1), {}
            for name in _UNKNOWNS:
                iterate_sql = f"{name} + nvl({name}_pulled, 0)"
                for history_col, latest_sql in (
                    (f"{name}_images", iterate_sql),
                    (f"{name}_residuals", f"{iterate_sql} - {name}_value"),
                ):
                    updates[history_col] = F.expr(
                        f"concat(array({latest_sql}), slice({history_col}, 1, {history_size}))"
                    )
            observation = Observation()
            updated = (
                values.join(weighted_sums, "state", "left")
                .withColumns(updates)
                .select(states.columns)
            )
            states = scratch.keep(
                updated.observe(observation, *_progress("won"), *_progress("moves")),
                f"pass-{iteration}",
            )
            scratch.remove(scratch.path(f"pass-{iteration - 1}"))

            metrics = observation.get
            if all(metrics[f"{name}_error"] <= tolerance for name in _UNKNOWNS):
                solution_exprs = (
                    "least(greatest(won_images[0], 0), 1) AS won",
                    "greatest(moves_images[0], 1) AS moves",
                )
                return checkpoint_eagerly(
                    states.selectExpr("state", "visits", *solution_exprs)
                )
            for name in _UNKNOWNS:
                gram_matrices[name] = np.pad(
                    gram_matrices[name][:history_size, :history_size], (1, 0)
                )
                gram_matrices[name][0] = gram_matrices[name][:, 0] = metrics[
                    f"{name}_products"
                ]
                weights[name] = _solve_mixing_weights(gram_matrices[name])
    raise NotConvergedError(
        f"the walk's equations do not hold within {tolerance} after {max_passes} passes"
    )
