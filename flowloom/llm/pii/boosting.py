"""Gradient-boosted trees trained on a small dataset and compiled to a single SQL expression for scoring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPLITS_PER_FEATURE = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    train_mask: np.ndarray,
    trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> tuple[str, np.ndarray]:
    """Fit trees to the rows in ``train_mask`` by Newton boosting on the logistic loss.

    Returns a SQL expression that sums the trees over the named integer columns, and the margins of all rows.
    """
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    splits = [
        (feature_idx, threshold)
        for feature_idx, values in enumerate(features.T)
        for threshold in np.unique(np.quantile(values, quantiles, method="lower"))[:-1]
    ]
    goes_left = (
        np.array(
            [features[:, feature_idx] <= threshold for feature_idx, threshold in splits]
        )
        .reshape(-1, len(labels))
        .T
    )
    margins = np.zeros(len(labels))

    def grow_tree(rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int) -> str:
        gradient, hessian = totals = grad_hess[:, rows].sum(axis=1)
        if remaining_depth and splits:
            left_sums = grad_hess[:, rows] @ goes_left[rows]
            gains = sum(
                side[0] ** 2 / (side[1] + _L2_PENALTY)
                for side in (left_sums, totals[:, None] - left_sums)
            )
            best_split = gains.argmax()
            if gains[best_split] > gradient**2 / (hessian + _L2_PENALTY) + 0.1:
                (feature_idx, threshold), is_left = (
                    splits[best_split],
                    goes_left[rows, best_split],
                )
                left_sql, right_sql = (
                    grow_tree(rows[mask], grad_hess, remaining_depth - 1)
                    for mask in (is_left, ~is_left)
                )
                return f"if(`{feature_names[feature_idx]}` <= {threshold}, {left_sql}, {right_sql})"
        leaf_value = round(learning_rate * gradient / (hessian + _L2_PENALTY), 4)
        margins[rows] += leaf_value
        return f"{leaf_value}D"

    tree_exprs = []
    for _ in range(trees):
        probs = sigmoid(margins)
        tree_exprs.append(
            grow_tree(
                np.arange(len(labels)),
                np.array([labels - probs, probs * (1 - probs)]) * train_mask,
                max_depth,
            )
        )
    return " + ".join(tree_exprs), margins


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds by Platt scaling (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(2)
        weights += np.linalg.solve(
            hessian,
            design_matrix.T @ (targets - probs) - _L2_PENALTY * (weights - [1, 0]),
        )
    return float(weights[0]), float(weights[1])
