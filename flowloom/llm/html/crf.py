"""A linear-chain conditional random field with two labels and up to 64 binary features (Lafferty et al., 2001).

With only two labels, each message passed along the chain is a scalar: the log odds of the positive label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flowloom.llm.arrays import ragged_indices

_NUM_FEATURES = 64


def _unpack_features(features: Sequence[int]) -> np.ndarray:
    return np.unpackbits(
        np.array(features, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _NUM_FEATURES)


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (neg_neg, neg_pos), (pos_neg, pos_pos) = transitions
    return np.logaddexp(neg_pos, log_odds + pos_pos) - np.logaddexp(
        neg_neg, log_odds + pos_neg
    )


@dataclass(frozen=True)
class ChainCrf:
    """Scores a label sequence as the feature ``weights`` of its positive items plus ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[int]) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to ``False``."""
        if not features:
            return []
        (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions.tolist()
        first_emission, *remaining_emissions = (
            _unpack_features(features) @ self.weights
        ).tolist()
        margins = [first_emission]
        for emission in remaining_emissions:
            margins.append(
                emission
                + max(neg_pos, margins[-1] + pos_pos)
                - max(neg_neg, margins[-1] + pos_neg)
            )
        labels = [margins.pop() > 0]
        for margin in reversed(margins):
            labels.append(
                margin + pos_pos > neg_pos if labels[-1] else margin + pos_neg > neg_neg
            )
        return labels[::-1]

    def expectations(
        self, feature_matrix: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on concatenated chains, returning positive marginals and expected transition counts."""
        emissions = feature_matrix @ self.weights
        positions = ragged_indices(lengths)[1]
        starts = np.flatnonzero(positions == 0)
        indices_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in indices_by_step:
            forward[indices] += _propagate_log_odds(
                forward[indices - 1], self.transitions
            )
        for indices in reversed(indices_by_step):
            backward[indices - 1] += _propagate_log_odds(
                backward[indices], self.transitions.T
            )
        next_idx = np.flatnonzero(positions)
        label_values = np.arange(2)
        prev_scores = np.outer(label_values, forward[next_idx - 1])
        next_scores = np.outer(label_values, backward[next_idx])
        pair_scores = self.transitions[:, :, None] + prev_scores[:, None] + next_scores
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        return np.exp(-np.logaddexp(0, emissions - forward - backward)), (
            pair_scores / pair_scores.sum(axis=(0, 1))
        ).sum(axis=2)


def fit_crf(
    features: Sequence[Sequence[int]],
    labels: Sequence[Sequence[bool]],
    num_steps: int = 120,
    l2_penalty: float = 0.1,
) -> ChainCrf:
    """Fit a CRF to non-empty chains by maximizing the L2-regularized conditional likelihood with full-batch Adam."""
    lengths = np.array([len(chain) for chain in features])
    feature_matrix = _unpack_features(np.concatenate(features)).astype(float)
    targets = np.concatenate(labels).astype(int)
    next_idx = np.flatnonzero(ragged_indices(lengths)[1])
    observed_transitions = np.bincount(
        2 * targets[next_idx - 1] + targets[next_idx], minlength=4
    )
    parameters, first_moment, second_moment = np.zeros((3, _NUM_FEATURES + 4))
    model = ChainCrf(
        parameters[:_NUM_FEATURES], parameters[_NUM_FEATURES:].reshape(2, 2)
    )
    for step in range(1, num_steps + 1):
        marginals, expected_transitions = model.expectations(feature_matrix, lengths)
        gradient = (
            np.append(
                (targets - marginals) @ feature_matrix,
                observed_transitions - expected_transitions.ravel(),
            )
            - l2_penalty * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            0.3
            * (1 - step / (num_steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return model
