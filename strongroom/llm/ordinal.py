"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All classes share one score, a weighted sum of the features. The probability of a label above
``k`` is ``sigmoid(score - thresholds[k])``, and the thresholds increase with ``k``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 250
STEP_SIZE = 0.15


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a label above each threshold, for each score."""
    return sigmoid(scores[:, None] - thresholds)


def loss_gradient(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    bound_grad = np.bincount(labels, prob_below + gap_term, len(bounds))
    bound_grad -= np.bincount(labels + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, bound_grad[1:-1]


def fit(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and thresholds. Every label from 0 to the maximum must occur.

    Weights have an L1 ``penalty`` and are non-negative, so a feature can only raise the prediction.
    Adam optimises the first threshold and the log of each gap, which keeps the thresholds ordered.
    """
    dim = features.shape[1]
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    if not len(label_cdf):
        return np.zeros(dim), label_cdf
    prior_logits = np.log(label_cdf / (1 - label_cdf))
    params = np.concatenate(
        [np.zeros(dim), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    weights = params[:dim]
    first_threshold = params[dim : dim + 1]
    log_gaps = params[dim + 1 :]
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)

    def get_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    for step in range(1, STEPS + 1):
        score_grad, thresh_grad = loss_gradient(
            features.scores(weights), get_thresholds(), labels
        )
        gap_grad = np.cumsum(thresh_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(log_gaps)]
        )
        grad = np.concatenate([features.column_sums(score_grad) + penalty, gap_grad])
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.02 * (grad**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.98**step)) + 1e-8)
        )
        params -= STEP_SIZE * (1 - step / STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, get_thresholds()
