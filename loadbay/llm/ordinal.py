"""Ordinal regression using the cumulative logit model (McCullagh, 1980).

A single weight vector gives each example a latent score, and ordered thresholds split the scores
into grades: P(grade > k) = sigmoid(score - threshold[k]).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000
TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X @ weights``, where ``weights`` has one element per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return ``X.T @ vector``, where ``vector`` has one element per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_logit(
    features: SparseRows, grades: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by penalised maximum likelihood.

    ``grades`` must cover at least two classes, numbered from 0 with none missing. The parameter
    vector holds the weights, the first threshold, and the log of each gap between thresholds.
    This parameterisation keeps the thresholds ordered.
    """
    num_features = features.shape[1]
    counts = np.bincount(grades)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(params[num_features + 1 :])
        return params[:num_features], np.cumsum([params[num_features], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = features.times(weights)
        logit_above = scores - cutpoints[grades + 1]
        logit_below = cutpoints[grades] - scores
        gap_factors = -np.expm1(-gaps)
        loss = np.logaddexp(0, logit_above).sum() + np.logaddexp(0, logit_below).sum()
        loss += weights @ (lasso + ridge / 2 * weights) - counts[1:-1] @ np.log(
            gap_factors
        )
        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        weight_grad = (
            features.transposed_times(p_above - p_below) + lasso + ridge * weights
        )
        threshold_grad = (
            np.bincount(grades, p_below)[1:] - np.bincount(grades, p_above)[:-1]
        )
        shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad = shift_grad[1:] - counts[1:-1] * np.exp(-gaps) / gap_factors
        return loss, np.concatenate((weight_grad, shift_grad[:1], gap_grad * gaps))

    cumulative_counts = np.cumsum(counts)[:-1]
    log_odds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    x0 = np.concatenate(
        (np.zeros(num_features), log_odds[:1], np.log(np.diff(log_odds)))
    )
    curvature = features.transposed_times(features.times(np.ones(num_features))) + ridge
    scales = 1 / np.concatenate((curvature, np.full(len(log_odds), float(len(grades)))))
    lower_bounds = np.concatenate(
        (np.zeros(num_features), np.full(len(log_odds), -np.inf))
    )
    return unpack(_minimise(objective, x0, scales, lower_bounds))[:2]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    scales: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with backtracking line search and restarts."""
    best = x0
    lookahead = x0
    best_loss = np.inf
    step = 1.0
    momentum_steps = 0
    for _ in range(MAX_ITERATIONS):
        lookahead_loss, gradient = objective(lookahead)
        while True:
            trial = np.maximum(lookahead - step * scales * gradient, lower_bounds)
            delta = trial - lookahead
            loss = objective(trial)[0]
            loss_bound = lookahead_loss + delta @ (
                gradient + delta / (2 * step * scales)
            )
            if loss <= loss_bound + TOLERANCE:
                break
            step /= 2
        if loss > best_loss:
            lookahead, momentum_steps = best, 0
            continue
        if momentum_steps > 10 and best_loss - loss < TOLERANCE * loss:
            return trial
        momentum_steps += 1
        best, lookahead = trial, trial + (momentum_steps - 1) / (momentum_steps + 2) * (
            trial - best
        )
        best_loss, step = loss, step * 1.1
    return best


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
