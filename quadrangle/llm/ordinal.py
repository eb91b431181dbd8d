"""Fit a cumulative-link (proportional odds) model to a bounded sample.

Follows McCullagh, "Regression models for ordinal data", 1980: the probability that an example exceeds
level ``k`` is ``sigmoid(weights . x - thresholds[k])``. All levels share the weights.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_MAX_STEPS = 10_000
_LBFGS_HISTORY_SIZE = 20


class TrainingExamples(NamedTuple):
    """A sparse feature matrix in COO format, with each row's zero-based level and sample weight (``importance``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    levels: np.ndarray
    importance: np.ndarray


class FitResult(NamedTuple):
    """Fitted parameters. ``pulls`` is the gradient of the log-likelihood with respect to each example's score."""

    weights: np.ndarray
    thresholds: np.ndarray
    pulls: np.ndarray


def fit_cumulative_link(
    examples: TrainingExamples,
    n_features: int,
    penalty: float,
    lasso: float | None = None,
) -> FitResult:
    """Fit the weights and ascending thresholds by maximum likelihood with a ridge (L2) ``penalty``.

    Setting ``lasso`` adds an L1 penalty and constrains the weights to be non-negative. A weight then stays zero unless
    its log-likelihood gradient exceeds ``lasso``. Requires at least two levels, and examples of every level.
    """
    rows, columns, values, levels, sample_weight = examples
    n_levels = levels.max() + 1

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weights, thresholds = np.split(parameters, [n_features])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, parameters, sample_weight
        scores = np.bincount(rows, values * weights[columns], len(levels))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores

        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
        log_cdf_upper = -np.logaddexp(0, -upper)
        log_sf_lower = -np.logaddexp(0, lower)
        gap = -np.expm1(lower - upper)
        regularization = weights @ (penalty / 2 * weights + (lasso or 0))
        loss = regularization - sample_weight @ (
            log_cdf_upper + log_sf_lower + np.log(gap)
        )
        d_upper = sample_weight * (np.exp(log_cdf_upper) - 1 / gap)
        d_lower = sample_weight * (1 / gap - np.exp(log_sf_lower))
        score_grads = d_upper + d_lower
        d_weights = (
            penalty * weights
            + (lasso or 0)
            - np.bincount(columns, values * score_grads[rows], n_features)
        )
        d_thresholds = (
            np.bincount(levels, d_upper, n_levels)[:-1]
            + np.bincount(levels, d_lower, n_levels)[1:]
        )
        return loss, np.concatenate([d_weights, d_thresholds]), score_grads

    cumulative_probs = (
        np.cumsum(np.bincount(levels, sample_weight))[:-1] / sample_weight.sum()
    )
    initial = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    lower_bounds = np.where(
        (np.arange(len(initial)) < n_features) & (lasso is not None), 0, -np.inf
    )
    solution = _minimize(
        lambda parameters: evaluate(parameters)[:2], initial, lower_bounds
    )
    return FitResult(
        solution[:n_features], solution[n_features:], evaluate(solution)[2]
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise a convex function with lower bounds by projected L-BFGS, until the expected decrease is negligible."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        is_free = (point > lower_bounds) | (gradient < 0)
        free_history = [
            (s * is_free, y * is_free) for s, y in history if s @ (y * is_free) > 0
        ]
        direction = -_apply_inverse_hessian(gradient * is_free, free_history)
        if -gradient @ direction <= _TOLERANCE * max(loss, 1):
            return point
        while True:
            step = np.maximum(point + direction, lower_bounds) - point
            if (trial := objective(point + step))[0] <= loss + 1e-4 * min(
                gradient @ step, 0
            ):
                break
            direction = direction / 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    raise RuntimeError(
        f"the ordinal regression did not converge in {_MAX_STEPS} steps; raise its penalty"
    )


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for s, y in reversed(history):
        alphas.append(s @ vector / (s @ y))
        vector = vector - alphas[-1] * y
    if history:
        s, y = history[-1]
        vector = vector * (s @ y) / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - y @ vector / (s @ y)) * s
    return vector
