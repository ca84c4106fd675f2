"""Regularised logistic regression fitted to full convergence, so that its coefficients can be interpreted.

On highly collinear features, MLlib's quasi-Newton solver predicts well after a hundred passes over the data but needs
thousands for its coefficients to converge. Newton's method (Friedman, Hastie and Tibshirani, 2010) needs about ten:
tasks aggregate the loss, gradient and Hessian, and each step is computed from those sums.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe.operators.matrices import sum_blocks

log = logging.getLogger(__name__)

_LOSS, _GRADIENT, _CURVATURE = range(3)
_MAX_INNER_ITERATIONS = 5000


class LogisticFit(NamedTuple):
    """A fitted logistic regression. `objective` is the summed log loss plus the penalty at these coefficients."""

    intercept: float
    coefficients: dict[str, float]
    objective: float


def fit_to_convergence(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: str = "l2",
    c: float = 1,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> LogisticFit:
    """Minimise the summed log loss plus `1 / c` times the weights' L1 norm ('l1') or half their squared L2 norm ('l2').

    The intercept is not penalised. Fitting stops when the predicted relative decrease in the objective is at most
    `tolerance`. Features must be non-null and on a similar scale.
    """
    strength = np.r_[np.full(len(features), 1 / c), 0.0]
    l1, l2 = {"l1": (strength, 0 * strength), "l2": (0 * strength, strength)}[penalty]
    best_weights = None
    best_objective = np.inf
    trial_weights = np.zeros(len(strength))
    for _ in range(max_passes):
        sums = sum_blocks(
            df, [*features, label], partial(_loss_sums, weights=trial_weights)
        )
        objective = sums[_LOSS][0] + _penalty(trial_weights, l1, l2)
        if objective >= best_objective:
            trial_weights = (best_weights + trial_weights) / 2
            continue
        best_weights = trial_weights
        best_objective = objective
        gradient = sums[_GRADIENT]
        hessian = sums[_CURVATURE].reshape(len(best_weights), -1)
        trial_weights = _minimise_quadratic(
            best_weights, gradient + l2 * best_weights, hessian + np.diag(l2), l1
        )
        step = trial_weights - best_weights
        predicted_objective = (
            sums[_LOSS][0]
            + step @ (gradient + hessian @ step / 2)
            + _penalty(trial_weights, l1, l2)
        )
        if best_objective - predicted_objective <= tolerance * best_objective:
            break
    else:
        log.warning(
            "The %s logistic model was still improving after %d passes",
            penalty,
            max_passes,
        )
    return LogisticFit(
        float(best_weights[-1]),
        dict(zip(features, best_weights.tolist())),
        float(best_objective),
    )


def _penalty(weights: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> float:
    return l1 @ np.abs(weights) + l2 @ np.square(weights) / 2


def _loss_sums(
    block: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    design_matrix = np.c_[block[:, :-1], np.ones(len(block))]
    labels = block[:, -1]
    log_odds = design_matrix @ weights
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    yield _LOSS, np.sum(softplus - labels * log_odds)
    yield _GRADIENT, (probability - labels) @ design_matrix
    yield _CURVATURE, (
        design_matrix.T * (probability * (1 - probability))
    ) @ design_matrix


def _minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic approximation plus the L1 penalty with FISTA (Beck and Teboulle, 2009)."""
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    current = previous = start
    for iteration in range(_MAX_INNER_ITERATIONS):
        lookahead = current + iteration / (iteration + 3) * (current - previous)
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        previous = current
        current = updated - np.clip(updated, -step_size * l1, step_size * l1)
    return current
