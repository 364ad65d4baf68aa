"""Logistic regression on a bounded sample of examples."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 30
_SOLVER_STEPS = 40
_HALVINGS = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Logistic(NamedTuple):
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each feature row. A row's result does not depend on the rest of the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float) -> Logistic:
        """Minimise the summed log loss plus ``ridge / 2`` times the squared weights, using Newton-CG.

        Unless both classes are present, only the intercept is fitted, to the base rate (0.5 with no examples).
        """
        n_positives = labels.sum()
        n_features = features.shape[1]
        prior_log_odds = np.log((n_positives + 0.5) / (len(labels) - n_positives + 0.5))
        if n_positives in (0, len(labels)):
            return cls(np.zeros(n_features), float(prior_log_odds))
        design = np.hstack([features, np.ones((len(labels), 1), features.dtype)])
        penalty = np.append(np.full(n_features, ridge), 0.0)

        def matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
            return (matrix @ vector.astype(matrix.dtype)).astype(np.float64)

        def compute_loss(weights: np.ndarray) -> float:
            log_odds = matvec(design, weights)
            return (
                np.logaddexp(0, log_odds) - labels * log_odds
            ).sum() + penalty @ weights**2 / 2

        weights = np.append(np.zeros(n_features), prior_log_odds)
        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(matvec(design, weights))
            gradient, curvature = matvec(
                design.T, predicted - labels
            ) + penalty * weights, predicted * (1 - predicted)
            step = _solve(
                lambda v: matvec(design.T, curvature * matvec(design, v)) + penalty * v,
                gradient,
            )
            if gradient @ step < 1e-3:
                break
            current_loss = compute_loss(weights)
            candidates = (weights - step / 2**halvings for halvings in range(_HALVINGS))
            weights = next(
                (
                    candidate
                    for candidate in candidates
                    if compute_loss(candidate) < current_loss
                ),
                weights,
            )
        return cls(weights[:-1], float(weights[-1]))


def _solve(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system by conjugate gradients, stopping once the relative residual norm is at most 0.05."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= rhs @ rhs / 400:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
