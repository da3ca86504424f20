"""Logistic regression on a bounded sample of sparse rows."""

from collections import deque
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7
# Log odds used to represent certainty when the sample contains only one class.
SATURATED_LOG_ODDS = 20.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the sigmoid function."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize log loss plus the L2 term `penalty * ||weights||^2 / 2`.

    Both classes get the same total weight, so the fit does not depend on the sample's class balance. With only one
    class the model always predicts that class, and with no rows it always predicts negative.
    """
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        return np.zeros(features.shape[1]), (
            SATURATED_LOG_ODDS if n_positive else -SATURATED_LOG_ODDS
        )
    sample_weights = (
        len(labels) / 2 / np.where(labels, n_positive, len(labels) - n_positive)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = features.times(params) + params[-1]
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty * weights @ weights / 2
        )
        errors = sample_weights * (logistic(log_odds) - labels)
        return loss, np.append(
            features.transposed().times(errors) + penalty * weights, errors.sum()
        )

    params, history = np.zeros(features.shape[1] + 1), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    step = _quasi_newton_step(gradient, history)
    while step @ gradient > TOLERANCE * loss:
        new_loss, new_gradient = objective(params - step)
        if new_loss < loss:
            history.append((-step, new_gradient - gradient))
            params, loss, gradient = params - step, new_loss, new_gradient
            step = _quasi_newton_step(gradient, history)
        else:
            step = step / 2
    return params[:-1], float(params[-1])


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent parameter and gradient deltas (L-BFGS)."""
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
    return step
