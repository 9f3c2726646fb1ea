"""Logistic regression and Platt scaling for training classifiers on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reliefledger.llm.batches import segment_sums

# Convergence tolerance on the gradient norm, relative to its initial value.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1_000
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i is the slice ``bounds[i] : bounds[i + 1]`` of ``values`` and ``slots`` (column indices)."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.slots] * self.values, self.bounds, np.float64)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.slots,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            self.width,
        )


@dataclass(frozen=True)
class Calibration:
    """Converts classifier margins to probabilities."""

    slope: float
    offset: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Calibration:
        """Fit Platt scaling on held-out margins. Platt's smoothed targets keep the parameters finite."""
        n_positive = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        features = SparseRows(
            np.zeros(len(margins), np.intp), margins, np.arange(len(margins) + 1), 1
        )
        (slope,), intercept = fit_logistic(
            features, targets, sample_weights, penalty=1e-9
        )
        return cls(slope, intercept)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.offset)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise the weighted mean log loss plus an L2 penalty."""
    weights = sample_weights / sample_weights.sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[:-1]
        margins = features.times(coefficients) + params[-1]
        errors = weights * (sigmoid(margins) - targets)
        loss = (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * coefficients @ coefficients
        )
        return loss, np.append(
            features.weighted_sum(errors) + penalty * coefficients, errors.sum()
        )

    solution = _minimise_lbfgs(objective, np.zeros(features.width + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex ``objective`` that returns (loss, gradient), using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    tolerance = max(_TOLERANCE * np.linalg.norm(gradient), 1e-7)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) <= tolerance:
            return params
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (loss_and_grad := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_delta := loss_and_grad[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, loss_and_grad
    raise ArithmeticError(f"The fit has not converged after {_MAX_ITERATIONS} steps")
