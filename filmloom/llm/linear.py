"""Fit small linear classifiers with Newton's method. The last weight is the intercept."""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7

# Maps margins to the total loss and the per-example first and second derivatives.
_Loss = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a sample-weighted logistic regression on targets between 0 and 1."""

    def log_loss(margins: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = sigmoid(margins)
        total = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        return total, sample_weights * (p - targets), sample_weights * p * (1 - p)

    return _minimize(features, log_loss)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss on labels +1 and -1."""

    def squared_hinge_loss(margins: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - labels * margins, 0)
        return (
            sample_weights @ slack**2,
            -2 * sample_weights * labels * slack,
            2 * sample_weights * (slack > 0),
        )

    return _minimize(features, squared_hinge_loss)


def _minimize(features: np.ndarray, loss: _Loss) -> np.ndarray:
    """Return the weights that minimize the loss plus half their squared L2 norm."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])

    def objective(w: np.ndarray) -> float:
        return loss(design_matrix @ w)[0] + w @ w / 2

    for _ in range(_MAX_ITERATIONS):
        _, gradients, curvatures = loss(design_matrix @ weights)
        active_rows = design_matrix[curvatures > 0]
        active_rows *= np.sqrt(curvatures[curvatures > 0])[:, None]
        step = np.linalg.solve(
            active_rows.T @ active_rows + np.eye(len(weights)),
            gradients @ design_matrix + weights,
        )
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
