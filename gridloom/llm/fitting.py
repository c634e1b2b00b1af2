"""Numerical routines shared by the classifiers."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a weight array in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        gradient_rms = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-6
        self._weights -= self._rate / (1 - 0.9**self._steps) * self._mean / gradient_rms


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
):
    """Fit a weighted logistic regression on a few features and return coefficients L2-regularised towards `prior`.

    Uses Newton's method, halving each step until it reduces the loss. Returns the prior if there are no rows.
    """

    def compute_loss(coefs: np.ndarray) -> float:
        margins = features @ coefs
        return weights @ (
            np.logaddexp(0, margins) - labels * margins
        ) + ridge / 2 * np.sum((coefs - prior) ** 2)

    fitted_coefs = prior.astype(float)
    for _ in range(50):
        probs = sigmoid(features @ fitted_coefs)
        gradient = features.T @ (weights * (probs - labels)) + ridge * (
            fitted_coefs - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(fitted_coefs)
        while (
            compute_loss(fitted_coefs - step) > current_loss
            and np.abs(step).max() > 1e-9
        ):
            step /= 2
        fitted_coefs -= step
        if np.abs(step).max() < 1e-6:
            break
    return fitted_coefs
