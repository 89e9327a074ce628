"""Logistic regression: the fitted model, per-chunk loss terms and a Newton solver."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Total log loss, gradient and Hessian for a set of examples. All three are additive across chunks.
LossTerms = tuple[float, np.ndarray, np.ndarray]


class Scaler(NamedTuple):
    """Per-dimension mean and population standard deviation. Constant dimensions use a standard deviation of 1."""

    means: np.ndarray
    deviations: np.ndarray

    def scale(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.means) / self.deviations


class Classifier(NamedTuple):
    """Softmax classifier on standardized vectors. ``weights`` has one row per class, with the intercept last."""

    scaler: Scaler
    weights: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return np.exp(self._log_probabilities(self.scaler.scale(vectors)))

    def loss_terms(
        self, vectors: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> LossTerms:
        scaled = self.scaler.scale(vectors)
        design = np.column_stack([scaled, np.ones(len(scaled))])
        log_probs = self._log_probabilities(scaled)
        probs = np.exp(log_probs)
        one_hot = np.eye(len(self.weights))[labels]
        hessian = np.empty(self.weights.shape * 2)
        for i, j in zip(*np.triu_indices(len(self.weights))):
            curvature = sample_weights * probs[:, i] * ((i == j) - probs[:, j])
            hessian[i, :, j] = hessian[j, :, i] = (design.T * curvature) @ design
        gradient = ((probs - one_hot).T * sample_weights) @ design
        return (
            -sample_weights @ (log_probs * one_hot).sum(axis=1),
            gradient,
            hessian.reshape(gradient.size, -1),
        )

    def _log_probabilities(self, scaled: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives bitwise-identical results for equal vectors at any position in the batch.
        logits = (
            np.einsum("ij,kj->ik", scaled, self.weights[:, :-1]) + self.weights[:, -1]
        )
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def minimize(
    loss_fn: Callable[[np.ndarray], LossTerms],
    weights: np.ndarray,
    c: float,
    intercept_penalty: float = 0.0,
) -> np.ndarray:
    """Minimize ``c`` times the loss plus an L2 penalty with Newton's method, starting from ``weights``."""
    is_intercept = (np.indices(weights.shape)[1] == weights.shape[1] - 1).ravel()
    penalty = np.where(is_intercept, intercept_penalty, 1.0)
    best_objective = np.inf
    step = np.zeros(weights.shape)
    for _ in range(200):
        candidate = weights - step
        loss, gradient, hessian = loss_fn(candidate)
        objective = c * loss + penalty @ candidate.ravel() ** 2 / 2
        if objective > best_objective:
            step /= 2
            continue
        gradient = c * gradient.ravel() + penalty * candidate.ravel()
        hessian = c * hessian + np.diag(penalty)
        # Softmax is invariant to a common intercept shift, so add curvature there to keep the Hessian nonsingular.
        hessian += np.outer(is_intercept, is_intercept) * hessian.diagonal().mean()
        weights, best_objective, step = (
            candidate,
            objective,
            np.linalg.solve(hessian, gradient).reshape(weights.shape),
        )
        if gradient @ step.ravel() < max(1e-5, 1e-12 * objective):
            return weights - step
    raise ArithmeticError("the logistic regression did not converge")
