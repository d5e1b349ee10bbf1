"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._taken = 0

    def step(self, grads: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to the weights in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for weight, mean, mean_sq, grad in zip(
            self._weights, self._means, self._squares, grads
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            weight -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


@dataclass(frozen=True)
class SoftmaxClassifier:
    """Multinomial logistic regression on dense features."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        l2_penalty: float = 1e-5,
        steps: int = 400,
    ) -> "SoftmaxClassifier":
        """Train on feature rows of roughly unit norm, each with a row of target class probabilities."""
        n_classes = targets.shape[1]
        model = cls(
            np.zeros((features.shape[1], n_classes), np.float32),
            np.zeros(n_classes, np.float32),
        )
        optimiser = Adam([model.weights, model.biases], 0.1, steps)
        rng = np.random.default_rng(0)
        for _ in range(steps if len(features) else 0):
            batch = rng.integers(len(features), size=512)
            error = (model.probabilities(features[batch]) - targets[batch]) / len(batch)
            optimiser.step(
                [features[batch].T @ error + l2_penalty * model.weights, error.sum(0)]
            )
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return unnormalised class scores for one or more feature rows."""
        return features @ self.weights + self.biases

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for one or more feature rows."""
        logits = self.logits(features)
        exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
        return exp_logits / exp_logits.sum(-1, keepdims=True)
