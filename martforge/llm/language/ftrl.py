"""Multinomial logistic regression trained with follow-the-regularised-leader (FTRL), and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 241)


class Example(NamedTuple):
    """A sparse feature vector and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-coordinate learning rates and elastic-net penalties (McMahan et al., 2013).

    A weight is exactly zero until its accumulated gradient exceeds ``l1``, which keeps the model sparse.
    """

    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.05
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train the model and return a weight matrix of shape ``(n_features, n_classes)``."""
        linear, squared_grads = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                active, values, label = examples[index]
                old_linear = linear[active]
                old_sq = squared_grads[active]
                weights = self._weights(old_linear, old_sq)
                errors = softmax(values @ weights)
                errors[label] -= 1
                grads = np.outer(values, errors)
                new_sq = old_sq + grads**2
                linear[active] = (
                    old_linear
                    + grads
                    - (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.learning_rate * weights
                )
                squared_grads[active] = new_sq
        return self._weights(linear, squared_grads)

    def _weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grads)) / self.learning_rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits, or 1 if there are none.

    Labels are smoothed as if one extra example were misclassified, as in Platt scaling. Otherwise, a
    perfectly classified sample would drive the temperature to zero and make predictions overconfident.
    """
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(TEMPERATURES, key=loss))
