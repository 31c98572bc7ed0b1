"""Gradient descent for the NumPy classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays to 0 over `n_steps` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update to each parameter array from its gradient."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._done / self._n_steps))
        self._done += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**self._done))
                / (np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8)
            )
