"""Adam optimiser used to train the package's small models."""

import numpy as np


class Adam:
    """Gradient descent with momentum and per-parameter learning rates. Updates the `weights` arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
