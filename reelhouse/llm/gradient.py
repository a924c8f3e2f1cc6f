"""Gradient descent for the small models that are fitted here."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adaptive moment estimation over named arrays, with slight weight decay."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 1e-4):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            self.weights[k] -= scale * self.first[k] / (np.sqrt(self.second[k]) + 1e-8) + self.rate * self.decay * self.weights[k]
