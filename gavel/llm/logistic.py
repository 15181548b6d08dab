"""Small logistic models, fitted on the driver to a bounded sample of rows."""

from __future__ import annotations

import numpy as np


class Logistic:
    """Ridge-penalised logistic regression on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None,
                 penalty: float = 1.0) -> None:
        x = np.asarray(features, float)
        y = np.asarray(labels, float)
        w = np.ones(len(y)) if weights is None else np.asarray(weights, float)
        self.mean = x.mean(0) if len(x) else np.zeros(x.shape[1])
        self.scale = x.std(0) + 1e-9 if len(x) else np.ones(x.shape[1])
        self.scale[self.scale < 1e-6] = 1.0
        x = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        ridge = np.full(x.shape[1], penalty)
        ridge[0] = 1e-3
        self.coefficients = np.zeros(x.shape[1])
        loss = np.inf
        for _ in range(50):
            p = _sigmoid(x @ self.coefficients)
            gradient = x.T @ (w * (p - y)) + ridge * self.coefficients
            curve = (x * (w * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, gradient)
            for _ in range(20):  # halve a step that overshoots
                moved = self.coefficients - step
                new = float(w @ np.logaddexp(0, -(2 * y - 1) * (x @ moved)) + ridge @ moved ** 2 / 2)
                if new <= loss:
                    break
                step /= 2
            self.coefficients = moved
            if loss - new < 1e-8 * (1 + abs(new)):
                break
            loss = new

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.coefficients[0] + ((np.asarray(features, float) - self.mean) / self.scale) @ self.coefficients[1:]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return _sigmoid(self.logits(features))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
