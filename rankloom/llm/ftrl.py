"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(n))``.

    For each coordinate, ``n`` accumulates the squared gradients and ``z`` the gradients minus the proximal terms.
    A weight is exactly 0 while ``|z| <= l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        feature_values: np.ndarray,
        examples: Iterable[tuple[np.ndarray, int]],
    ) -> None:
        """Update ``z`` and ``n`` in place.

        Each example is a pair of distinct feature indices and a label. All examples share the same ``feature_values``.
        """
        for indices, label in examples:
            active_z = z[indices]
            active_n = n[indices]
            x = feature_values[indices]
            weights = self.weights(active_z, active_n)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            updated_n = active_n + gradient**2
            z[indices] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
            )
            n[indices] = updated_n
