"""Full-batch gradient descent from aggregated moments, without scanning the rows at each step.

Write a standardized row as ``r = (1, features, label)`` and weights as ``v = (weights, -1)``. The
residual is ``r @ v``, so with ``P = mean(outer(r, r))`` the loss is ``v @ P @ v`` and its gradient
is ``2 * P @ v``. P is computed from the moments. Each step is a fixed linear map of ``v``, so any
number of steps is a power of that map. The result is the iterate that gradient descent over the
rows would reach, not the optimum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from parcelval.models.moments import Moments, outer_products

# Feature directions with relative variance below this threshold are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SquaredLoss:
    """Mean squared error on a dataset as a function of the weights, intercept first.

    Losses, weights, learning rates and epoch counts may all have leading axes, which broadcast.
    """

    products: np.ndarray

    @classmethod
    def of(cls, moments: Moments, scaled_by: Moments) -> SquaredLoss:
        """Build the loss from ``moments`` standardized by ``scaled_by``. The last column is the label."""
        mean = (moments.mean - scaled_by.mean) / scaled_by.deviation
        products = outer_products(np.insert(mean, 0, 1.0, axis=-1))
        products[..., 1:, 1:] += moments.covariance / outer_products(
            scaled_by.deviation
        )
        return cls(products)

    def at(self, weights: ArrayLike) -> np.ndarray:
        """Evaluate the loss at the given weights."""
        vector = self._with_label(weights)
        return np.maximum(
            np.einsum("...i,...ij,...j", vector, self.products, vector), 0.0
        )

    def descend(
        self,
        learning_rate: ArrayLike,
        epochs: ArrayLike,
        initial_weights: ArrayLike = 0.0,
    ) -> np.ndarray:
        """Return the weights after ``epochs`` steps. Divergence results in infinity or NaN."""
        gradient = 2 * self.products
        gradient[..., -1, :] = 0
        # Each step applies I + ``delta``. Tracking only ``delta`` while squaring preserves precision.
        delta = -np.asarray(learning_rate)[..., None, None] * gradient
        remaining = np.maximum(epochs, 0)[..., None]
        vector = np.broadcast_arrays(
            self._with_label(initial_weights), remaining, delta[..., 0]
        )[0]
        with np.errstate(over="ignore", invalid="ignore"):
            while remaining.any():
                updated = vector + (delta @ vector[..., None])[..., 0]
                vector = np.where(remaining % 2, updated, vector)
                delta, remaining = 2 * delta + delta @ delta, remaining // 2
        return vector[..., :-1] + 0.0

    def optimum(self) -> np.ndarray:
        """Return the minimum-norm least-squares weights."""
        inverse = np.linalg.pinv(
            self.products[..., :-1, :-1], rcond=_COLLINEARITY_TOLERANCE, hermitian=True
        )
        return (inverse @ self.products[..., :-1, -1:])[..., 0]

    def _with_label(self, weights: ArrayLike) -> np.ndarray:
        num_weights = self.products.shape[-1] - 1
        return np.insert(weights + np.zeros(num_weights), num_weights, -1.0, axis=-1)


def unstandardize_weights(
    weights: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Convert standardized weights to coefficients of the unscaled features, intercept first."""
    slopes = weights[..., 1:] * std[..., -1:] / std[..., :-1]
    prediction_at_mean = mean[..., -1] + weights[..., 0] * std[..., -1]
    intercept = prediction_at_mean - (slopes * mean[..., :-1]).sum(axis=-1)
    return np.concatenate([intercept[..., None], slopes], axis=-1)
