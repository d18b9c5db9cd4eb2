"""Gradient descent for the small models in this package."""

from collections.abc import Callable

import numpy as np


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with linear learning rate decay towards zero."""
    params = initial_params.astype(float)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = gradient(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - step / (steps + 1)) * direction
    return params
