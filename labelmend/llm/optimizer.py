"""Adam optimizer for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from labelmend.model.descent import BETA_1, BETA_2, EPSILON


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - BETA_2**self._steps) ** 0.5 / (1 - BETA_1**self._steps)
        for param, (first_moment, second_moment), grad in zip(
            self._parameters, self._moments, gradients
        ):
            first_moment += (1 - BETA_1) * (grad - first_moment)
            second_moment += (1 - BETA_2) * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
