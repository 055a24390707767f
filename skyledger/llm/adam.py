"""Adam optimizer for adaptive gradient descent (Kingma and Ba, "Adam", 2015)."""

from collections.abc import Sequence

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.99


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to 0 over `steps` updates."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to all parameters."""
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - SECOND_MOMENT_DECAY**self._done) ** 0.5 / (
            1 - FIRST_MOMENT_DECAY**self._done
        )
        param_states = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in param_states:
            first_moment += (1 - FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
