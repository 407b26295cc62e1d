"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    initial_weights: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Minimize an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = [np.array(param, dtype=float) for param in initial_weights]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for param, m, v, grad in zip(
            weights, first_moments, second_moments, grad_fn(*weights), strict=True
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-12)
    return weights
