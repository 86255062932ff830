"""Minimise the loss of a small model over a bounded training sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    init_weights: np.ndarray,
    num_steps: int,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a loss with resilient backpropagation (Rprop), clipping weights at ``lower_bound``.

    Each weight has its own step size, which grows while the gradient keeps its sign and shrinks
    when it flips. Rare and frequent features learn at similar rates, with no learning rate to tune.
    """
    weights = init_weights.copy()
    step_sizes = np.full(len(init_weights), 0.05)
    prev_signs = np.zeros(len(init_weights))
    for _ in range(num_steps):
        signs = np.sign(gradient_fn(weights))
        signs[(weights <= lower_bound) & (signs > 0)] = 0
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        weights = np.maximum(weights - prev_signs * step_sizes, lower_bound)
    return weights
