"""Shared utilities for the small models trained in NumPy."""

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` towards zero.
    """
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            weights, compute_gradients(), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def scatter_add(row_idx: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Return a matrix with each ``values[i, j]`` added at row ``row_idx[i, j]``, column ``j``."""
    num_cols = values.shape[1]
    flat_idx = row_idx.astype(np.int64) * num_cols + np.arange(num_cols)
    return np.bincount(flat_idx.ravel(), values.ravel(), num_rows * num_cols).reshape(
        num_rows, num_cols
    )
