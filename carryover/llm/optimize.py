"""Limited-memory BFGS (L-BFGS) for fitting this package's small convex models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_iter: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the weights that minimize a strictly convex ``objective``, which must return its value and gradient."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= tolerance * max(abs(loss), 1):
            break
        while (trial := objective(weights + step))[0] > loss + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian-gradient product by two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
