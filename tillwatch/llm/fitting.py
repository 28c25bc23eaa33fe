"""Numerical utilities for fitting small linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the binary cross-entropy of logits against targets between 0 and 1."""
    return np.logaddexp(0, logits) - targets * logits


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a smooth convex function from ``x0``, using L-BFGS with a backtracking line search."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
            if step_size < 1e-12:
                return x
        delta_x = step_size * direction
        delta_grad = trial[1] - gradient
        improvement = loss - trial[0]
        x, (loss, gradient) = x + delta_x, trial
        if improvement <= tolerance * abs(loss):
            break
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
    return x


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    product, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ product / (delta_x @ delta_grad))
        product -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    product *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        product += (alpha - delta_grad @ product / (delta_x @ delta_grad)) * delta_x
    return product
