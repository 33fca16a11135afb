"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006), for objectives evaluated by Spark jobs.

The constants match Spark ML's L-BFGS solver, so both take the same steps.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
HISTORY_SIZE = 10
TOLERANCE = 1e-6
# The loss has converged when it is within tolerance of the maximum over this many recent iterations.
CONVERGENCE_WINDOW = 20
MAX_LINE_SEARCH_TRIALS = 10
SUFFICIENT_DECREASE = 1e-4
CURVATURE = 0.9


class _LineSearchTrial(NamedTuple):
    """The loss, directional derivative and gradient at a given step length."""

    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Return the optimised weights, stopping before ``max_iterations`` on convergence or line search failure."""
    (initial_loss, gradient), history = objective(weights), deque(maxlen=HISTORY_SIZE)
    loss = initial_loss
    recent_losses = deque([np.inf], CONVERGENCE_WINDOW)
    for iteration in range(max_iterations):
        gradient_converged = np.linalg.norm(gradient) <= max(
            TOLERANCE * abs(loss), 1e-8
        )
        if gradient_converged or abs(loss - max(recent_losses)) <= TOLERANCE * abs(
            initial_loss
        ):
            break
        while True:
            direction = _compute_direction(gradient, history)
            length = 1.0 if iteration else 1 / np.linalg.norm(direction)
            trial = _line_search(
                objective,
                weights,
                direction,
                _LineSearchTrial(0.0, loss, gradient @ direction, gradient),
                length,
            )
            if trial and trial.length * np.linalg.norm(gradient) >= 1e-10:
                break
            if not history:
                return weights
            history.clear()
        step = trial.length * direction
        history.appendleft((step, trial.gradient - gradient))
        weights = weights + step
        loss = trial.loss
        gradient = trial.gradient
        recent_losses.append(loss)
    return weights


def _compute_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over (step, gradient delta) pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    length: float,
) -> _LineSearchTrial | None:
    """Return a step that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate_step(length: float) -> _LineSearchTrial:
        loss, gradient = objective(weights + length * direction)
        return _LineSearchTrial(length, loss, gradient @ direction, gradient)

    def violates_armijo(trial: _LineSearchTrial) -> bool:
        return (
            trial.loss > start.loss + SUFFICIENT_DECREASE * trial.length * start.slope
        )

    def satisfies_curvature(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= CURVATURE * abs(start.slope)

    def zoom(low: _LineSearchTrial, high: _LineSearchTrial) -> _LineSearchTrial | None:
        for _ in range(MAX_LINE_SEARCH_TRIALS):
            trial = evaluate_step(
                _cubic_interpolate(
                    *sorted((low, high), key=lambda endpoint: endpoint.length)
                )
            )
            if violates_armijo(trial) or not trial.loss < low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.length - low.length) >= 0 else high
                )
        return None

    low = start
    for attempt in range(MAX_LINE_SEARCH_TRIALS if start.slope <= 0 else 0):
        trial = evaluate_step(length)
        if not np.isfinite(trial.loss):
            length /= 2
        elif violates_armijo(trial) or (attempt and trial.loss >= low.loss):
            return zoom(low, trial)
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, low)
        else:
            low, length = trial, length * 1.5
    return None


def _cubic_interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step length minimising the cubic through two trials, clamped to the middle 80% of the interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    length = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(length, left.length + 0.1 * width, left.length + 0.9 * width)
