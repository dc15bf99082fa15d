"""Newton's method for concave log-likelihoods where each evaluation requires a pass over the data."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np

CONVERGED = "converged"
SINGULAR = "the terms are constant or collinear"
NOT_CONVERGED = "no convergence; a coefficient may be infinite"

# A typical fit takes under ten steps. An outlier can add one step for each factor of e in its distance from the rest.
MAX_STEPS = 60

# Step-halving limit. A step that still overshoots after this many halvings is effectively zero.
_MAX_HALVINGS = 60

# Convergence threshold for the next step's relative improvement in log-likelihood.
_TOLERANCE = 1e-16
# A diverging coefficient also yields shrinking improvements, but its steps stay large. Convergence therefore also
# requires the squared step, measured in initial standard errors, to be below this threshold.
_STALL_TOLERANCE = 1e-3
# This many consecutive large steps without improvement indicate a diverging coefficient.
_MAX_STALLED_STEPS = 4
# Floating-point sums vary slightly between passes, so a relative decrease below this is not treated as an overshoot.
_NOISE_TOLERANCE = 1e-10
# Minimum eigenvalue for a scaled information matrix to be considered invertible.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Likelihood:
    """A log-likelihood at one point, with its gradient and information matrix (negative Hessian)."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    def is_finite(self) -> bool:
        """Return whether the value, gradient and information matrix are all finite."""
        return all(
            np.isfinite(component).all()
            for component in (self.value, self.gradient, self.information)
        )

    def covariance(self) -> np.ndarray | None:
        """Return the inverse information, or ``None`` if singular. Scaling makes the rank check unit-independent."""
        diagonal = np.diag(self.information)
        if not self.is_finite() or (diagonal <= 0).any():
            return None
        scale = np.sqrt(np.outer(diagonal, diagonal))
        scaled = self.information / scale
        return (
            np.linalg.inv(scaled) / scale
            if np.linalg.eigvalsh(scaled)[0] > _RANK_TOLERANCE
            else None
        )


@dataclass
class OptimizerState:
    """Newton iteration state for one model. ``status`` is ``None`` until the fit converges or fails."""

    point: np.ndarray
    status: str | None = None
    at_zero: Likelihood | None = None
    best: Likelihood | None = None
    best_point: np.ndarray | None = None
    steps: int = 0
    idle_steps: int = 0
    halvings: int = 0

    def advance(self, likelihood: Likelihood, max_steps: int) -> None:
        """Update ``point`` given its likelihood: take a full Newton step, or halve the last step if it overshot."""
        if self.best is None:
            self.at_zero = likelihood
        elif (
            not likelihood.is_finite()
            or likelihood.value
            < self.best.value - _NOISE_TOLERANCE * abs(self.best.value)
        ):
            self.point, self.halvings = (
                self.point + self.best_point
            ) / 2, self.halvings + 1
            self.status = NOT_CONVERGED if self.halvings > _MAX_HALVINGS else None
            return
        self.best, self.best_point, self.steps, self.halvings = (
            likelihood,
            self.point,
            self.steps + 1,
            0,
        )
        covariance = likelihood.covariance()
        if covariance is None:
            self.status = SINGULAR if likelihood is self.at_zero else NOT_CONVERGED
            return
        step = covariance @ likelihood.gradient
        self.point = self.point + step
        is_gain_negligible = step @ likelihood.gradient <= _TOLERANCE * max(
            1.0, abs(likelihood.value)
        )
        self.idle_steps = self.idle_steps + 1 if is_gain_negligible else 0
        if (
            is_gain_negligible
            and step @ self.at_zero.information @ step <= _STALL_TOLERANCE
        ):
            self.status = CONVERGED
        elif self.steps >= max_steps or self.idle_steps >= _MAX_STALLED_STEPS:
            self.status = NOT_CONVERGED


def maximize(
    evaluate: Callable[[Mapping[str, np.ndarray]], Mapping[str, Likelihood]],
    model_keys: Iterable[str],
    num_coefficients: int,
    max_steps: int = MAX_STEPS,
) -> dict[str, OptimizerState]:
    """Fit several models simultaneously, each with ``num_coefficients`` coefficients initialised to zero.

    ``evaluate`` receives the current point of every unfinished model, so that they all share each pass over the data.
    Only accepted steps count towards ``max_steps``.
    """
    states = {key: OptimizerState(np.zeros(num_coefficients)) for key in model_keys}
    while active_points := {
        key: state.point for key, state in states.items() if state.status is None
    }:
        with np.errstate(all="ignore"):
            likelihoods = evaluate(active_points)
            for key in active_points:
                states[key].advance(likelihoods[key], max_steps)
    return states


def product_sum_exprs(weight_expr: str, size: int) -> list[str]:
    """Build SQL for the upper triangle of a weighted cross-product matrix: sums of ``x0 * x0``, ``x0 * x1``, etc."""
    return [
        f"sum({weight_expr} * x{row} * x{column})"
        for row, column in zip(*np.triu_indices(size), strict=True)
    ]


def to_symmetric_matrix(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, ordered as in :func:`product_sum_exprs`."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
