"""Anderson acceleration to reduce the number of sweeps, since each one is a Spark job.

Plain sweeps converge slowly, so each sweep starts from the combination of recent iterates that
minimizes the norm of their combined steps (Anderson, "Iterative Procedures for Nonlinear Integral
Equations", 1965). The weights need only the steps' dot products, wherever the steps are stored.
"""

from collections.abc import Sequence

import numpy as np

MAX_SWEEPS = 200

# Maximum number of recent iterates to combine.
HISTORY_SIZE = 8

# Absolute convergence tolerance on the step size, and relative tolerance for rounding error.
_TOLERANCE = 1e-10
_NOISE_FLOOR = 1e-13


def has_converged(max_abs_step: float, max_abs_effect: float) -> bool:
    """Return whether a sweep's largest step is within the convergence tolerance."""
    return max_abs_step <= max(_TOLERANCE, _NOISE_FLOOR * max_abs_effect)


class AndersonAccelerator:
    """Maintains the Gram matrix of recent steps, newest first."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))
        self._sweeps = 0

    @property
    def depth(self) -> int:
        """Number of recent steps, including the newest, used in the next combination."""
        return min(len(self._products) + 1, HISTORY_SIZE)

    def weigh(self, dot_products: Sequence[float]) -> list[float]:
        """Return weights for the recent iterates, given the newest step's ``depth`` dot products.

        The weights sum to 1. The history is reset if the step norm has increased.
        """
        self._sweeps += 1
        if self._sweeps >= MAX_SWEEPS:
            raise RuntimeError(f"the effects did not settle within {MAX_SWEEPS} sweeps")
        should_restart = (
            len(dot_products) > 1 and dot_products[0] > self._products[0, 0]
        )
        depth = 1 if should_restart else len(dot_products)
        gram = np.pad(self._products, (1, 0))[:depth, :depth]
        gram[0, :] = gram[:, 0] = dot_products[:depth]
        self._products = gram

        norms = np.sqrt(np.diag(gram))
        cosines = gram / np.outer(norms, norms)
        weights = np.linalg.solve(cosines + 1e-10 * np.eye(depth), 1 / norms) / norms
        return (weights / weights.sum()).tolist()
