"""GLM families relating an outcome to its score, the sum of the person and item effects."""

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Family(NamedTuple):
    """A GLM family whose functions accept both Spark columns and NumPy arrays.

    Attributes:
        mean: Inverse link. Returns the expected outcome of one trial, given the score and the
            matching ``exp`` function (``F.exp`` or ``np.exp``).
        variance: The variance of one trial, given its mean.
        max_step: The largest Newton step that cannot overshoot.
    """

    mean: Callable
    variance: Callable
    max_step: float


LEAST_SQUARES = Family(
    mean=lambda score, exp: score, variance=lambda mean: 1.0, max_step=math.inf
)

LOGISTIC = Family(
    mean=lambda score, exp: 1 / (1 + exp(-score)),
    variance=lambda mean: mean * (1 - mean),
    max_step=1.0,
)
