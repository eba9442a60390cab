"""The chi-square distribution with integer degrees of freedom."""

from __future__ import annotations

import math


def cdf(value: float, dof: int) -> float:
    """Evaluate the cumulative distribution function at ``value``, with ``dof`` degrees of freedom."""
    if value <= 0:
        return 0.0
    half, is_odd = value / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series_sum = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return (math.erf(math.sqrt(half)) if is_odd else 1.0) - series_sum


def quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``cdf`` at ``probability`` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("probability must lie strictly between 0 and 1")
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle, dof) < probability else (low, middle)
    return high
