"""Tail probabilities for significance tests."""

import math

# Floor for reported p-values. Smaller values exceed the precision of the underlying test statistics.
MIN_P_VALUE = 1e-16


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value under the standard normal distribution."""
    return max(math.erfc(abs(z) / math.sqrt(2)), MIN_P_VALUE)


def chi_square_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Return the upper-tail chi-square p-value, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    is_odd = degrees_of_freedom % 2
    powers = [index + is_odd / 2 for index in range(degrees_of_freedom // 2)]
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(
        max(series + is_odd * math.erfc(math.sqrt(half_statistic)), MIN_P_VALUE), 1.0
    )
