"""P-values and confidence intervals based on the standard normal distribution."""

from math import pi, sqrt
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-12


def z_critical(alpha: float) -> float:
    """Return the two-sided critical z value for ``alpha``, rounded to nine decimals."""
    return round(NormalDist().inv_cdf(1 - alpha / 2), 9)


def normal_interval(
    estimate: Column, std_error: Column, alpha: float
) -> dict[str, Column]:
    """Return the ``ci_low`` and ``ci_high`` columns of a two-sided confidence interval."""
    margin = std_error * z_critical(alpha)
    return {"ci_low": estimate - margin, "ci_high": estimate + margin}


def zero_tiny_p_value(p_value: Column) -> Column:
    """Report p-values below ``MIN_P_VALUE`` as zero, since their digits are not meaningful."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def two_sided_p_value(z_column: str) -> Column:
    """Compute the two-sided p-value of a z-score to about twelve significant digits.

    Spark has no error function (erf). This uses the power series of the central area near zero and
    Laplace's continued fraction in the tail (Abramowitz and Stegun, 26.2.11 and 26.2.14).
    """
    z = f"abs(`{z_column}`)"
    twice_density = f"{sqrt(2 / pi)!r}D * exp(-{z} * {z} / 2)"
    series = f"aggregate(sequence(60, 1), 1D, (rest, k) -> 1 + {z} * {z} * rest / (2 * k + 1))"
    fraction = f"aggregate(sequence(100, 1), {z}, (rest, k) -> {z} + k / rest)"
    return zero_tiny_p_value(
        F.expr(
            f"if({z} < 3, 1 - {twice_density} * {z} * {series}, {twice_density} / {fraction})"
        )
    )
