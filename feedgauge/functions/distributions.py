"""Tail probabilities and log-gamma.

The p-value functions call Apache Commons Math, which ships with Spark. They are evaluated once per
test, after aggregation, so the reflection overhead is negligible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantiles: z(0.975), and z(0.975) + z(0.8) for 80% power at alpha = 0.05.
Z_95 = 1.959964
Z_POWER_80 = 2.801585


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    """Call a Commons Math special function via reflection. Return null if any argument is null."""
    class_name = F.lit(f"org.apache.commons.math3.special.{java_class}")
    double_args = [arg.cast("double") for arg in args]
    return F.try_reflect(class_name, F.lit(method), *double_args).cast("double")


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi_square_p_value(chi2: Column, dof: Column) -> Column:
    """Return the upper-tail p-value under the chi-square distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, chi2 / 2)


def log_gamma(expression: str) -> Column:
    """Return ln Gamma(x) for a positive SQL expression. Cheap enough to evaluate on every row.

    Evaluates Stirling's series at x + 8, then shifts back to x with the recurrence
    Gamma(x + 1) = x * Gamma(x). Accurate to about 1e-12.
    """
    x = f"double({expression})"
    z = f"({x} + 8)"
    w = f"(1 / ({z} * {z}))"
    series = (
        f"(1/12 - {w} * (1/360 - {w} * (1/1260 - {w} * (1/1680 - {w} / 1188)))) / {z}"
    )
    rising_factorial = " * ".join(f"({x} + {offset})" for offset in range(8))
    return F.expr(
        f"({z} - 0.5) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial})"
    )


def log_binomial(n: str, k: str) -> Column:
    """Return the natural log of the binomial coefficient for SQL expressions `n` and `k`."""
    return log_gamma(f"{n} + 1") - log_gamma(f"{k} + 1") - log_gamma(f"{n} - ({k}) + 1")
