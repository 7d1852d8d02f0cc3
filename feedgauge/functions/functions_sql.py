"""DuckDB implementations of the special functions, used in reference SQL to validate results.

They are independent of the Spark versions: tail probabilities are computed by numerically
integrating the densities.
"""

from __future__ import annotations

# The five prime constants from the XXH64 specification.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261


def _tail_integral(lower_bound: str, log_density: str) -> str:
    """Return SQL integrating exp(`log_density`) above `lower_bound` by double-exponential quadrature."""
    offset = "exp(pi() / 2 * sinh(i / 200))"
    node_log_density = log_density.replace("@x", f"({lower_bound} + {offset})")
    term = f"exp(greatest({node_log_density}, -800)) * {offset} * pi() / 2 * cosh(i / 200) / 200"
    integral = f"list_sum(list_transform(range(-900, 901), lambda i: {term}))"
    return f"(CASE WHEN {lower_bound} IS NOT NULL THEN {integral} END)"


def student_p(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value under Student's t distribution."""
    log_norm = f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    return "2 * " + _tail_integral(
        f"abs({t})", f"{log_norm} - ({dof} + 1) / 2 * ln(1 + @x * @x / {dof})"
    )


def normal_p(z: str) -> str:
    """Return SQL for the two-sided p-value under the standard normal distribution."""
    return "2 * " + _tail_integral(f"abs({z})", "-@x * @x / 2 - ln(2 * pi()) / 2")


def chi_square_p(chi2: str, dof: str) -> str:
    """Return SQL for the upper-tail p-value under the chi-square distribution."""
    half_dof = f"({dof} / 2)"
    return _tail_integral(
        chi2,
        f"({half_dof} - 1) * ln(@x) - @x / 2 - {half_dof} * ln(2) - lgamma({half_dof})",
    )


def with_xxh64(relation: str, key: str) -> str:
    """Return a query that adds `xxh64`, the XXH64 hash (seed 0) of the 8-byte `key`, to `relation`."""
    modulus = f"{2**64}::UHUGEINT"
    steps = [
        f"h * {_P2}::UHUGEINT",
        "(h << 31) + (h >> 33)",
        f"h * {_P1}::UHUGEINT",
        f"xor(h, {_P5 + 8}::UHUGEINT)",
        "(h << 27) + (h >> 37)",
        f"h * {_P1}::UHUGEINT + {_P4}::UHUGEINT",
        f"xor(h, h >> 33) * {_P2}::UHUGEINT",
        f"xor(h, h >> 29) * {_P3}::UHUGEINT",
        "xor(h, h >> 32)",
    ]
    query = f"SELECT *, ({key}::HUGEINT + {2**64})::UHUGEINT % {modulus} AS h FROM {relation}"
    for step in steps:
        query = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({query})"
    return f"SELECT * RENAME (h AS xxh64) FROM ({query})"


def format_fixed(value: str, decimals: int, suffix: str = "") -> str:
    """Return SQL that formats a number to `decimals` places, rounding half to even."""
    rounded = f"round_even(round(abs({value}) * {10**decimals}, 9), 0) / {10**decimals}"
    formatted = (
        f"if({value} < 0, '-', '') || printf('%.{decimals}f', {rounded}) || '{suffix}'"
    )
    return f"if({value} IS NULL, 'n/a', {formatted})"
