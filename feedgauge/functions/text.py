"""Number formatting for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def _format_signed(value: Column, magnitude: Column, pattern: str) -> Column:
    """Format a rounded magnitude with the sign of `value`, even if the magnitude rounded to zero."""
    formatted = F.format_string(pattern, magnitude)
    return (
        F.when(value.isNull(), MISSING)
        .when(value < 0, F.concat(F.lit("-"), formatted))
        .otherwise(formatted)
    )


def format_fixed(value: Column, decimals: int = 0) -> Column:
    """Format `value` to `decimals` places, rounding half to even."""
    magnitude = F.bround(F.abs(value.cast("double")), decimals)
    return _format_signed(value, magnitude, f"%.{decimals}f")


def format_percent(fraction: Column, decimals: int = 2) -> Column:
    """Format a fraction as a percentage, e.g. `-3.10%`, rounding half to even."""
    magnitude = F.bround(F.abs(fraction) * 100, decimals)
    return _format_signed(fraction, magnitude, f"%.{decimals}f%%")
