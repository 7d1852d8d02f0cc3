"""Core product metrics. Ratios with a zero or null denominator are null, never an error or NaN."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def likes_and_views() -> list[Column]:
    """Return aggregates that count `likes` and `views` in feed events, by exact match on `action`."""
    return [
        F.expr("count_if(action = 'like') AS likes"),
        F.expr("count_if(action = 'view') AS views"),
    ]


def totals(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing null to zero."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def ctr(likes: Column | str = "likes", views: Column | str = "views") -> Column:
    """Return the click-through rate (CTR), defined as likes per view."""
    return F.try_divide(likes, views)


def pooled_ctr(likes: Column | str = "likes", views: Column | str = "views") -> Column:
    """Return an aggregate that divides total likes by total views."""
    return F.try_divide(F.sum(likes), F.sum(views))


def smoothed_ratio(
    numerator: str, denominator: str, prior: Column, alpha: float
) -> Column:
    """Return the ratio shrunk toward `prior` by adding `alpha` pseudo-observations at that rate."""
    return F.try_divide(F.col(numerator) + alpha * prior, F.col(denominator) + alpha)


def linearized_ratio(numerator: str, denominator: str, expected_rate: Column) -> Column:
    """Linearize a ratio as `numerator - expected_rate * denominator` (Budylin et al., 2018)."""
    return F.col(numerator) - expected_rate * F.col(denominator)


def relative_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the relative change, `value / baseline - 1`."""
    return F.try_divide(value, baseline) - 1
