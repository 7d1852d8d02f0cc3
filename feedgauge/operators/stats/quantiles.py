"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.ordering import running_sum_by_quantile_range


def drop_missing_values(df: DataFrame, value_col: str) -> DataFrame:
    """Drop rows where `value_col` is null or NaN."""
    return df.filter(f"{value_col} IS NOT NULL AND NOT isnan({value_col})")


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count `n` of each distinct non-missing `value` per group."""
    grouped = drop_missing_values(df, value_col).groupBy(
        *by, F.expr(f"{value_col} AS value")
    )
    return grouped.agg(F.expr("count(*) AS n"))


def compute_percentiles(
    df: DataFrame, value_col: str, percentiles: Iterable[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group.

    For each `pct`, `value` is the k-th smallest value, where k is pct * n / 100 rounded up.
    """
    ranked = running_sum_by_quantile_range(
        value_counts(df, value_col, by), "n", "value", by
    )
    pct_array = f"array({', '.join(str(int(pct)) for pct in percentiles)})"
    rank_filter = "pct -> greatest((pct * total + 99) div 100, 1) BETWEEN before + 1 AND before + n"
    return ranked.selectExpr(
        *by, f"explode(filter({pct_array}, {rank_filter})) AS pct", "value"
    )


def interpolated_quantile(probability: float) -> Column:
    """Build an aggregate expression for a linearly interpolated quantile.

    Apply it to the running sum of `value_counts`.
    """
    position = f"((total - 1) * double({probability}))"
    lower, upper = (
        f"max(if({round_fn}({position}) >= before, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")
