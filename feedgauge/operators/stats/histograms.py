"""Equal-width histograms for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.joins import broadcast_if_small, null_safe_join
from feedgauge.operators.ordering import running_sum_by_quantile_range
from feedgauge.operators.stats.quantiles import (
    interpolated_quantile,
    value_counts,
    drop_missing_values,
)
from feedgauge.session import materialize_with_metrics

# Floating-point tolerance, in bin widths: values this close below an edge are treated as on it.
_EDGE_TOLERANCE = 1e-9


def compute_histogram(
    df: DataFrame,
    value: str,
    bins: int | Column | Literal["auto"] = "auto",
    *,
    by: Sequence[str] = (),
    split: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Count values in equal-width bins, returning `by`, `split`, `bin`, `bins`, `lo`, `hi` and `n`.

    Each `by` group has its own edges, from its minimum to its maximum, and the last bin includes
    the maximum. Within a group, each `split` series is counted separately on those shared edges. A
    group with a single distinct value has one bin.

    `bins` is a number, `"auto"` for the finer of Sturges' and the Freedman-Diaconis rule on exact
    quartiles, or an expression per `by` group. Unless it is `"auto"`, `df` is scanned twice and
    should be materialized. Empty bins are included only if `keep_empty` is set.
    """
    if isinstance(bins, int) and bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    if isinstance(bins, str):
        counts = running_sum_by_quantile_range(
            value_counts(df, value, [*by, *split]), "n", "value", by
        )
        num_bins = _auto_bin_count(
            interpolated_quantile(0.75) - interpolated_quantile(0.25)
        )
    else:
        counts = drop_missing_values(df, value).selectExpr(
            *by, *split, f"{value} AS value", "1 AS n"
        )
        num_bins = F.lit(bins)

    bin_specs = counts.groupBy(*by).agg(
        F.expr("double(min(value)) AS origin"),
        F.expr("double(max(value)) - min(value) AS extent"),
        F.when(F.expr("max(value) > min(value)"), num_bins)
        .otherwise(1)
        .cast("long")
        .alias("bins"),
    )
    bin_index = (
        f"floor(try_divide(bins * (value - origin), extent) + {_EDGE_TOLERANCE})"
    )
    series_keys = [*by, *split, "bins", "origin", "extent"]
    histogram = (
        _with_bin_edges(counts, bin_specs, by)
        .groupBy(*series_keys, F.expr(f"least({bin_index}, bins - 1) AS bin"))
        .agg(F.expr("sum(n) AS n"))
    )
    if keep_empty:
        histogram = _with_empty_bins(histogram, series_keys)
    return histogram.selectExpr(
        *by,
        *split,
        "bin",
        "bins",
        "origin + bin * extent / bins AS lo",
        "origin + (bin + 1) * extent / bins AS hi",
        "n",
    )


def _auto_bin_count(iqr: Column) -> Column:
    # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error.
    sturges = F.expr("length(bin(sum(n) - 1)) + 1")
    freedman_diaconis = F.try_divide(
        F.expr("(max(value) - min(value)) * cbrt(sum(n))"), 2 * iqr
    )
    return F.greatest(sturges, F.ceil(freedman_diaconis))


def _with_bin_edges(
    counts: DataFrame, bin_specs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the group's `origin`, `extent` and `bins` to each row."""
    if not by:
        bin_spec = bin_specs.first()
        literals = {
            name: F.lit(bin_spec[name]).cast(dtype) for name, dtype in bin_specs.dtypes
        }
        return counts.withColumns(literals)
    bin_specs, metrics = materialize_with_metrics(bin_specs, groups=F.count("*"))
    return null_safe_join(counts, broadcast_if_small(bin_specs, metrics["groups"]), by)


def _with_empty_bins(histogram: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    counts_by_bin = F.expr("map_from_entries(collect_list(struct(bin, n))) AS per_bin")
    return (
        histogram.groupBy(*series_keys)
        .agg(counts_by_bin)
        .selectExpr("*", "explode(sequence(0, bins - 1)) AS bin")
        .selectExpr(*series_keys, "bin", "coalesce(per_bin[bin], 0) AS n")
    )
