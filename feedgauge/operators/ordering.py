"""Running aggregates over groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows
instead, apply the window within each range, and join a small table of per-range offsets to
combine the results across ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.operators.joins import broadcast_if_small, null_safe_join
from feedgauge.session import materialize_with_metrics, get_shuffle_partitions

MAX_RANGES = 1024
RANGE_ROWS = 100_000
"""Approximate minimum number of rows per quantile range."""

_RANGE_COLUMN = "_range"


def running_sum(
    rows: DataFrame, value: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the sum of `value` over a group's preceding rows, and the group's `total`.

    Ties in `order` are broken arbitrarily.
    """
    ranged_df, num_ranges = _assign_range_ids(rows, [*by, *order])
    range_window = Window.partitionBy(_RANGE_COLUMN, *by).orderBy(*order)
    result = _repartition_by_range_id(ranged_df, num_ranges).withColumns(
        _build_window_sums(value, range_window)
    )
    if num_ranges > 1:
        range_sums = ranged_df.groupBy(_RANGE_COLUMN, *by).agg(
            F.sum(value).alias("part")
        )
        offsets = (
            range_sums.withColumns(
                _build_window_sums(
                    "part", Window.partitionBy(*by).orderBy(_RANGE_COLUMN)
                )
            )
            .selectExpr(
                _RANGE_COLUMN, *by, "before AS _earlier", "total - part AS _elsewhere"
            )
            .filter("_earlier != 0 OR _elsewhere != 0")
        )
        result = _join_range_offsets(result, offsets, by, num_ranges).withColumns(
            {
                "before": F.expr("before + coalesce(_earlier, 0)"),
                "total": F.expr("total + coalesce(_elsewhere, 0)"),
            }
        )
    return result.select(*rows.columns, "before", "total")


def running_sum_by_quantile_range(
    rows: DataFrame, value: str, number: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `running_sum` in one shuffle, ordered by a numeric column with few ties per group.

    Range boundaries are approximate quantiles collected while the rows are materialized. The
    approximation error affects only how evenly the ranges are sized.
    """
    num_ranges = min(get_shuffle_partitions(rows.sparkSession), MAX_RANGES)
    probabilities = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    quantiles_expr = F.expr(
        f"approx_percentile(double({number}), array({probabilities}), {8 * num_ranges})"
    )
    materialized_df, metrics = materialize_with_metrics(
        rows, n=F.count("*"), quantiles=quantiles_expr
    )
    stride = math.ceil(RANGE_ROWS * num_ranges / max(metrics["n"], 1))
    boundaries = list(metrics["quantiles"] or [])[stride::stride]
    ranged_df = materialized_df.withColumn(
        _RANGE_COLUMN, _bucketize(number, boundaries)
    )
    result = ranged_df.withColumns(
        _build_window_sums(
            value, Window.partitionBy(_RANGE_COLUMN, *by).orderBy(number)
        )
    )
    if boundaries:
        range_sums, num_offsets = _compute_range_offsets(ranged_df, value, by)
        offsets = range_sums.selectExpr(
            _RANGE_COLUMN, *by, "before AS _earlier", "total AS _whole"
        )
        joined = null_safe_join(
            result, broadcast_if_small(offsets, num_offsets), [_RANGE_COLUMN, *by]
        )
        result = joined.selectExpr(
            *rows.columns, "before + _earlier AS before", "_whole AS total"
        )
    return result.select(*rows.columns, "before", "total")


def running_min(
    rows: DataFrame, value: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `least`, the running minimum of `value` per group, including the current row and ties."""
    ranged_df, num_ranges = _assign_range_ids(rows, [*by, *order])
    range_window = Window.partitionBy(_RANGE_COLUMN, *by).orderBy(*order)
    result = _repartition_by_range_id(ranged_df, num_ranges).withColumn(
        "least", F.min(value).over(range_window)
    )
    if num_ranges > 1:
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_mins = (
            ranged_df.groupBy(_RANGE_COLUMN, *by)
            .agg(F.min(value).alias("part"))
            .select(
                _RANGE_COLUMN,
                *by,
                F.min("part").over(preceding_window).alias("_earlier"),
            )
            .filter("_earlier IS NOT NULL")
        )
        result = _join_range_offsets(result, preceding_mins, by, num_ranges)
        result = result.withColumn("least", F.least("least", "_earlier"))
    return result.select(*rows.columns, "least")


def with_row_position(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the zero-based row number within a group, and `total`, the group size."""
    numbered_df = running_sum(rows.withColumn("_one", F.lit(1)), "_one", order, by)
    return numbered_df.drop("_one").withColumnRenamed("before", "position")


def running_sum_by_hash_range(
    rows: DataFrame, value: str, order: Sequence[str], by: Sequence[str], buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with `before`, as in `running_sum`, and a DataFrame of each group's `total`.

    The first `order` column must be a uniform 64-bit hash. Its leading bits split every group into
    `buckets` equal ranges without sampling, so the rows are shuffled once and never materialized.
    The input is scanned twice and must be deterministic.
    """
    ranged_df = rows.withColumn(_RANGE_COLUMN, hash_range(F.col(order[0]), buckets))
    range_sums, num_offsets = _compute_range_offsets(ranged_df, value, by)
    offsets = broadcast_if_small(
        range_sums.selectExpr(_RANGE_COLUMN, *by, "before AS _earlier"), num_offsets
    )
    local_sum = _build_window_sums(
        value, Window.partitionBy(_RANGE_COLUMN, *by).orderBy(*order)
    )["before"]
    joined = null_safe_join(
        ranged_df.withColumn("before", local_sum), offsets, [_RANGE_COLUMN, *by]
    )
    return (
        joined.select(*rows.columns, F.expr("before + _earlier AS before")),
        range_sums.select(*by, "total").distinct(),
    )


def hash_range(hash_col: Column, num_ranges: int) -> Column:
    """Map a 64-bit hash to a zero-based index among `num_ranges` equal, ascending ranges."""
    return F.shiftright((F.shiftright(hash_col, 32) + 2**31) * num_ranges, 32).cast(
        "int"
    )


def _bucketize(number: str, boundaries: Sequence[float]) -> Column:
    """Find a number's bucket index by binary search. Null maps to the first and NaN to the last."""
    sorted_bounds = sorted({bound for bound in boundaries if not math.isnan(bound)})
    bounds_sql = ", ".join(f"'{bound!r}'" for bound in sorted_bounds)
    steps = ", ".join(
        str(1 << bit) for bit in range(len(sorted_bounds).bit_length(), -1, -1)
    )
    condition = f"double({number}) >= get(cast(array({bounds_sql}) AS array<double>), _low + _step - 1)"
    return F.expr(
        f"aggregate(array({steps}), 0, (_low, _step) -> _low + if({condition}, _step, 0))"
    )


def _compute_range_offsets(
    ranged_df: DataFrame, value: str, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize `before` and `total` per range and group; return the table and its row count."""
    range_sums = ranged_df.groupBy(_RANGE_COLUMN, *by).agg(F.sum(value).alias("part"))
    range_sums = range_sums.withColumns(
        _build_window_sums("part", Window.partitionBy(*by).orderBy(_RANGE_COLUMN))
    )
    range_sums, metrics = materialize_with_metrics(range_sums, n=F.count("*"))
    return range_sums, metrics["n"]


def _assign_range_ids(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a range ID to each row. Boundaries are sampled, so materialize to keep them stable."""
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    ranged_df, metrics = materialize_with_metrics(
        partitioned_df, last=F.max(_RANGE_COLUMN)
    )
    return ranged_df, (metrics["last"] or 0) + 1


def _repartition_by_range_id(ranged_df: DataFrame, num_ranges: int) -> DataFrame:
    """Partition directly by range ID. Hash partitioning would put several ranges in some tasks."""
    return ranged_df.repartitionById(max(num_ranges, 2), _RANGE_COLUMN)


def _build_window_sums(value: str, window: WindowSpec) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "total": F.sum(value).over(full_window),
    }


def _join_range_offsets(
    rows: DataFrame, offsets: DataFrame, by: Sequence[str], num_ranges: int
) -> DataFrame:
    """Left-join the offsets. Only a range's first and last groups can span multiple ranges."""
    return null_safe_join(
        rows, broadcast_if_small(offsets, 2 * num_ranges), [_RANGE_COLUMN, *by], "left"
    )
