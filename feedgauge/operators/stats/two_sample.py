"""Grouped two-sample tests, computed in a single job.

The `group` column identifies each row's arm. `control` and `treatment` are arm codes, or the
names of columns that hold them, so each `by` group can compare different arms. Null and NaN
values are ignored. `groups` lists `by` keys that must appear in the output even without any rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.distributions import normal_p_value, student_p_value
from feedgauge.operators.ordering import running_sum_by_quantile_range

SIDES = ("control", "treatment")


def compute_arm_moments(
    df: DataFrame,
    value_col: str,
    control: int | str = "control",
    treatment: int | str = "treatment",
    *,
    by: Sequence[str] = (),
    group: str = "exp_group",
    groups: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each arm's `n_*`, `mean_*` and sample `var_*`, plus the aggregates in `also`."""
    aggregates = []
    for side in SIDES:
        x = f"x_{side}"
        aggregates += [
            f"count({x}) AS n_{side}",
            f"avg({x}) AS mean_{side}",
            # Force zero variance for constant samples: merging partial variances can leave a
            # small positive floating-point error.
            f"var_samp({x}) * if(min({x}) = max({x}), 0, 1) AS var_{side}",
        ]
    samples = _with_arm_values(df, value_col, control, treatment, group, groups)
    return samples.groupBy(*by).agg(*map(F.expr, aggregates), *also)


def compute_weighted_moments(
    df: DataFrame,
    value_col: str,
    weight: str,
    *,
    by: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Like `compute_arm_moments`, for a frequency table where each row represents `weight` units."""
    aggregates = []
    for side in SIDES:
        x = f"x_{side}"
        n = f"sum({weight}) FILTER (WHERE {x} IS NOT NULL)"
        total = f"sum({weight} * {x})"
        sum_sq_dev = f"abs(sum({weight} * {x} * {x}) - pow({total}, 2) / {n})"
        aggregates += [
            f"coalesce({n}, 0) AS n_{side}",
            f"{total} / {n} AS mean_{side}",
            f"try_divide({sum_sq_dev}, {n} - 1) * if(min({x}) = max({x}), 0, 1) AS var_{side}",
        ]
    samples = _with_arm_values(df, value_col, *SIDES, "exp_group", groups)
    return samples.groupBy(*by).agg(*map(F.expr, aggregates))


def welch_ttest(
    df: DataFrame,
    value_col: str,
    control: int | str = "control",
    treatment: int | str = "treatment",
    *,
    by: Sequence[str] = (),
    group: str = "exp_group",
    groups: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Run a two-sided Welch's t-test per group.

    Returns the arm moments, `mean_diff`, `se`, `t`, `dof` and `p_value`. Differences are control
    minus treatment. `t`, `dof` and `p_value` are null when an arm has fewer than two values or
    both arms have zero variance.
    """
    moments = compute_arm_moments(
        df, value_col, control, treatment, by=by, group=group, groups=groups, also=also
    )
    return welch_from_moments(moments)


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Add the `welch_ttest` result columns to the output of `compute_arm_moments`."""
    a, b = (f"try_divide(var_{side}, n_{side})" for side in SIDES)
    dof_denom = f"try_divide(pow({a}, 2), n_control - 1) + try_divide(pow({b}, 2), n_treatment - 1)"
    test_stats = moments.selectExpr(
        "*",
        "mean_control - mean_treatment AS mean_diff",
        f"sqrt({a} + {b}) AS se",
        f"try_divide(mean_control - mean_treatment, sqrt({a} + {b})) AS t",
        f"try_divide(pow({a} + {b}, 2), {dof_denom}) AS dof",
    )
    return test_stats.withColumn("p_value", student_p_value(F.col("t"), F.col("dof")))


def mann_whitney(
    df: DataFrame,
    value_col: str,
    control: int | str = "control",
    treatment: int | str = "treatment",
    *,
    by: Sequence[str] = (),
    group: str = "exp_group",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test per group.

    Returns `n_control`, `n_treatment`, `u`, `z` and `p_value`. `u` is the number of pairs in which
    the control value is greater, with ties counted as 0.5. It is computed from a running count
    over the distinct values, so no cross join is needed and ties add no overhead. The p-value
    uses the normal approximation with tie and continuity corrections. `u`, `z` and `p_value` are
    null when an arm is empty or all values are tied.
    """
    counts = (
        _with_arm_values(df, value_col, control, treatment, group, groups)
        .groupBy(*by, F.expr("coalesce(x_control, x_treatment) AS x"))
        .agg(F.expr("count(x_control) AS a"), F.expr("count(x_treatment) AS b"))
    )
    is_testable = "sum(a) > 0 AND sum(b) > 0 AND count(x) > 1"
    sums = (
        running_sum_by_quantile_range(counts, "b", "x", by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(a), 0) AS n_control"),
            F.expr("coalesce(sum(b), 0) AS n_treatment"),
            F.expr(f"if({is_testable}, sum(a * (before + b / 2)), NULL) AS u"),
            F.expr("double(sum(a)) * sum(b) AS pairs"),
            F.expr("double(sum(a + b)) AS n"),
            F.expr("sum(pow(a + b, 3) - (a + b)) AS ties"),
        )
    )
    sigma = "sqrt(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1))))"
    test_stats = sums.selectExpr(
        *by,
        "n_control",
        "n_treatment",
        "u",
        f"try_divide(abs(u - pairs / 2) - 0.5, {sigma}) AS z",
    )
    return test_stats.withColumn("p_value", normal_p_value(F.expr("if(z < 0, 0, z)")))


def _with_arm_values(
    df: DataFrame,
    value_col: str,
    control: int | str,
    treatment: int | str,
    group: str,
    groups: DataFrame | None,
) -> DataFrame:
    """Add `x_control` and `x_treatment`, set to the value for rows in that arm and else null."""
    columns = [
        f"if({group} = {arm} AND NOT isnan({value_col}), double({value_col}), NULL) AS x_{side}"
        for side, arm in zip(SIDES, (control, treatment))
    ]
    samples = df.selectExpr("*", *columns)
    return (
        samples
        if groups is None
        else samples.unionByName(groups, allowMissingColumns=True)
    )
