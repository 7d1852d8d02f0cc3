"""Chi-square tests on counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.distributions import chi_square_p_value


def even_split_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add `chi2` and `p_value` for a 50/50 split between two counts; null if both are zero."""
    result = df.selectExpr("*", f"try_divide(pow({a} - {b}, 2), {a} + {b}) AS chi2")
    return result.withColumn("p_value", chi_square_p_value(F.col("chi2"), F.lit(1)))


def independence_test(
    category_counts: DataFrame, a: str, b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's test of independence between arm and category, given one row per category.

    Returns the arms' totals, `categories`, `chi2`, `dof` and `p_value`. The last three are null
    if an arm is empty or there is only one category.
    """
    sums = category_counts.groupBy(*by).agg(
        F.expr(f"coalesce(sum({a}), 0) AS {a}"),
        F.expr(f"coalesce(sum({b}), 0) AS {b}"),
        F.expr(f"count_if({a} + {b} > 0) AS categories"),
        F.expr(f"sum(try_divide(pow({a} - {b}, 2), {a} + {b})) AS imbalance"),
    )
    # With two arms the statistic follows from these sums, so expected counts need no second pass.
    n = f"double({a} + {b})"
    chi2 = f"pow({n}, 2) / 4 / {a} / {b} * greatest(imbalance - pow({a} - {b}, 2) / {n}, 0)"
    is_testable = f"{a} > 0 AND {b} > 0 AND categories > 1"
    result = sums.selectExpr(
        *by,
        a,
        b,
        "categories",
        f"if({is_testable}, {chi2}, NULL) AS chi2",
        f"if({is_testable}, categories - 1, NULL) AS dof",
    )
    return result.withColumn("p_value", chi_square_p_value(F.col("chi2"), F.col("dof")))
