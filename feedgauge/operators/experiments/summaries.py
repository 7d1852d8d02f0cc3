"""Standard test suites for a user-level table with `exp_group`, `user_id`, `likes` and `views`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr
from feedgauge.operators.experiments.study import SMOOTHING_ALPHA, ArmPair, Study
from feedgauge.operators.experiments.users import BUCKETS, bucket_ctr
from feedgauge.operators.reshape import unpivot_metrics, explode_values

WELCH_METRICS = ("ctr", "smoothed_ctr", "bucket_ctr")
RANK_METRICS = ("ctr", "bucket_ctr")


def summarize_ab_test(
    users: DataFrame,
    control: int,
    treatment: int,
    alpha: float = SMOOTHING_ALPHA,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return the `run_ctr_tests` results for one control arm and one treatment arm."""
    study = Study.of_units(users, [(control, treatment)])
    return run_ctr_tests(study, alpha, buckets).drop(*study.keys)


def compare_linearization(users: DataFrame, pairs: Sequence[ArmPair]) -> DataFrame:
    """Return the `linearization_tests` results for each pair of arms."""
    return linearization_tests(Study.of_units(users, pairs))


def run_ctr_tests(
    study: Study, alpha: float = SMOOTHING_ALPHA, buckets: int = BUCKETS
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on CTR for each comparison.

    Welch's test covers raw, smoothed and bucketed CTR; Mann-Whitney covers raw and bucketed CTR.
    `statistic` is Welch's t, or the control arm's U.
    """
    ctr_variants = compute_ctr_variants(study, alpha, buckets)

    def build_study(metrics: Sequence[str]) -> Study:
        units = ctr_variants.filter(F.col("metric").isin(*metrics))
        comparisons = explode_values(study.comparisons, "metric", metrics)
        return Study(units, comparisons, study.size * len(metrics))

    def format_results(
        results: DataFrame, test_name: str, statistic_col: str
    ) -> DataFrame:
        common_cols = (
            *study.keys,
            "metric",
            f"'{test_name}' AS test",
            "n_control",
            "n_treatment",
        )
        return results.selectExpr(
            *common_cols, f"{statistic_col} AS statistic", "p_value"
        )

    rank_results = format_results(
        build_study(RANK_METRICS).mann_whitney(), "mann_whitney", "u"
    )
    return format_results(build_study(WELCH_METRICS).welch(), "welch", "t").unionByName(
        rank_results
    )


def linearization_tests(study: Study) -> DataFrame:
    """Run Welch's t-test per comparison on raw CTR and on the more sensitive linearized likes."""
    metric_study = build_linearization_study(study)
    results = metric_study.welch(also=[F.expr("max(control_ctr) AS control_ctr")])
    result_cols = ("control_ctr", "n_control", "n_treatment", "t", "dof", "p_value")
    return results.select(*metric_study.keys, *result_cols)


def compute_ctr_variants(
    study: Study, alpha: float = SMOOTHING_ALPHA, buckets: int = BUCKETS
) -> DataFrame:
    """Return raw and smoothed CTR per user and CTR per bucket, unpivoted to `metric` and `value`."""
    arm_keys = [*study.keys, "exp_group"]
    users = study.with_columns(ctr=ctr()).with_ratio_metrics(alpha).units
    bucketed = unpivot_metrics(
        bucket_ctr(study.units, buckets, by=arm_keys), arm_keys, ["bucket_ctr"]
    )
    return unpivot_metrics(users, arm_keys, ["ctr", "smoothed_ctr"]).unionByName(
        bucketed
    )


def build_linearization_study(study: Study) -> Study:
    """Split each comparison into CTR and linearized likes, keeping `control_ctr` on the units."""
    user_study = study.with_columns(ctr=ctr()).with_ratio_metrics()
    return user_study.per_metric(["ctr", "linearized_likes"], keep=["control_ctr"])
