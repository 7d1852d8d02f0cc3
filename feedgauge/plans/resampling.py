"""Resampling-based experiment analyses. Results are deterministic for a given dataset and seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import AA_PAIR, AA_WEEK, AB_PAIR, AB_PAIRS, AB_WEEK
from feedgauge.operators.experiments import resampling
from feedgauge.operators.experiments.resampling import (
    OBSERVED_REPLICATE,
    REPLICATES,
    SAMPLE_SIZE,
    SEED,
)
from feedgauge.operators.experiments.study import ArmPair
from feedgauge.periods import Period
from feedgauge.plans.experiments import user_ctr


def arm_user_sample(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    arms: Sequence[int] = AA_PAIR,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly `size` users with a non-null CTR from each arm, without replacement."""
    users = user_ctr(spark, data_dir, period, arms).filter("ctr IS NOT NULL")
    return resampling.sample_per_arm(users, size, seed)


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    pair: ArmPair = AA_PAIR,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the subsample t-tests used by the A/A check, one row per replicate."""
    users = user_ctr(spark, data_dir, period, pair)
    return resampling.run_subsample_tests(
        users, pair, size, replicates, seed
    ).selectExpr(
        "replicate", "n_control AS n_a", "n_treatment AS n_b", "t", "dof", "p_value"
    )


def bootstrap_ctr_replicates(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return Poisson bootstrap replicates of each arm's pooled CTR and of their difference."""
    users = user_ctr(spark, data_dir, period, pair)
    differences = resampling.compute_bootstrap_differences(
        users, [pair], replicates, seed
    )
    return differences.filter(f"replicate != {OBSERVED_REPLICATE}").drop(
        "control", "treatment"
    )


def bootstrap_difference_interval(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each pair's pooled CTR difference, bootstrap interval and probability of a loss."""
    users = user_ctr(spark, data_dir, period, [arm for pair in pairs for arm in pair])
    differences = resampling.compute_bootstrap_differences(
        users, pairs, replicates, seed
    )
    return resampling.compute_bootstrap_interval(differences)


def rerandomization_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run a nonparametric rerandomization test on the difference in mean CTR."""
    users = user_ctr(spark, data_dir, period, pair)
    return resampling.rerandomization_test(users, pair, replicates, seed)
