"""Statistical models fitted to experiment data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import AB_ARMS, AB_PAIR, AB_WEEK
from feedgauge.operators.experiments import ctr_models, rate_model, uplift
from feedgauge.operators.experiments.study import ArmPair, filter_experiment_events
from feedgauge.periods import Period
from feedgauge.plans.experiments import user_ctr
from feedgauge.session import materialize
from feedgauge.sources.inputs import read_feed, read_logs


def ctr_prior_fit(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    arms: Sequence[int] = AB_ARMS,
) -> DataFrame:
    """Estimate the CTR smoothing prior and its strength for each arm."""
    return ctr_models.fit_ctr_prior(user_ctr(spark, data_dir, period, arms))


def ctr_mixture_fit(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK, arm: int = AB_PAIR[1]
) -> DataFrame:
    """Fit a mixture of low- and high-CTR components to a bimodal arm.

    The result includes each user's probability of belonging to the high-CTR component.
    """
    return ctr_models.fit_ctr_mixture(
        materialize(user_ctr(spark, data_dir, period, [arm])), arm
    )


def like_rate_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Model the treatment effect on likes per view as a joint function of os, gender and age."""
    events = filter_experiment_events(read_feed(spark, data_dir), period, [pair])
    return rate_model.fit_like_rates(events, treatment=pair[1])


def user_uplift_scores(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Predict each user's CTR uplift from the treatment, for use in a targeted rollout."""
    return uplift.compute_uplift_scores(*read_logs(spark, data_dir), period, pair)


def uplift_calibration(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    bands: int = 5,
) -> DataFrame:
    """Check uplift calibration by comparing predicted and observed effects per score band."""
    return uplift.compute_uplift_by_band(
        user_uplift_scores(spark, data_dir, period, pair), pair, bands
    )
