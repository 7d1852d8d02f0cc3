"""Experiment analyses with exact, deterministic results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import (
    AA_PAIR,
    AA_WEEK,
    AB_ARMS,
    AB_PAIR,
    AB_PAIRS,
    AB_WEEK,
    REPORT_DAY,
)
from feedgauge.operators.events import filter_period, filter_arms
from feedgauge.operators.experiments import effects, health, sessions, users
from feedgauge.operators.experiments.register import ExperimentRegistry
from feedgauge.operators.experiments.study import (
    SMOOTHING_ALPHA,
    ArmPair,
    Study,
    filter_experiment_events,
)
from feedgauge.operators.reshape import SEGMENT_COLUMNS
from feedgauge.operators.stats.histograms import compute_histogram
from feedgauge.periods import Period
from feedgauge.session import materialize
from feedgauge.sources.inputs import read_feed, read_logs, read_table

PRE_PERIOD_DAYS = 7

_SIZE_COLUMNS = ("n_control", "n_treatment")
_MEAN_COLUMNS = ("mean_control", "mean_treatment")
_WELCH_COLUMNS = ("t", "dof", "p_value")


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    arms: Sequence[int] = AB_ARMS,
) -> DataFrame:
    """Compute likes, views and CTR per user and arm."""
    return users.user_ctr(
        filter_arms(filter_period(read_feed(spark, data_dir), period), arms)
    )


def arm_summary(
    spark: SparkSession,
    data_dir: str,
    aa_period: Period = AA_WEEK,
    ab_period: Period = AB_WEEK,
) -> DataFrame:
    """Summarize each arm's size and CTR before (period `aa`) and during (`ab`) the experiment."""
    feed = read_feed(spark, data_dir).filter("exp_group IS NOT NULL")
    aa_events = filter_period(feed, aa_period).withColumn("period", F.lit("aa"))
    events = aa_events.unionByName(
        filter_period(feed, ab_period).withColumn("period", F.lit("ab"))
    )
    keys = ["period", "exp_group"]
    return users.summarize_arms(users.user_ctr(events, keys), keys)


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    alpha: float = SMOOTHING_ALPHA,
) -> DataFrame:
    """Shrink each user's CTR toward the arm's CTR to reduce noise from users with few views."""
    study = Study.of_feed(
        read_feed(spark, data_dir), period, [pair]
    ).with_ratio_metrics(alpha)
    measures = ("likes", "views", "ctr", "arm_ctr", "smoothed_ctr")
    return study.units.select("exp_group", "user_id", *measures)


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Compute each user's likes minus the likes expected at the control arm's CTR."""
    study = Study.of_feed(
        read_feed(spark, data_dir), period, pairs
    ).with_ratio_metrics()
    measures = ("likes", "views", "control_ctr", "linearized_likes")
    return study.units.select("exp_group", "user_id", "control", *measures)


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    arms: Sequence[int] = AB_PAIR,
    buckets: int = users.BUCKETS,
) -> DataFrame:
    """Compute pooled CTR per arm and stable hash bucket of users."""
    return users.bucket_ctr(user_ctr(spark, data_dir, period, arms), buckets)


def user_ctr_shift(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Compare user-level CTR during the experiment with the preceding week."""
    feed = read_feed(spark, data_dir)
    enrolled = users.user_ctr(filter_experiment_events(feed, period, [pair]))
    return users.compute_ctr_shift(
        enrolled, filter_period(feed, period.before(PRE_PERIOD_DAYS))
    )


def metric_histograms_auto(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Compute histograms of CTR and linearized likes, with automatic bins shared by both arms."""
    study = Study.of_feed(
        read_feed(spark, data_dir), period, [pair]
    ).with_ratio_metrics()
    values = study.per_metric(["ctr", "linearized_likes"]).units
    return compute_histogram(
        values, "value", "auto", by=["metric"], split=["exp_group"]
    )


def smoothed_ctr_histogram(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    bins: int = 50,
) -> DataFrame:
    """Compute an equal-width histogram of smoothed CTR over each arm's range, with empty bins."""
    smoothed = materialize(smoothed_ctr(spark, data_dir, period, pair))
    counts = compute_histogram(
        smoothed, "smoothed_ctr", bins, by=["exp_group"], keep_empty=True
    )
    return counts.selectExpr("exp_group", "int(bin) AS bin", "lo", "hi", "n")


def mann_whitney_tests(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Run Mann-Whitney U tests on CTR, views and linearized likes for each pair of arms."""
    study = Study.of_feed(
        read_feed(spark, data_dir), period, pairs
    ).with_ratio_metrics()
    return study.per_metric(["ctr", "views", "linearized_likes"]).mann_whitney()


def ctr_quantile_effects(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Compare the arms' raw and smoothed CTR by percentile to detect distribution changes."""
    study = Study.of_feed(
        read_feed(spark, data_dir), period, [pair]
    ).with_ratio_metrics()
    return effects.quantile_effects(study.per_metric(["ctr", "smoothed_ctr"])).drop(
        *study.keys
    )


def capped_activity_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    percent: int = 99,
) -> DataFrame:
    """Test likes and views per user, winsorized so that bots cannot dominate the result."""
    enrolled = Study.of_feed(read_feed(spark, data_dir), period, pairs).materialized()
    study = enrolled.per_metric(["likes", "views"])
    return effects.capped_test(study, percent).selectExpr(
        *study.keys,
        "bigint(cap) AS cap",
        "capped",
        *_SIZE_COLUMNS,
        *_MEAN_COLUMNS,
        *_WELCH_COLUMNS,
    )


def pre_period_adjusted_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Test CTR with CUPED variance reduction, using the preceding week's CTR as the covariate."""
    feed = read_feed(spark, data_dir)
    enrolled = users.user_ctr(filter_experiment_events(feed, period, pairs))
    pre_period_events = filter_period(feed, period.before(PRE_PERIOD_DAYS))
    study = Study.of_units(
        users.with_pre_period_ctr(enrolled, pre_period_events), pairs
    )
    tests = effects.covariate_adjusted_test(study, "ctr", "ctr_before")
    return tests.select(
        *study.keys, "theta", *_SIZE_COLUMNS, *_MEAN_COLUMNS, *_WELCH_COLUMNS
    )


def cumulative_daily_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Test CTR and linearized likes on the cumulative data as of the end of each day."""
    study = Study.day_by_day(
        read_feed(spark, data_dir), period, [pair]
    ).with_ratio_metrics()
    tests = study.per_metric(["ctr", "linearized_likes"]).welch()
    return tests.select("date", "metric", *_SIZE_COLUMNS, "mean_diff", *_WELCH_COLUMNS)


def sequential_ctr_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    effect_scale: float = 0.01,
) -> DataFrame:
    """Test CTR daily with an always-valid p-value that allows early stopping."""
    study = Study.day_by_day(read_feed(spark, data_dir), period, pairs)
    tests = effects.sequential_test(study, "ctr", effect_scale)
    return tests.select(
        *study.keys, *_SIZE_COLUMNS, "mean_diff", "p_value", "sequential_p_value"
    )


def novelty_effects(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Test the change in pooled CTR by days since first exposure to detect novelty effects."""
    return effects.pooled_ctr_test(
        Study.by_exposure_age(read_feed(spark, data_dir), period, pairs)
    )


def detectable_effect(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    pair: ArmPair = AA_PAIR,
) -> DataFrame:
    """Estimate the minimum detectable effect on CTR by experiment duration, using A/A data."""
    study = Study.day_by_day(read_feed(spark, data_dir), period, [pair])
    return effects.detectable_effect(study).selectExpr(
        f"datediff(date, DATE'{period.first}') + 1 AS days",
        "n_control AS n_a",
        "n_treatment AS n_b",
        "mean AS mean_ctr",
        "mde",
        "relative_mde",
    )


def segment_effects(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Test CTR within each os, gender and age segment, correcting for multiple comparisons."""
    events = filter_experiment_events(read_feed(spark, data_dir), period, [pair])
    tests = effects.segment_effects(events, pair)
    return tests.select(
        *SEGMENT_COLUMNS, *_SIZE_COLUMNS, *_MEAN_COLUMNS, *_WELCH_COLUMNS, "q_value"
    )


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test raw, smoothed and linearized CTR for every registered experiment."""
    study = (
        _load_registry(spark, data_dir)
        .study(read_feed(spark, data_dir))
        .with_ratio_metrics()
    )
    tests = study.per_metric(["ctr", "smoothed_ctr", "linearized_likes"]).welch()
    return tests.select(
        "experiment_id", "metric", *_SIZE_COLUMNS, "mean_diff", *_WELCH_COLUMNS
    )


def pooled_ctr_delta_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each registered experiment's change in pooled CTR, with a confidence interval."""
    study = _load_registry(spark, data_dir).study(read_feed(spark, data_dir))
    return effects.pooled_ctr_test(study).drop("control", "treatment")


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch and users seen in both arms."""
    return _load_registry(spark, data_dir).sample_ratios(read_feed(spark, data_dir))


def split_balance_check(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    pair: ArmPair = AA_PAIR,
) -> DataFrame:
    """Check whether two untreated arms are balanced on os, gender and age."""
    return health.split_balance(filter_period(read_feed(spark, data_dir), period), pair)


def arm_retention(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    arms: Sequence[int] = AB_ARMS,
    until: date = REPORT_DAY,
) -> DataFrame:
    """Compute feed retention per arm for the days after each user's first exposure."""
    return health.retention(read_feed(spark, data_dir), period, arms, until)


def messenger_guardrail_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Test whether the feed experiment affects messaging after each user's first exposure."""
    feed, messages = read_logs(spark, data_dir)
    exposures = filter_experiment_events(feed, period, [pair])
    units = health.messaging_since_exposure(exposures, filter_period(messages, period))
    tests = Study.of_units(units, [pair]).per_metric(health.MESSAGING_METRICS).welch()
    return tests.select("metric", *_SIZE_COLUMNS, *_MEAN_COLUMNS, *_WELCH_COLUMNS)


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed events and return each session's duration and activity."""
    return sessions.feed_sessions(read_feed(spark, data_dir))


def session_guardrail_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Test whether a treatment affects feed session frequency and duration."""
    units = sessions.compute_session_metrics(
        filter_experiment_events(read_feed(spark, data_dir), period, pairs)
    )
    study = Study.of_units(units, pairs).per_metric(sessions.SESSION_METRICS)
    return study.welch().select(
        *study.keys, *_SIZE_COLUMNS, *_MEAN_COLUMNS, *_WELCH_COLUMNS
    )


def cross_arm_messages(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Measure message volume between arms as an indicator of treatment spillover."""
    feed, messages = read_logs(spark, data_dir)
    return health.cross_arm_messages(
        filter_period(feed, period), filter_period(messages, period)
    )


def _load_registry(spark: SparkSession, data_dir: str) -> ExperimentRegistry:
    return ExperimentRegistry(read_table(spark, data_dir, "experiments"))
