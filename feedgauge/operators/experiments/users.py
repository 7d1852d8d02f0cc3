"""Per-user and per-bucket metrics, the inputs to every experiment analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.measures import ctr, likes_and_views, pooled_ctr, totals

BUCKETS = 50


def user_ctr(feed: DataFrame, by: Sequence[Column | str] = ("exp_group",)) -> DataFrame:
    """Compute `likes`, `views` and `ctr` per `by` group and user.

    A user seen in two arms gets a row in each.
    """
    valid_events = feed.filter("user_id IS NOT NULL")
    return (
        valid_events.groupBy(*by, "user_id")
        .agg(*likes_and_views())
        .withColumn("ctr", ctr())
    )


def get_first_exposures(feed: DataFrame) -> DataFrame:
    """Return the time of each user's first event in each arm as `exposed_at`."""
    valid_events = feed.filter("user_id IS NOT NULL AND exp_group IS NOT NULL")
    return valid_events.groupBy("exp_group", "user_id").agg(
        F.expr("min(event_time) AS exposed_at")
    )


def summarize_arms(users: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Compute each arm's size, totals, pooled CTR, and mean and standard deviation of user CTR."""
    return users.groupBy(*by).agg(
        F.expr("count(*) AS users"),
        F.expr("count(ctr) AS users_with_ctr"),
        *totals(["likes", "views"]),
        pooled_ctr().alias("pooled_ctr"),
        F.expr("avg(ctr) AS mean_ctr"),
        F.expr("stddev_samp(ctr) AS sd_ctr"),
    )


def bucket_ctr(
    users: DataFrame, buckets: int = BUCKETS, by: Sequence[str] = ("exp_group",)
) -> DataFrame:
    """Aggregate each arm's users into stable hash buckets, whose CTRs are approximately normal."""
    bucket = hash_bucket("user_id", buckets).alias("bucket")
    return users.groupBy(*by, bucket).agg(
        F.expr("count(*) AS users"),
        *totals(["likes", "views"]),
        pooled_ctr().alias("bucket_ctr"),
    )


def with_pre_period_ctr(users: DataFrame, pre_period_feed: DataFrame) -> DataFrame:
    """Add `views_before` and `ctr_before` from pre-period events, regardless of their arm."""
    pre_period_metrics = user_ctr(pre_period_feed, by=()).selectExpr(
        "user_id", "views AS views_before", "ctr AS ctr_before"
    )
    return users.join(pre_period_metrics, "user_id", "left").fillna({"views_before": 0})


def compute_ctr_shift(users: DataFrame, pre_period_feed: DataFrame) -> DataFrame:
    """Compute each user's change in CTR since the pre-period, and its direction."""
    return with_pre_period_ctr(users, pre_period_feed).selectExpr(
        "exp_group",
        "user_id",
        "views_before",
        "views",
        "ctr_before",
        "ctr",
        "ctr - ctr_before AS shift",
        """CASE WHEN ctr > ctr_before THEN 'up' WHEN ctr < ctr_before THEN 'down'
                WHEN ctr = ctr_before THEN 'same' ELSE 'unknown' END AS direction""",
    )


def count_users_by_outcome(users: DataFrame) -> DataFrame:
    """Count the `users` with each (arm, likes, views) combination.

    Resampling and model fitting use this frequency table because it has far fewer rows than there
    are users: n events can produce only about n^(2/3) distinct outcomes.
    """
    return users.groupBy("exp_group", "likes", "views").agg(F.expr("count(*) AS users"))
