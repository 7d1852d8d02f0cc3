"""Approximate aggregates from mergeable sketches, for when exact ones would shuffle every user."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.events import filter_attributed
from feedgauge.operators.experiments.users import user_ctr
from feedgauge.operators.reshape import (
    DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_metrics,
    unpivot_dimensions,
)

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILE_PERCENTS = (5, 25, 50, 75, 95, 99)


def user_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of `user_id`."""
    return F.hll_sketch_agg("user_id", HLL_PRECISION)


def merge_counted_sketches(rows: DataFrame) -> DataFrame:
    """Sum `n_rows` and union `sketch`, grouping by all other columns."""
    key_columns = [name for name in rows.columns if name not in ("n_rows", "sketch")]
    return rows.groupBy(*key_columns).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )


def build_daily_user_sketches(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build one `sketch` of feed users per date and segment."""
    by_profile = filter_attributed(feed).groupBy(utc_date().alias("date"), *dimensions)
    profile_sketches = by_profile.agg(user_sketch().alias("sketch"))
    by_segment = unpivot_dimensions(profile_sketches, dimensions).groupBy(
        "date", *SEGMENT_COLUMNS
    )
    return by_segment.agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `users` per segment across the given daily sketches, e.g. a date range."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*SEGMENT_COLUMNS).agg(estimate.alias("users"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative users for each segment and date with a sketch."""
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS).orderBy(F.unix_date("date"))

    def estimate_since(start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(segment_window.rangeBetween(start, 0))
        )

    return sketches.select(
        "date",
        *SEGMENT_COLUMNS,
        F.hll_sketch_estimate("sketch").alias("dau"),
        estimate_since(-6).alias("wau"),
        estimate_since(Window.unboundedPreceding).alias("users_to_date"),
    )


def estimate_daily_quantiles(
    feed: DataFrame,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of per-user likes, views and CTR for each date and experiment arm."""
    enrolled_events = filter_attributed(feed).filter("exp_group IS NOT NULL")
    user_metrics = user_ctr(enrolled_events, by=[utc_date().alias("date"), "exp_group"])
    probabilities = [pct / 100 for pct in percents]
    summaries = (
        unpivot_metrics(user_metrics, ["date", "exp_group"], ["likes", "views", "ctr"])
        .filter("value IS NOT NULL")
        .groupBy("date", "exp_group", "metric")
        .agg(
            F.expr("count(*) AS n"),
            F.percentile_approx(
                "value", probabilities, math.ceil(1 / rank_error)
            ).alias("quantiles"),
        )
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(percents)), "quantiles")).alias(
        "pct", "value"
    )
    return summaries.select("*", exploded).select(
        "date", "exp_group", "metric", "pct", "n", "value"
    )


def find_heavy_users(
    feed: DataFrame, messages: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find readers, senders and receivers with at least `share` of their role's daily rows.

    Runs in one pass with a frequent-items sketch per date and role. The sketch error is at most
    `share / 10`, so all users at or above `share` are returned and none below `share / 2`.
    """
    role_events = feed.selectExpr(
        "event_time", "'reader' AS role", "user_id"
    ).unionByName(
        messages.selectExpr(
            "event_time",
            "stack(2, 'sender', user_id, 'receiver', receiver_id) AS (role, user_id)",
        )
    )
    top_k_expr = (
        f"approx_top_k(user_id, {math.ceil(2 / share)}, {math.ceil(30 / share)}) AS top"
    )
    return (
        filter_attributed(role_events)
        .groupBy(utc_date().alias("date"), "role")
        .agg(F.expr(top_k_expr), F.expr("count(*) AS total"))
        .selectExpr("date", "role", "inline(top) AS (user_id, n_rows)", "total")
        .filter(F.col("n_rows") >= 0.75 * share * F.col("total"))
    )
