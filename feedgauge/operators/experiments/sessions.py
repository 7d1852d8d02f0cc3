"""Sessionization of feed events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import likes_and_views, totals
from feedgauge.functions.times import slot_start
from feedgauge.operators.events import filter_attributed

SESSION_GAP = timedelta(minutes=30)
SESSION_METRICS = ("sessions", "minutes", "events_per_session")


def feed_sessions(feed: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per arm, user and session. Inactivity longer than `gap` ends a session.

    Events are pre-aggregated into time buckets of width `gap` to avoid sorting them. No session
    boundary can fall within a bucket, so its first and last timestamps are sufficient, and even a
    continuously active account produces only one row per bucket.
    """
    time_buckets = (
        filter_attributed(feed)
        .groupBy("exp_group", "user_id", slot_start(width=gap))
        .agg(
            F.expr("min(unix_micros(event_time)) AS opens"),
            F.expr("max(unix_micros(event_time)) AS closes"),
            F.expr("count(*) AS n_rows"),
            *likes_and_views(),
        )
    )
    user_window = "OVER (PARTITION BY exp_group, user_id ORDER BY opens)"
    is_new_session = (
        f"opens - lag(closes) {user_window} > {gap // timedelta(microseconds=1)}"
    )
    return (
        time_buckets.selectExpr("*", f"{is_new_session} AS after_pause")
        .selectExpr("*", f"count(if(after_pause, 1, NULL)) {user_window} AS visit")
        .groupBy("exp_group", "user_id", "visit")
        .agg(
            F.expr("timestamp_micros(min(opens)) AS session_start"),
            F.expr("timestamp_micros(max(closes)) AS session_end"),
            F.expr("(max(closes) - min(opens)) / 1e6 AS seconds"),
            *totals(["n_rows", "likes", "views"]),
        )
        .drop("visit")
    )


def compute_session_metrics(feed: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute `SESSION_METRICS` per user and arm. `minutes` is the total session duration."""
    return (
        feed_sessions(feed, gap)
        .groupBy("exp_group", "user_id")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(
                "sum(unix_micros(session_end) - unix_micros(session_start)) / 60e6 AS minutes"
            ),
            F.expr("avg(n_rows) AS events_per_session"),
        )
    )
