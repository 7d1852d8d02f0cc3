"""Deduplication of delivered log rows. Rows that differ only in `arrived_at` are the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date

ROWS_PER_TASK = 500_000
"""Approximate number of rows merged per task, small enough to avoid spilling to disk."""


def validate_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, adding `log_name`, a validation `status` and `event_date`."""

    def with_status(log: DataFrame, log_name: str, valid_condition: str) -> DataFrame:
        status = f"""CASE WHEN event_time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
                          WHEN {valid_condition} THEN 'ok' ELSE 'unusable' END AS status"""
        return log.selectExpr("*", f"'{log_name}' AS log_name", status)

    events = with_status(feed, "feed", "action IN ('view', 'like')").unionByName(
        with_status(messages, "message", "receiver_id IS NOT NULL"),
        allowMissingColumns=True,
    )
    return events.withColumn("event_date", utc_date())


def deduplicate_events(
    feed: DataFrame, messages: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and validate both logs, with the earliest `arrived_at` and a `deliveries` count.

    `known` events from earlier deliveries are merged in. Each log is shuffled once, with only its
    own columns.
    """

    def deduplicate_log(log: DataFrame, log_name: str) -> DataFrame:
        deliveries = log.drop("event_date").selectExpr("*", "1L AS deliveries")
        if known is not None:
            deliveries = deliveries.union(
                known.filter(F.col("log_name") == log_name).select(*deliveries.columns)
            )
        return merge_deliveries(deliveries)

    return validate_events(
        deduplicate_log(feed, "feed"), deduplicate_log(messages, "message")
    )


def merge_deliveries(events: DataFrame) -> DataFrame:
    """Merge partially aggregated deliveries into one row per event, with its `event_date`.

    Rows are range-partitioned by date, user and time, so a skewed day or account is spread across
    tasks. Each output partition is sorted by event time.
    """
    leading_keys = ["event_date", "user_id", "event_time"]
    other_keys = [
        name
        for name in events.columns
        if name not in (*leading_keys, "arrived_at", "deliveries")
    ]
    num_partitions = events.count() // ROWS_PER_TASK + 1
    return (
        events.withColumn("event_date", utc_date())
        # The shuffle compresses better with timestamps adjacent and `user_id` next to the profile.
        .select(
            "deliveries",
            "event_date",
            "arrived_at",
            "event_time",
            "user_id",
            *other_keys,
        )
        .repartitionByRange(num_partitions, *leading_keys, *other_keys)
        .groupBy(*leading_keys, *other_keys)
        .agg(
            F.expr("min(arrived_at) AS arrived_at"),
            F.expr("sum(deliveries) AS deliveries"),
        )
        .sortWithinPartitions("event_time")
    )


def summarize_deliveries(events: DataFrame) -> DataFrame:
    """Count events, deliveries and users per log, status and date, with the latest `arrived_at`."""
    return events.groupBy("log_name", "status", "event_date").agg(
        F.expr("count(*) AS events"),
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("max(arrived_at) AS complete_at"),
    )
