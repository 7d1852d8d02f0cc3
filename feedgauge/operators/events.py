"""Event log filters and traffic counts shared by reports and monitoring."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr, totals
from feedgauge.periods import Period, clock_time, yesterday

EVENT_COUNTS = ("feed_rows", "likes", "views", "message_rows", "messages_sent")


def filter_period(events: DataFrame, period: Period) -> DataFrame:
    """Filter events to a period with a range predicate that allows pushdown and partition pruning."""
    start = f"{period.first} 00:00:00Z"
    end = f"{period.last} 23:59:59.999999Z"
    predicate = f"event_time BETWEEN TIMESTAMP'{start}' AND TIMESTAMP'{end}'"
    if "event_date" in events.columns:
        predicate += (
            f" AND event_date BETWEEN DATE'{period.first}' AND DATE'{period.last}'"
        )
    return events.filter(predicate)


def filter_since_yesterday(events: DataFrame, clock: datetime) -> DataFrame:
    """Keep events from the start of yesterday up to and including `clock`."""
    clock = clock_time(clock)
    recent_events = filter_period(events, Period(yesterday(clock), clock.date()))
    return recent_events.filter(F.col("event_time") <= clock)


def filter_attributed(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `user_id` and `event_time`."""
    return events.filter("user_id IS NOT NULL AND event_time IS NOT NULL")


def filter_arms(feed: DataFrame, arms: Iterable[int]) -> DataFrame:
    """Keep feed events in the given experiment arms that have a non-null `user_id`."""
    return feed.filter(F.col("exp_group").isin(sorted(set(arms)))).filter(
        "user_id IS NOT NULL"
    )


def union_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, batch or streaming, with a 0/1 indicator for each of `EVENT_COUNTS`.

    `messages_sent` flags messages that have a receiver. Rows with a null `event_time` are dropped.
    """
    common_columns = [name for name in feed.columns if name in messages.columns]
    feed_events = feed.selectExpr(
        *common_columns,
        "'feed' AS log_name",
        "1 AS feed_rows",
        "if(action = 'like', 1, 0) AS likes",
        "if(action = 'view', 1, 0) AS views",
        "0 AS message_rows",
        "0 AS messages_sent",
    )
    message_events = messages.selectExpr(
        *common_columns,
        "'message' AS log_name",
        "0 AS feed_rows",
        "0 AS likes",
        "0 AS views",
        "1 AS message_rows",
        "if(receiver_id IS NULL, 0, 1) AS messages_sent",
    )
    return feed_events.unionByName(message_events).filter("event_time IS NOT NULL")


def traffic(events: DataFrame, bucket_name: str, bucket: Column) -> DataFrame:
    """Aggregate unioned events per time bucket, with exact distinct user counts for each log.

    Events are first summed per user, so the shuffle is partitioned by user and map-side
    aggregation reduces a hot account to one row per task.
    """
    per_user = events.groupBy(bucket.alias(bucket_name), "user_id").agg(
        *totals(EVENT_COUNTS)
    )
    return per_user.groupBy(bucket_name).agg(
        F.expr("count_if(user_id IS NOT NULL AND feed_rows > 0) AS users_feed"),
        F.expr("count_if(user_id IS NOT NULL AND message_rows > 0) AS users_msg"),
        *totals(EVENT_COUNTS),
    )


def filter_in_both_logs(buckets: DataFrame) -> DataFrame:
    """Keep traffic buckets that have rows in both logs, and add their `ctr`."""
    return buckets.filter("feed_rows > 0 AND message_rows > 0").withColumn("ctr", ctr())
