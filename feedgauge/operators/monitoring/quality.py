"""Data quality checks on the feed and message logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import totals
from feedgauge.functions.times import (
    SLOT,
    SLOT_SECONDS,
    day_start,
    slot_start,
    utc_date,
)
from feedgauge.operators.events import union_events

# Delay between the end of a day (midnight) and the daily load of that day's data.
DAILY_LOAD_DELAY = timedelta(hours=12)


def audit_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, invalid, and late- or early-arriving rows per log and date.

    Rows with a null event time are grouped under a null date. A row may count in several columns.
    """
    unknown_action = "action IS NULL OR action NOT IN ('view', 'like')"
    return _audit_log(feed, "feed", unknown_action).unionByName(
        _audit_log(messages, "message", "receiver_id IS NULL")
    )


def _audit_log(log: DataFrame, log_name: str, invalid_condition: str) -> DataFrame:
    arrived_at = F.col("arrived_at")
    event_time = F.col("event_time")
    load_time = F.unix_micros(day_start(utc_date(), days_later=1)) + _to_micros(
        DAILY_LOAD_DELAY
    )
    timing_checks = {
        "late": F.unix_micros(arrived_at) - F.unix_micros(event_time)
        > _to_micros(SLOT),
        "early": arrived_at < event_time,
        "missed_load": F.unix_micros(arrived_at) >= load_time,
    }
    distinct_events = log.groupBy(
        *(name for name in log.columns if name != "arrived_at")
    ).agg(
        F.expr("count(*) AS copies"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in timing_checks.items()
        ),
    )
    field_checks = {
        "no_user": "user_id IS NULL",
        "unusable": invalid_condition,
        "no_profile": "gender IS NULL OR age IS NULL OR os IS NULL",
    }
    return distinct_events.groupBy(
        F.lit(log_name).alias("log_name"), utc_date().alias("date")
    ).agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - 1) AS repeated"),
        *(
            F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in field_checks.items()
        ),
        *totals(timing_checks),
    )


def find_log_outages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find maximal runs of empty slots in each log, between the first and last event of either.

    `other_rows` counts the other log's rows during the gap; zero means neither log had events.
    Empty slots are never generated, so an event with an outlier timestamp adds no extra cost.
    """
    slots = (
        union_events(feed, messages)
        .groupBy(F.unix_seconds(slot_start()).alias("start"))
        .agg(*totals(["feed_rows", "message_rows"]))
        .selectExpr(
            "start",
            "stack(2, 'feed', feed_rows, message_rows, 'message', message_rows, feed_rows)"
            " AS (log_name, own, other)",
        )
    )
    over_clause = "OVER (PARTITION BY log_name ORDER BY start)"
    # Gaps and islands: `stretch` groups each non-empty slot of a log with the empty slots after it.
    segments = slots.selectExpr(
        "*",
        f"count_if(own > 0) {over_clause} AS stretch",
        f"coalesce(lead(start) {over_clause}, start + {SLOT_SECONDS}) AS next_start",
    )
    gaps = segments.groupBy("log_name", "stretch").agg(
        F.expr(f"min(if(own > 0, start + {SLOT_SECONDS}, start)) AS opens"),
        F.expr("max(next_start) AS closes"),
        F.expr("sum(if(own > 0, 0, other)) AS other_rows"),
    )
    return gaps.filter("closes > opens").selectExpr(
        "log_name",
        "timestamp_seconds(opens) AS gap_start",
        "timestamp_seconds(closes) AS gap_end",
        f"(closes - opens) div {SLOT_SECONDS} AS slots",
        "other_rows",
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
