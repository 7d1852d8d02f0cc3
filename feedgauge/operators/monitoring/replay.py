"""Point-in-time replay of past monitoring polls, using only the rows that had arrived by each poll.

Events are not duplicated per poll. Each is counted once, under the first poll at which it was
visible, and running sums then give a slot's value at every later poll.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import totals
from feedgauge.functions.times import SLOT, day_start, slot_start, utc_date
from feedgauge.operators.events import (
    EVENT_COUNTS,
    union_events,
    filter_period,
    filter_in_both_logs,
)
from feedgauge.operators.monitoring.alerts import evaluate_slots
from feedgauge.operators.monitoring.bands import HISTORY_SLOTS, IQR_FACTOR
from feedgauge.operators.monitoring.slots import SLOT_METRICS
from feedgauge.operators.reshape import unpivot_metrics
from feedgauge.periods import Period, clock_time, yesterday

_COUNT_COLUMNS = (*EVENT_COUNTS, "users_feed", "users_msg")


def replay_polls(
    feed: DataFrame,
    messages: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    factor: float = IQR_FACTOR,
    history: int = HISTORY_SLOTS,
) -> DataFrame:
    """Return the alerts raised by each 15-minute poll from `first_poll` through `last_poll`.

    A poll reads from the start of the previous day and evaluates the latest slot in both logs.
    """
    first_poll = clock_time(first_poll)
    last_poll = clock_time(last_poll)
    period = Period(yesterday(first_poll), last_poll.date())
    snapshots = _build_poll_snapshots(
        _count_arrivals(filter_period(union_events(feed, messages), period))
    )
    recency_window = Window.partitionBy("poll_time").orderBy(F.desc("ts"))
    recent_slots = (
        snapshots.filter(F.col("poll_time").between(first_poll, last_poll)).withColumn(
            "recency", F.row_number().over(recency_window)
        )
        # Evaluating the latest slot needs only its smoothing window and those slots' histories.
        .filter(F.col("recency") <= 1 + history // 2 + history)
    )
    series = unpivot_metrics(recent_slots, ["poll_time", "ts"], SLOT_METRICS)
    evaluated_slots = evaluate_slots(series, ["poll_time", "metric"], factor, history)
    alerts = evaluated_slots.filter("is_newest AND is_alert")
    return alerts.select("poll_time", "metric", "ts", "value", "low", "up")


def _count_arrivals(events: DataFrame) -> DataFrame:
    """Count the newly visible events and users per slot and `visible_from` poll."""
    available_at = F.greatest("arrived_at", "event_time")
    slotted = events.withColumns(
        {"ts": slot_start(), "visible_from": slot_start(available_at) + SLOT}
    )
    # Grouping sets compute each user's first poll and each poll's new events in a single pass.
    grouping_sets = [["ts", "log_name", "user_id"], ["ts", "poll"]]
    grouped = (
        slotted.filter(F.col("visible_from") < _slot_expiry_poll())
        .withColumn("poll", F.col("visible_from"))
        .groupingSets(grouping_sets, "ts", "log_name", "user_id", "poll")
        .agg(F.expr("min(visible_from) AS visible_from"), *totals(EVENT_COUNTS))
    )
    return grouped.groupBy("ts", "visible_from").agg(
        F.expr("count(user_id) FILTER (WHERE log_name = 'feed') AS users_feed"),
        F.expr("count(user_id) FILTER (WHERE log_name = 'message') AS users_msg"),
        *(
            F.expr(f"sum(if(poll IS NULL, 0, {name})) AS {name}")
            for name in EVENT_COUNTS
        ),
    )


def _slot_expiry_poll() -> Column:
    """Return the time of the first poll whose lookback window excludes the slot."""
    return day_start(utc_date("ts"), days_later=2)


def _build_poll_snapshots(arrivals: DataFrame) -> DataFrame:
    """Build a snapshot of each slot's metrics as of every poll that reads it (at most 192)."""
    cumulative_window = Window.partitionBy("ts").orderBy("visible_from")
    visible_until = F.coalesce(
        F.lead("visible_from").over(cumulative_window), _slot_expiry_poll()
    )
    polls = F.sequence(
        F.unix_seconds("visible_from"),
        F.unix_seconds(visible_until) - 1,
        F.lit(SLOT.seconds),
    )
    running_totals = arrivals.select(
        "ts",
        polls.alias("polls"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in _COUNT_COLUMNS),
    )
    return (
        filter_in_both_logs(running_totals)
        .withColumn("poll", F.explode("polls"))
        .select(F.timestamp_seconds("poll").alias("poll_time"), "ts", *SLOT_METRICS)
    )
