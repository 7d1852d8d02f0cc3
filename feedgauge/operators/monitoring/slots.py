"""Metrics aggregated into 15-minute slots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr
from feedgauge.functions.times import SLOT, slot_start, time_label, utc_date
from feedgauge.operators.distinct_users import cell_totals, aggregate_profile_cells
from feedgauge.operators.events import (
    union_events,
    filter_in_both_logs,
    filter_since_yesterday,
    traffic,
)
from feedgauge.operators.reshape import (
    DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_metrics,
    unpivot_dimensions,
)
from feedgauge.periods import clock_time

SLOT_METRICS = ("users_feed", "users_msg", "likes", "views", "ctr", "messages_sent")
FEED_SLOT_METRICS = ("users_feed", "likes", "views", "ctr")


def slot_table(slot_traffic: DataFrame) -> DataFrame:
    """Build the monitoring table of date/time labels and `SLOT_METRICS` from traffic per `ts`.

    Slots missing from either log are dropped, and downstream windows skip the gap. A total outage
    therefore raises no alert; use `find_log_outages` to detect those.
    """
    labels = [utc_date("ts").alias("date"), time_label("ts").alias("hm")]
    return filter_in_both_logs(slot_traffic).select("ts", *labels, *SLOT_METRICS)


def compute_slot_history(
    feed: DataFrame, messages: DataFrame, width: timedelta = SLOT
) -> DataFrame:
    """Build the slot table from all events. Null-user rows count in all metrics but user counts."""
    return slot_table(
        traffic(union_events(feed, messages), "ts", slot_start(width=width))
    )


def compute_recent_slots(
    feed: DataFrame,
    messages: DataFrame,
    clock: datetime,
    include_open_slot: bool = False,
    width: timedelta = SLOT,
) -> DataFrame:
    """Build the slot table from the start of yesterday to `clock`, with an `is_open` flag.

    The slot containing `clock` is incomplete and would look like a traffic drop, so it is excluded
    unless `include_open_slot` is set.
    """
    slots = compute_slot_history(
        filter_since_yesterday(feed, clock),
        filter_since_yesterday(messages, clock),
        width,
    )
    flagged = slots.withColumn(
        "is_open", F.col("ts") == slot_start(F.lit(clock_time(clock)), width)
    )
    return flagged if include_open_slot else flagged.filter("NOT is_open")


def unpivot_slots(slots: DataFrame) -> DataFrame:
    """Unpivot the slot table to long format: `ts`, `metric` and `value`."""
    return unpivot_metrics(slots, ["ts"], SLOT_METRICS)


def compute_segment_series(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute long-format feed metrics per segment and slot, omitting a segment's empty slots."""
    events = feed.filter("event_time IS NOT NULL").withColumn("ts", slot_start())
    cells = unpivot_dimensions(
        aggregate_profile_cells(events, "ts", dimensions), dimensions
    )
    slots = cells.groupBy(*SEGMENT_COLUMNS, "ts").agg(*cell_totals("users_feed"))
    return unpivot_metrics(
        slots.withColumn("ctr", ctr()), [*SEGMENT_COLUMNS, "ts"], FEED_SLOT_METRICS
    )
