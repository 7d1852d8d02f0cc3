"""Activity aggregates by user and by profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DAY
from feedgauge.operators.cube import activity, rollup
from feedgauge.operators.cube.profiles import PROFILE, sender_profiles
from feedgauge.operators.events import filter_period
from feedgauge.periods import Period
from feedgauge.sources.inputs import read_feed, read_logs, read_messages, read_table


def user_feed_activity(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count views and likes per user and profile for one day."""
    return _load_feed_activity(spark, data_dir, day).drop("event_date")


def user_message_activity(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count messages and contacts per user for one day.

    Counts are repeated for every profile the user has ever sent a message with.
    """
    measures = ("messages_sent", "messages_received", "users_sent", "users_received")
    return _load_message_activity(spark, data_dir, day).select(
        "user_id", *PROFILE, *measures
    )


def user_activity(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Combine feed and messenger activity per user and profile for one day."""
    dfs = _load_feed_activity(spark, data_dir, day), _load_message_activity(
        spark, data_dir, day
    )
    return activity.user_activity(*dfs).drop("event_date")


def cube_with_registry_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily cube from registry profiles, so no user is dropped or double-counted."""
    changes = read_table(spark, data_dir, "profile_changes")
    return rollup.registry_cube(*read_logs(spark, data_dir), changes)


def cube_cross_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics for every combination of os, gender and age."""
    return rollup.cross_dimensions(read_feed(spark, data_dir))


def cube_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cube's message counts with the message log.

    The cube drops receivers without a profile and double-counts users with multiple profiles.
    """
    messages = read_messages(spark, data_dir)
    return rollup.reconcile_messages(messages, sender_profiles(messages))


def _load_feed_activity(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return activity.user_feed_activity(
        filter_period(read_feed(spark, data_dir), Period.day(day))
    )


def _load_message_activity(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    messages = read_messages(spark, data_dir)
    day_messages = filter_period(messages, Period.day(day))
    return activity.user_message_activity(day_messages, sender_profiles(messages))
