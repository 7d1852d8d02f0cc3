"""Experiment validity checks and guardrail metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.events import filter_attributed, filter_period, filter_arms
from feedgauge.operators.experiments.study import ArmPair
from feedgauge.operators.experiments.users import get_first_exposures
from feedgauge.operators.graph.contacts import addressed, both_ends, message_pairs
from feedgauge.operators.joins import find_hot_keys, salted_join
from feedgauge.operators.reshape import (
    DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_dimensions,
    explode_values,
)
from feedgauge.operators.stats.categorical import independence_test
from feedgauge.periods import Period
from feedgauge.session import materialize

MESSAGING_METRICS = ("messages_sent", "messages_received", "users_sent")


def split_balance(
    feed: DataFrame, pair: ArmPair, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Test whether two arms have the same distribution of users on each dimension."""
    arm_a, arm_b = pair
    profiles = (
        filter_arms(feed, pair).select("exp_group", "user_id", *dimensions).distinct()
    )
    counts = (
        unpivot_dimensions(profiles, dimensions)
        .distinct()
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.expr(f"count_if(exp_group = {arm_a}) AS users_a"),
            F.expr(f"count_if(exp_group = {arm_b}) AS users_b"),
        )
    )
    all_dimensions = explode_values(
        feed.sparkSession.range(0, 1, numPartitions=1), "dimension", dimensions
    )
    padded_counts = counts.unionByName(all_dimensions, allowMissingColumns=True)
    return independence_test(padded_counts, "users_a", "users_b", by=["dimension"])


def retention(
    feed: DataFrame, period: Period, arms: Sequence[int], until: date
) -> DataFrame:
    """Compute feed retention for each arm's daily cohorts on every later day through `until`.

    A user's cohort is the date of their first event in the arm during `period`. Any event in any
    arm counts as a return. Each user's array of active dates holds at most one entry per day.
    """
    events = filter_attributed(filter_period(feed, Period(period.first, until)))
    active_days = events.select(
        "user_id", "exp_group", utc_date().alias("date")
    ).distinct()
    cohort_structs = ", ".join(
        f"struct({arm} AS exp_group, min(if(exp_group = {arm}, date, NULL)) AS cohort_date)"
        for arm in dict.fromkeys(arms)
    )
    active_counts = (
        active_days.groupBy("user_id")
        .agg(
            F.expr(f"array({cohort_structs}) AS entries"),
            F.expr("collect_set(date) AS dates"),
        )
        .selectExpr("inline(entries)", "dates")
        .filter(f"cohort_date <= DATE'{period.last}' AND cohort_date < DATE'{until}'")
        .selectExpr("exp_group", "cohort_date", "explode(dates) AS date")
        .groupBy(
            "exp_group",
            "cohort_date",
            F.expr("datediff(date, cohort_date) AS day_offset"),
        )
        .count()
    )
    day_offsets = f"sequence(1, datediff(DATE'{until}', cohort_date))"
    return (
        active_counts.groupBy("exp_group", "cohort_date")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(day_offset, count))) AS present"
            )
        )
        .selectExpr("*", f"explode({day_offsets}) AS day_offset")
        .selectExpr(
            "exp_group",
            "cohort_date",
            "day_offset",
            "present[0] AS cohort_users",
            "coalesce(present[day_offset], 0) AS returned",
            "returned / cohort_users AS retention",
        )
    )


def messaging_since_exposure(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute `MESSAGING_METRICS` per user and arm, starting at the user's first exposure to the arm."""
    exposures = materialize(get_first_exposures(feed))
    user_messages = both_ends(addressed(messages), keep=["event_time"])
    joined = salted_join(
        user_messages, exposures, "user_id", find_hot_keys(user_messages, "user_id")
    )
    return (
        joined.filter("event_time >= exposed_at")
        .unionByName(exposures, allowMissingColumns=True)
        .groupBy("exp_group", "user_id")
        .agg(
            F.expr("count_if(is_sender) AS messages_sent"),
            F.expr("count_if(NOT is_sender) AS messages_received"),
            F.expr("count(DISTINCT if(is_sender, partner_id, NULL)) AS users_sent"),
        )
    )


def cross_arm_messages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages and distinct user pairs by sender arm and receiver arm.

    `share` is the fraction of the sender arm's messages. Each user is attributed to the arm of their
    first exposure; users with no exposure are grouped under a null arm.
    """
    first_arm = F.expr("min(struct(exposed_at, exp_group)).exp_group AS sender_group")
    sender_arms = get_first_exposures(feed).groupBy("user_id").agg(first_arm)
    receiver_arms = sender_arms.toDF("receiver_id", "receiver_group")
    non_self_messages = messages.filter("user_id != receiver_id")
    hot_keys = find_hot_keys(non_self_messages, "user_id", "receiver_id")
    pairs = salted_join(
        message_pairs(non_self_messages), sender_arms, "user_id", hot_keys, "left"
    )
    arm_pair_counts = (
        salted_join(pairs, receiver_arms, "receiver_id", hot_keys, "left")
        .groupBy("sender_group", "receiver_group")
        .agg(F.expr("sum(messages) AS messages"), F.expr("count(*) AS pairs"))
    )
    share = F.expr("messages / sum(messages) OVER (PARTITION BY sender_group)")
    return arm_pair_counts.withColumn("share", share)
