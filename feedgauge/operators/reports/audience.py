"""Exact audience counts. A user is active if they have a feed event or sent a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.events import filter_attributed, union_events


def get_active_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per user and active `date`, with `in_feed` and `in_messenger` flags.

    Downstream per-user windows are safe from skew, as each user has at most one row per day.
    """
    return (
        filter_attributed(union_events(feed, messages))
        .groupBy("user_id", utc_date().alias("date"))
        .agg(
            F.expr("max(feed_rows) > 0 AS in_feed"),
            F.expr("max(message_rows) > 0 AS in_messenger"),
        )
    )


def compute_audience_overlap(active_days: DataFrame) -> DataFrame:
    """Count each date's users by the features they used, along with first-time users."""
    flagged = active_days.selectExpr(
        "*", "date = min(date) OVER (PARTITION BY user_id) AS is_new"
    )
    return flagged.groupBy("date").agg(
        F.expr("count_if(NOT in_messenger) AS feed_only"),
        F.expr("count_if(NOT in_feed) AS messenger_only"),
        F.expr("count_if(in_feed AND in_messenger) AS both_features"),
        F.expr("count(*) AS dau_app"),
        F.expr("count_if(is_new) AS new_users"),
    )


def compute_weekly_growth(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Split weekly `active` users into `new_users`, `retained` and `resurrected`; count `churned`.

    Weeks start on Monday. Churned users were active in the previous week but not the current one.
    Every week between the first and last event is included, even those with no activity.
    """
    events = filter_attributed(union_events(feed, messages))
    user_window = "OVER (PARTITION BY user_id ORDER BY week)"
    user_weeks = events.select(
        "user_id", F.trunc(utc_date(), "week").alias("week")
    ).distinct()
    activity_gaps = user_weeks.selectExpr(
        "week",
        f"datediff(week, lag(week) {user_window}) AS since_last",
        f"datediff(lead(week) {user_window}, week) AS until_next",
    )
    states = activity_gaps.selectExpr(
        """stack(2, week, CASE WHEN since_last IS NULL THEN 'new_users'
                               WHEN since_last = 7 THEN 'retained' ELSE 'resurrected' END,
                    week + 7, if(until_next = 7, NULL, 'churned')) AS (week, state)"""
    )
    state_names = ("new_users", "retained", "resurrected", "churned")
    state_counts = [
        F.expr(f"count_if(state = '{name}') AS {name}") for name in state_names
    ]
    active_count = F.expr("count_if(state != 'churned') AS active")
    weekly_counts = states.groupBy("week").agg(active_count, *state_counts)
    # The last row is the week after the logs end. Its lead() is null, so explode drops it.
    week_sequence = (
        "sequence(week, lead(week) OVER (ORDER BY week) - 7, INTERVAL 7 DAYS) AS listed"
    )
    all_weeks = weekly_counts.selectExpr("*", week_sequence).withColumn(
        "listed", F.explode("listed")
    )
    count_exprs = (
        f"if(listed = week, {name}, 0) AS {name}" for name in ("active", *state_names)
    )
    return all_weeks.selectExpr("listed AS week", *count_exprs)


def rolling_active_users(active_days: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily and rolling active users for the `feed`, the `message` log and the whole `app`.

    A visit counts toward the rolling total until the user's next visit or the end of the window.
    Visits are pre-aggregated by date and that duration (`reach`), so only the aggregated counts
    are exploded across later dates.
    """
    feature_conditions = {"feed": "in_feed", "message": "in_messenger", "app": "true"}
    user_window = "IGNORE NULLS OVER (PARTITION BY user_id ORDER BY date)"
    duration_exprs = [
        f"if({is_active}, least(datediff(lead(if({is_active}, date, NULL)) {user_window}, date), {window_days}), 0)"
        f" AS {feature}"
        for feature, is_active in feature_conditions.items()
    ]
    visit_counts = (
        active_days.selectExpr("date", *duration_exprs)
        .unpivot("date", list(feature_conditions), "feature", "reach")
        .filter("reach > 0")
        .groupBy("feature", "date", "reach")
        .agg(F.expr("count(*) AS users"))
    )
    return (
        visit_counts.selectExpr("*", "explode(sequence(0, reach - 1)) AS days_later")
        .groupBy("feature", F.expr("date_add(date, days_later) AS date"))
        .agg(
            F.expr("sum(if(days_later = 0, users, 0)) AS dau"),
            F.expr("sum(users) AS wau"),
        )
        .filter("dau > 0")
        .selectExpr("*", "dau / wau AS stickiness")
    )
