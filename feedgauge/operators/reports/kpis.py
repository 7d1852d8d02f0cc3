"""Daily KPIs. Only events with a user and a timestamp are counted, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr, likes_and_views, relative_change, totals
from feedgauge.functions.times import utc_date, weekday_label
from feedgauge.operators.events import (
    filter_attributed,
    union_events,
    filter_period,
    filter_in_both_logs,
    traffic,
)
from feedgauge.operators.reshape import (
    DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_metrics,
    unpivot_dimensions,
)
from feedgauge.periods import Period
from feedgauge.session import materialize

APP_METRICS = ("dau", "likes", "views", "ctr", "messages", "dau_msg")
BASELINE_DAYS = 7


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute `dau`, `likes`, `views` and `ctr` per date. Any action makes a user active."""
    by_date = filter_attributed(feed).groupBy(utc_date().alias("date"))
    daily_counts = by_date.agg(
        F.expr("count(DISTINCT user_id) AS dau"), *likes_and_views()
    )
    return daily_counts.withColumn("ctr", ctr())


def compute_message_kpis(messages: DataFrame) -> DataFrame:
    """Compute `messages`, senders (`dau_msg`), `receivers`, `pairs` and `mutual_pairs` per date.

    All four distinct counts come from one scan: messages are aggregated by unordered user pair,
    then by user. A message to oneself or with a null receiver forms a single-user pair.
    """
    pair_counts = (
        filter_attributed(messages)
        .withColumns(
            {
                "date": utc_date(),
                "low": F.least("user_id", "receiver_id"),
                "high": F.greatest("user_id", "receiver_id"),
            }
        )
        .groupBy("date", "low", "high")
        .agg(
            F.expr("count_if(user_id = low) AS from_low"),
            F.expr("count_if(user_id > low) AS from_high"),
            F.expr("count_if(receiver_id = low) AS to_low"),
            F.expr("count_if(receiver_id > low) AS to_high"),
        )
    )
    user_counts = (
        pair_counts.selectExpr(
            "date",
            """stack(2, low, from_low, to_low, low < high, from_low > 0 AND from_high > 0,
                        high, from_high, to_high, false, false)
               AS (user_id, sent, received, is_pair, is_mutual)""",
        )
        .groupBy("date", "user_id")
        .agg(
            *totals(["sent", "received"]),
            F.expr("count_if(is_pair) AS pairs"),
            F.expr("count_if(is_mutual) AS mutual_pairs"),
        )
    )
    return user_counts.groupBy("date").agg(
        F.expr("sum(sent) AS messages"),
        F.expr("count_if(sent > 0) AS dau_msg"),
        F.expr("count_if(received > 0) AS receivers"),
        *totals(["pairs", "mutual_pairs"]),
    )


def kpi_table(daily_traffic: DataFrame) -> DataFrame:
    """Convert traffic per `date` to `APP_METRICS`, keeping only dates present in both logs."""
    column_mapping = {
        "users_feed": "dau",
        "message_rows": "messages",
        "users_msg": "dau_msg",
    }
    return (
        filter_in_both_logs(daily_traffic)
        .withColumnsRenamed(column_mapping)
        .select("date", *APP_METRICS)
    )


def compute_app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily feed and messenger KPIs in a single table."""
    return kpi_table(
        traffic(filter_attributed(union_events(feed, messages)), "date", utc_date())
    )


def compare_with_baseline(
    kpis: DataFrame, metrics: Sequence[str] = APP_METRICS, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each date's metrics with their mean over the preceding `days` calendar days.

    Missing dates are skipped, not zero-filled or replaced by older dates. The baseline of a ratio
    is the mean of its daily values.
    """
    baseline_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    comparison = unpivot_metrics(kpis, ["date"], metrics).withColumns(
        {
            "baseline": F.avg("value").over(baseline_window),
            "baseline_days": F.count("value").over(baseline_window).cast("int"),
        }
    )
    return comparison.withColumn("change", relative_change("value", "baseline"))


def build_chart_series(kpis: DataFrame, metrics: Sequence[str], day: date) -> DataFrame:
    """Build one labeled series per metric, with its mean before `day` as a constant baseline."""
    prior_value = F.when(F.col("date") < day, F.col("value"))
    return unpivot_metrics(kpis, ["date"], metrics).select(
        "metric",
        "date",
        weekday_label("date").alias("label"),
        "value",
        F.avg(prior_value).over(Window.partitionBy("metric")).alias("baseline"),
    )


def compute_segment_contributions(
    feed: DataFrame, messages: DataFrame, day: date, days: int = BASELINE_DAYS
) -> DataFrame:
    """Decompose a day's change in likes, views and messages into each segment's `contribution`.

    Within a dimension, contributions sum to the metric's relative change against the baseline,
    which is the mean over the preceding dates present in both logs.
    """
    metrics = ("likes", "views", "messages")
    events = filter_attributed(
        filter_period(union_events(feed, messages), Period.ending(day, days + 1))
    )
    sum_exprs = totals([*metrics, "feed_rows"])
    profile_totals = materialize(
        events.withColumnRenamed("message_rows", "messages")
        .groupBy(utc_date().alias("date"), *DIMENSIONS)
        .agg(*sum_exprs)
    )
    daily_totals = (
        profile_totals.filter(F.col("date") < day).groupBy("date").agg(*sum_exprs)
    )
    baseline_rows = daily_totals.filter("feed_rows > 0 AND messages > 0").collect()

    filtered_totals = profile_totals.filter(
        F.col("date").isin([day, *(row.date for row in baseline_rows)])
    )
    segments = (
        unpivot_metrics(
            unpivot_dimensions(filtered_totals), ["date", *SEGMENT_COLUMNS], metrics
        )
        .filter("value > 0")
        .groupBy("metric", *SEGMENT_COLUMNS)
        .agg(
            F.expr(f"bigint(sum(if(date = DATE'{day}', value, 0))) AS value"),
            F.expr(f"sum(if(date < DATE'{day}', value, 0)) AS earlier"),
        )
    )
    num_days = len(baseline_rows)
    baseline_totals_sql = ", ".join(
        f"'{name}', {sum(row[name] for row in baseline_rows)}D" for name in metrics
    )
    return segments.selectExpr(
        "metric",
        *SEGMENT_COLUMNS,
        "value",
        f"try_divide(earlier, {num_days}) AS baseline",
        f"try_divide(value * {num_days} - earlier, map({baseline_totals_sql})[metric]) AS contribution",
    )
