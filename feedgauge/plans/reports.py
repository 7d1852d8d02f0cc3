"""Daily KPIs and audience metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DAY
from feedgauge.operators.events import filter_period
from feedgauge.operators.reports import audience, kpis, sketches
from feedgauge.periods import Period
from feedgauge.sources.inputs import read_feed, read_logs, read_messages

APP_CHARTS = ("messages", "ctr", "likes", "views")


def report_week(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute the six daily KPIs for the report day and the preceding week."""
    period = Period.ending(day, kpis.BASELINE_DAYS + 1)
    return kpis.compute_app_kpis(
        *(filter_period(log, period) for log in read_logs(spark, data_dir, period))
    )


def feed_kpis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, likes, views and CTR per day."""
    return kpis.compute_feed_kpis(read_feed(spark, data_dir))


def message_kpis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, senders, receivers and conversations per day."""
    return kpis.compute_message_kpis(read_messages(spark, data_dir))


def kpi_baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's six KPIs with the preceding week, as in that day's report."""
    return kpis.compare_with_baseline(
        kpis.compute_app_kpis(*read_logs(spark, data_dir))
    )


def report_chart_series(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the time series and baselines for the app report's four charts."""
    return kpis.build_chart_series(report_week(spark, data_dir, day), APP_CHARTS, day)


def segment_contributions(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Break down a day's change from the preceding week by os, gender and age segment."""
    return kpis.compute_segment_contributions(*read_logs(spark, data_dir), day)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily feed-only users, messenger-only users, users of both, and new users."""
    return audience.compute_audience_overlap(
        audience.get_active_days(*read_logs(spark, data_dir))
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per week (growth accounting)."""
    return audience.compute_weekly_growth(*read_logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily and trailing 7-day active users for the feed, messenger and whole app."""
    return audience.rolling_active_users(
        audience.get_active_days(*read_logs(spark, data_dir))
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of per-user views, likes and CTR for each arm."""
    return sketches.estimate_daily_quantiles(read_feed(spark, data_dir))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each day's traffic, which skew pooled CTR and alerts."""
    return sketches.find_heavy_users(*read_logs(spark, data_dir), min_share)
