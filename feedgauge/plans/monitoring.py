"""Metrics per 15-minute slot, anomaly detection and log data quality checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import FORECAST_WEEK, INTRADAY_TIME, REPLAYED_DAYS
from feedgauge.operators.monitoring import (
    alerts,
    bands,
    quality,
    replay,
    seasonality,
    slots,
)
from feedgauge.operators.monitoring.bands import HISTORY_SLOTS, IQR_FACTOR
from feedgauge.operators.reshape import SEGMENT_COLUMNS
from feedgauge.periods import Period, start_of_day
from feedgauge.sources.inputs import read_feed, read_logs, read_table


def slot_metrics(
    spark: SparkSession, data_dir: str, clock: datetime = INTRADAY_TIME
) -> DataFrame:
    """Compute the six metrics per slot since the start of yesterday, including the open slot."""
    return slots.compute_recent_slots(
        *read_logs(spark, data_dir), clock, include_open_slot=True
    )


def iqr_bands(
    spark: SparkSession,
    data_dir: str,
    factor: float = IQR_FACTOR,
    history: int = HISTORY_SLOTS,
) -> DataFrame:
    """Compute rolling quartiles and anomaly bounds per slot and metric."""
    series = _load_slot_series(spark, data_dir).select("metric", "ts", "value")
    return bands.iqr_bands(series, factor=factor, history=history)


def alert_backtest(
    spark: SparkSession,
    data_dir: str,
    factor: float = IQR_FACTOR,
    history: int = HISTORY_SLOTS,
) -> DataFrame:
    """Count the alerts that would have fired per day and metric."""
    evaluated = alerts.evaluate_slots(
        _load_slot_series(spark, data_dir), factor=factor, history=history
    )
    return alerts.summarize_backtest(evaluated)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts in consecutive slots into incidents, so each disruption is reported once."""
    return alerts.group_alerts_into_incidents(
        alerts.evaluate_slots(_load_slot_series(spark, data_dir))
    )


def alert_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts triggered by each configured rule over the full history."""
    return alerts.evaluate_alert_rules(
        _load_slot_series(spark, data_dir), read_table(spark, data_dir, "alert_rules")
    )


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed alerts per os, gender and age segment to catch segment-specific failures."""
    series_key = [*SEGMENT_COLUMNS, "metric"]
    evaluated = alerts.evaluate_slots(
        slots.compute_segment_series(read_feed(spark, data_dir)), series_key
    )
    return evaluated.filter("is_alert").select(*series_key, "ts", "value", "low", "up")


def alert_poll_replay(
    spark: SparkSession, data_dir: str, period: Period = REPLAYED_DAYS
) -> DataFrame:
    """Replay each alert poll in a period, using only the rows that had arrived by poll time."""
    poll_range = start_of_day(period.first), start_of_day(
        period.last + timedelta(days=1)
    )
    return replay.replay_polls(*read_logs(spark, data_dir), *poll_range)


def slot_seasonal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slot with the same time of day over the previous week."""
    return seasonality.compare_with_seasonal_baselines(
        _load_slot_series(spark, data_dir)
    )


def slot_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = FORECAST_WEEK,
    training_days: int = 14,
) -> DataFrame:
    """Return forecast and actual views, likes and messages for each slot in a period."""
    return seasonality.forecast_slots(
        *read_logs(spark, data_dir), period, training_days
    )


def log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a log has no events, which the IQR band check cannot detect."""
    return quality.find_log_outages(*read_logs(spark, data_dir))


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unknown actions, duplicates and late-arriving rows per log and day."""
    return quality.audit_logs(*read_logs(spark, data_dir))


def _load_slot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.unpivot_slots(slots.compute_slot_history(*read_logs(spark, data_dir)))
