"""Per-slot alert evaluation, alert messages and alert summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.text import format_fixed, format_percent
from feedgauge.functions.times import utc_date
from feedgauge.operators.monitoring.bands import (
    HISTORY_SLOTS,
    IQR_FACTOR,
    iqr_bands,
    with_alert_flags,
)
from feedgauge.operators.ordering import running_sum

# Alert prefixes: RISE_MARKER if the metric rose since the previous slot, otherwise FALL_MARKER.
RISE_MARKER = "❎❎❎"
FALL_MARKER = "❌❌❌"


def evaluate_slots(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    factor: float = IQR_FACTOR,
    history: int = HISTORY_SLOTS,
) -> DataFrame:
    """Add bounds, alert flags, `is_newest` and `diff` to every slot of each series.

    `diff` is 1 - value / previous value, so an increase is negative.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(by)} ORDER BY ts)"
    with_diff = series.selectExpr(
        "*",
        f"1 - try_divide(value, lag(value) {over_clause}) AS diff",
        f"lead(ts) {over_clause} IS NULL AS is_newest",
    )
    return with_alert_flags(iqr_bands(with_diff, by, factor, history))


def format_alert_text(mention: str | None) -> Column:
    """Build the message text for a slot that triggered an alert."""
    body = F.format_string(
        "Metric %s: current value %s, difference %s",
        "metric",
        format_fixed(F.col("value"), 2),
        format_percent(F.abs("diff")),
    )
    marker = F.when(F.col("diff") < 0, RISE_MARKER).otherwise(FALL_MARKER)
    return F.concat_ws(" ", marker, F.lit(mention or None), body)


def get_latest_alerts(
    evaluated_slots: DataFrame, mention: str | None = None
) -> DataFrame:
    """Return each metric's latest slot, with `is_alert` as 1 or 0 and `text` set for alerts."""
    return evaluated_slots.filter("is_newest").select(
        "metric",
        "ts",
        "value",
        "low",
        "up",
        "diff",
        F.expr("int(is_alert) AS is_alert"),
        F.when(F.col("is_alert"), format_alert_text(mention)).alias("text"),
    )


def evaluate_alert_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every slot in which a rule fires, skipping rules with invalid settings or metrics."""
    valid_rules = rules.selectExpr(
        "rule_id",
        "metric",
        "mention",
        f"coalesce(iqr_factor, {IQR_FACTOR}) AS factor",
        f"coalesce(history_slots, {HISTORY_SLOTS}) AS history",
    ).filter("history >= 1 AND abs(factor) < double('inf')")
    # Skip rules that need more history than exists: they can never fire, and would sort all of it.
    with_slot_count = series.selectExpr(
        "*", "count(*) OVER (PARTITION BY metric) AS slots"
    )
    series_with_rules = with_slot_count.join(valid_rules, "metric").filter(
        "history < slots"
    )
    bands = iqr_bands(series_with_rules, ["rule_id"], "factor", "history")
    alerts = with_alert_flags(bands).filter("is_alert")
    return alerts.select("rule_id", "ts", "metric", "mention", "value", "low", "up")


def summarize_backtest(evaluated_slots: DataFrame) -> DataFrame:
    """Count slots, slots with a value and bounds, and high and low alerts per date and metric."""
    return evaluated_slots.groupBy(utc_date("ts").alias("date"), "metric").agg(
        F.expr("count(*) AS slots"),
        F.expr("count(value + low + up) AS judged"),
        F.expr("count_if(is_high) AS alerts_high"),
        F.expr("count_if(is_low) AS alerts_low"),
    )


def group_alerts_into_incidents(evaluated_slots: DataFrame) -> DataFrame:
    """Group alerts into incidents: maximal runs of consecutive slots with at least one alert."""
    slots = evaluated_slots.groupBy("ts").agg(
        F.expr("collect_list(if(is_alert, metric, NULL)) AS alerting"),
        F.expr("int(NOT any(is_alert)) AS calm"),
    )
    # Gaps and islands: all slots in an incident have the same count of preceding alert-free slots.
    return (
        running_sum(slots, "calm", ["ts"])
        .selectExpr("before AS incident", "ts", "explode(alerting) AS metric")
        .groupBy("incident")
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(DISTINCT ts) AS slots"),
            F.expr("count(*) AS alerts"),
            F.expr("array_join(sort_array(collect_set(metric)), ',') AS metrics"),
        )
        .drop("incident")
    )
