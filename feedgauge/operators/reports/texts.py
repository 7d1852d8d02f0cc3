"""Text formatting for the daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.text import format_fixed, format_percent
from feedgauge.functions.times import date_label

# Single-line feed report template: date, active users, likes, views and CTR.
FEED_REPORT_FORMAT = "Key metrics for %s: DAU = %d, Likes = %d, Views = %d, CTR = %s"
CTR_DECIMALS = 4

# Metric titles for the app report, in display order.
APP_REPORT_TITLES = {
    "dau": "Feed DAU",
    "dau_msg": "Messenger DAU",
    "likes": "Likes",
    "views": "Views",
    "ctr": "CTR",
    "messages": "Messages",
}


def format_feed_report() -> Column:
    """Format a row of daily feed KPIs as the feed report message."""
    ctr = format_fixed(F.col("ctr"), CTR_DECIMALS)
    return F.format_string(
        FEED_REPORT_FORMAT, date_label("date"), "dau", "likes", "views", ctr
    )


def with_formatted_metrics(comparison: DataFrame) -> DataFrame:
    """Add `value_text`, `baseline_text` and `change_text` to a baseline comparison."""

    def format_metric(name: str) -> Column:
        value = F.col(name)
        is_ratio = F.expr("metric = 'ctr'")
        return F.when(is_ratio, format_fixed(value, CTR_DECIMALS)).otherwise(
            format_fixed(value)
        )

    return comparison.withColumns(
        {
            "value_text": format_metric("value"),
            "baseline_text": format_metric("baseline"),
            "change_text": format_percent(F.col("change")),
        }
    )


def format_app_report(formatted_metrics: DataFrame) -> DataFrame:
    """Build the app report message for each `date` from its formatted metrics."""
    position = F.array_position(F.lit(list(APP_REPORT_TITLES)), F.col("metric")).cast(
        "int"
    )
    title = F.element_at(F.lit(list(APP_REPORT_TITLES.values())), position)
    line = F.format_string(
        "%s: %s (previous week's mean %s, change %s)",
        title,
        "value_text",
        "baseline_text",
        "change_text",
    )
    lines = F.sort_array(
        F.collect_list(F.struct(position.alias("place"), line.alias("line")))
    )["line"]
    heading = F.format_string("App report for %s", date_label("date"))
    return formatted_metrics.groupBy("date").agg(
        F.concat_ws("\n", heading, lines).alias("text")
    )
