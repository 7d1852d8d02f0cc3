"""Daily report jobs. Each outbox message is written last, after the data it refers to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import REPORT_DAY
from feedgauge.functions.times import weekday_label
from feedgauge.operators.events import filter_period
from feedgauge.operators.reports.kpis import (
    build_chart_series,
    compute_feed_kpis,
    compare_with_baseline,
)
from feedgauge.operators.reports.sketches import (
    build_daily_user_sketches,
    estimate_active_users,
)
from feedgauge.operators.reports.texts import (
    format_app_report,
    format_feed_report,
    with_formatted_metrics,
)
from feedgauge.periods import Period
from feedgauge.plans.reports import APP_CHARTS, report_week
from feedgauge.session import materialize
from feedgauge.sources.inputs import read_feed
from feedgauge.sources.outputs import KPI_EXPORT, OUTBOX, REPORT_CHARTS, USER_SKETCHES
from feedgauge.sources.warehouse import Output, Warehouse

FEED_REPORT_DAYS = 7
FEED_CHARTS = ("dau", "ctr", "likes", "views")


def feed_report_job(
    spark: SparkSession, data_dir: str, output: Output = None, day: date = REPORT_DAY
) -> DataFrame:
    """Publish a day's feed KPIs with a week of chart data, and return that week's daily KPIs.

    No message is published if the day has no events.
    """
    period = Period.ending(day, FEED_REPORT_DAYS)
    kpis_df = compute_feed_kpis(
        filter_period(read_feed(spark, data_dir, period), period)
    )
    text_col = F.when(F.col("date") == day, format_feed_report()).alias("text")
    label_col = weekday_label("date").alias("label")
    week_df = materialize(
        kpis_df.select("date", label_col, "dau", "likes", "views", "ctr", text_col)
    )
    charts_df = build_chart_series(week_df, FEED_CHARTS, day)
    message_df = week_df.filter("text IS NOT NULL")
    _publish_report(
        Warehouse.at(spark, output), "feed_report", day, charts_df, message_df
    )
    return week_df


def app_report_job(
    spark: SparkSession, data_dir: str, output: Output = None, day: date = REPORT_DAY
) -> DataFrame:
    """Publish a day's six KPIs compared with the previous week, plus chart data and a CSV export.

    Returns the six comparisons. If the day is missing from either log, the result is empty and no
    message is published.
    """
    week_df = materialize(report_week(spark, data_dir, day))
    comparison_df = (
        compare_with_baseline(week_df)
        .filter(F.col("date") == day)
        .drop("baseline_days")
    )
    formatted_df = with_formatted_metrics(comparison_df)
    warehouse = Warehouse.at(spark, output)
    _write_kpi_csv(warehouse, day, week_df)
    charts_df = build_chart_series(week_df, APP_CHARTS, day)
    _publish_report(
        warehouse, "app_report", day, charts_df, format_app_report(formatted_df)
    )
    return formatted_df


def export_weekly_kpis(
    spark: SparkSession, data_dir: str, output: Output = None, day: date = REPORT_DAY
) -> DataFrame:
    """Write only the app report's CSV export, and return the rows read back from it."""
    week_df = report_week(spark, data_dir, day)
    warehouse = Warehouse.at(spark, output)
    _write_kpi_csv(warehouse, day, week_df)
    return (
        warehouse.table(KPI_EXPORT)
        .read()
        .filter(F.col("period") == str(day))
        .drop("period")
    )


def user_sketches_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    period: Period | None = None,
) -> DataFrame:
    """Write daily user sketches per segment, and return active user estimates based on them.

    If `period` is given, only its days are recomputed. The estimates still use every stored day.
    """
    feed_df = read_feed(spark, data_dir, period)
    table = Warehouse.at(spark, output).table(USER_SKETCHES)
    sketches_df = build_daily_user_sketches(
        filter_period(feed_df, period) if period else feed_df
    )
    table.replace_partitions(table.one_file_each(sketches_df))
    return estimate_active_users(table.read())


def _write_kpi_csv(warehouse: Warehouse, day: date, week_df: DataFrame) -> None:
    """Write the report's eight rows to a single CSV file, sorted by date."""
    export_df = week_df.withColumns(
        {"label": weekday_label("date"), "period": F.lit(str(day))}
    )
    warehouse.table(KPI_EXPORT).replace_partitions(
        export_df.repartition(1).sortWithinPartitions("date")
    )


def _publish_report(
    warehouse: Warehouse,
    kind: str,
    day: date,
    charts_df: DataFrame,
    message_df: DataFrame,
) -> None:
    partition_values = {"kind": F.lit(kind), "period": F.lit(str(day))}
    warehouse.table(REPORT_CHARTS).replace_partitions(
        charts_df.withColumns(partition_values)
    )
    warehouse.table(OUTBOX).replace_partitions(
        message_df.withColumns({**partition_values, "metric": F.lit("all")})
    )
