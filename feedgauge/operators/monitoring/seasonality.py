"""Daily and weekly traffic seasonality: baselines and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import relative_change, totals
from feedgauge.functions.times import (
    DAY_SECONDS,
    SLOT_SECONDS,
    second_of_day,
    slot_start,
    utc_date,
)
from feedgauge.operators.events import union_events, filter_period
from feedgauge.operators.reshape import unpivot_metrics
from feedgauge.periods import Period, start_of_day

FORECAST_METRICS = ("views", "likes", "messages_sent")

# Pseudo-count, in events, that shrinks weekday factors toward 1 so low traffic affects them less.
_WEEKDAY_PRIOR = 500

_UNBOUNDED_FRAME = (
    "ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_TIME_OF_DAY_WINDOW = f"OVER (PARTITION BY metric, time_of_day {_UNBOUNDED_FRAME})"
_WEEKDAY_WINDOW = f"OVER (PARTITION BY metric, weekday {_UNBOUNDED_FRAME})"
_NEIGHBOR_WINDOW = (
    "OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
)


def compare_with_seasonal_baselines(series: DataFrame) -> DataFrame:
    """Compare each slot with the same time a day ago, a week ago, and averaged over that week."""
    time_of_day_window = Window.partitionBy("metric", second_of_day("ts")).orderBy(
        F.unix_seconds("ts")
    )
    baselines = {
        name: F.avg("value").over(
            time_of_day_window.rangeBetween(
                -max_lag * DAY_SECONDS, -min_lag * DAY_SECONDS
            )
        )
        for name, max_lag, min_lag in (
            ("day_ago", 1, 1),
            ("week_ago", 7, 7),
            ("baseline", 7, 1),
        )
    }
    change = relative_change("value", "baseline").alias("change")
    return series.withColumns(baselines).select(
        "metric", "ts", "value", *baselines, change
    )


def forecast_slots(
    feed: DataFrame, messages: DataFrame, period: Period, training_days: int = 14
) -> DataFrame:
    """Return `actual` and `predicted` counts for every slot in a period.

    The model is trained on the preceding `training_days`. Each prediction is the time-of-day level
    multiplied by the weekday factor.
    """
    slots = _build_dense_series(
        feed, messages, Period(period.before(training_days).first, period.last)
    )
    series = unpivot_metrics(slots, ["ts"], FORECAST_METRICS).withColumns(
        {
            "time_of_day": second_of_day("ts"),
            "weekday": F.weekday(utc_date("ts")),
            "known": F.when(F.col("ts") < start_of_day(period.first), F.col("value")),
        }
    )
    # Repartition once so all windows share one shuffle of 96 rows per metric per day.
    fitted = _with_weekday_factor(
        _with_level(_with_outliers_removed(series.repartition("metric")))
    )
    return fitted.filter("known IS NULL").selectExpr(
        "metric",
        "ts",
        "bigint(value) AS actual",
        "greatest(level * factor, 0) AS predicted",
    )


def _with_outliers_removed(series: DataFrame) -> DataFrame:
    """Add `usual`: the training value, or null if it is an outlier for its time of day."""
    quartiles = f"percentile(known, array(0.25, 0.75)) {_TIME_OF_DAY_WINDOW} AS q"
    margin = "3 * (q[1] - q[0] + sqrt(q[1] + 1))"
    inlier_expr = (
        f"if(known BETWEEN q[0] - {margin} AND q[1] + {margin}, known, NULL) AS usual"
    )
    return series.selectExpr("*", quartiles).selectExpr("*", inlier_expr)


def _with_level(series: DataFrame) -> DataFrame:
    """Add `level`, the smoothed mean for each time of day.

    The mean is shrunk toward neighboring slots only to the extent that the difference could be
    noise, which preserves sharp peaks that recur daily.
    """
    noise = f"var_samp(usual) {_TIME_OF_DAY_WINDOW} / count(usual) {_TIME_OF_DAY_WINDOW} AS noise"
    return (
        series.selectExpr("*", f"avg(usual) {_TIME_OF_DAY_WINDOW} AS own", noise)
        .selectExpr("*", f"own - avg(own) {_NEIGHBOR_WINDOW} AS bump")
        .selectExpr(
            "*", "own - bump * least(try_divide(4 * noise, bump * bump), 1) AS level"
        )
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add `factor`, the ratio of a weekday's outlier-free traffic to what `level` alone predicts."""
    observed, expected = (
        f"(coalesce(sum({value}) {_WEEKDAY_WINDOW}, 0) + {_WEEKDAY_PRIOR})"
        for value in ("usual", "if(usual IS NULL, NULL, level)")
    )
    return series.selectExpr("*", f"{observed} / {expected} AS factor")


def _build_dense_series(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Aggregate `FORECAST_METRICS` for every slot in a period, zero-filling empty slots."""
    start = int(start_of_day(period.first).timestamp())
    stop = start + len(period.dates()) * DAY_SECONDS
    time_spine = feed.sparkSession.range(start, stop, SLOT_SECONDS)
    return (
        filter_period(union_events(feed, messages), period)
        .withColumn("ts", slot_start())
        .unionByName(
            time_spine.selectExpr("timestamp_seconds(id) AS ts"),
            allowMissingColumns=True,
        )
        .groupBy("ts")
        .agg(*totals(FORECAST_METRICS))
    )
