"""Tests for time slots, IQR bands, alerts and forecasts."""

from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from feedgauge.defaults import FORECAST_WEEK
from feedgauge.functions.times import SLOT
from feedgauge.operators.monitoring import alerts, quality, replay, seasonality, slots
from feedgauge.operators.monitoring.bands import iqr_bands
from feedgauge.periods import clock_time, start_of_day
from feedgauge.plans.monitoring import slot_forecast
from tests.compare import get_single_row, to_sorted_dicts, to_sorted_tuples
from tests.tables import make_event, message

START = datetime(2022, 10, 2)
STABLE_VALUES = [10, 12, 11, 13, 12, 11, 12, 13, 11]


def at(slot):
    return START + slot * SLOT


def make_series_df(tables, **metrics):
    rows = [
        (name, at(i), x)
        for name, values in metrics.items()
        for i, x in enumerate(values)
    ]
    return tables.frame("metric string, ts timestamp, value double", rows)


@pytest.mark.parametrize("history", [2, 4, 5, 12])
def test_iqr_bands_match_pandas_rolling_quantiles(tables, history):
    values = np.random.default_rng(14).integers(50, 99, 80).tolist()
    values[40] = None
    bands = iqr_bands(make_series_df(tables, views=values), factor=1.5, history=history)
    bands = bands.toArrow().sort_by("ts").to_pandas()
    window = pd.Series([None, *values[:-1]], dtype=float).rolling(history)
    for bound, near_q, far_q in (("low", 0.25, 0.75), ("up", 0.75, 0.25)):
        raw_bound = 2.5 * window.quantile(near_q) - 1.5 * window.quantile(far_q)
        centred = raw_bound.rolling(history, min_periods=2, center=True).mean()
        np.testing.assert_allclose(bands[bound], centred, atol=1e-9)
        trailing = raw_bound.rolling(history // 2 + 1, min_periods=2).mean()
        np.testing.assert_allclose(bands[f"{bound}_asof"], trailing, atol=1e-9)


def test_spike_triggers_alert_with_formatted_text(tables):
    evaluated_df = alerts.evaluate_slots(
        make_series_df(tables, views=[*STABLE_VALUES, 40])
    )
    alert = get_single_row(alerts.get_latest_alerts(evaluated_df, "@team"))
    assert (alert["low"], alert["up"]) == pytest.approx((25 / 3, 46 / 3))
    assert alert["diff"] == pytest.approx(1 - 40 / 11)
    assert (
        alert["text"]
        == "❎❎❎ @team Metric views: current value 40.00, difference 263.64%"
    )


def test_latest_slot_alert_edge_cases(tables):
    series_df = make_series_df(
        tables,
        flat_then_up=[0] * 6 + [1],
        too_young=[5] * 5 + [99],
        on_the_bound=[*STABLE_VALUES[:6], 15],
        float_noise=[0.3] * 8 + [0.1 + 0.2],
        hole_in_history=[*STABLE_VALUES, None, 10, 99],
        no_value=[*STABLE_VALUES, None],
    )
    latest_df = alerts.get_latest_alerts(alerts.evaluate_slots(series_df))
    assert latest_df.count() == 6
    assert to_sorted_tuples(
        latest_df.where("is_alert != 0 OR text IS NOT NULL"), "text"
    ) == [("❌❌❌ Metric flat_then_up: current value 1.00, difference n/a",)]


def test_alerts_in_consecutive_slots_form_one_incident(tables):
    baseline = [5] * 8
    series_df = make_series_df(
        tables,
        likes=[*baseline, 9, 5, *baseline, 0],
        views=[*baseline, 5, 9, *baseline, 0],
    )
    assert to_sorted_tuples(
        alerts.group_alerts_into_incidents(alerts.evaluate_slots(series_df))
    ) == [
        (at(8), at(9), 2, 2, "likes,views"),
        (at(18), at(18), 1, 2, "likes,views"),
    ]


def test_recent_slots_require_both_logs_and_optionally_include_open_slot(tables):
    feed_df = tables.feed(
        [
            make_event(None, at(0)),
            make_event(1, at(1)),
            make_event(1, at(2)),
            make_event(2, at(2.5)),
        ]
    )
    messages_df = tables.messages([message(1, None, at(0)), message(1, 2, at(2))])
    columns = ("hm", "users_feed", "views", "messages_sent", "is_open")
    closed_slot = ("00:00", 0, 1, 0, False)
    assert to_sorted_tuples(
        slots.compute_recent_slots(feed_df, messages_df, at(2)), *columns
    ) == [closed_slot]
    with_open_df = slots.compute_recent_slots(
        feed_df, messages_df, at(2), include_open_slot=True
    )
    assert to_sorted_tuples(with_open_df, *columns) == [
        closed_slot,
        ("00:30", 1, 1, 1, True),
    ]


def test_replay_reproduces_false_alert_from_late_arriving_events(tables):
    events = [make_event(1, at(slot)) for slot in range(12)]
    events += [
        make_event(1, at(slot), arrived_at=at(10 if slot == 8 else slot))
        for slot in range(12)
    ]
    log_dfs = tables.feed(events), tables.messages(
        [message(1, 2, at(slot)) for slot in range(12)]
    )
    alerts_df = replay.replay_polls(*log_dfs, at(0), at(20))
    assert to_sorted_tuples(alerts_df, "poll_time", "metric", "ts", "value") == [
        (at(9), "views", at(8), 1.0)
    ]


def test_outages_include_leading_and_trailing_gaps(tables):
    feed_df = tables.feed(
        [make_event(None, at(0)), make_event(1, at(4)), make_event(1, None)]
    )
    messages_df = tables.messages([message(1, 2, at(2))] * 2)
    assert to_sorted_tuples(quality.find_log_outages(feed_df, messages_df)) == [
        ("feed", at(1), at(4), 3, 2),
        ("message", at(0), at(2), 2, 1),
        ("message", at(3), at(5), 2, 1),
    ]


def compute_forecast_and_baseline_mae(forecast, history):
    """Return the mean absolute errors of the forecast and of a baseline (the training mean by time of day)."""
    sorted_forecast = forecast.sort_values("ts")
    baseline = np.tile(history.reshape(14, 96).mean(axis=0), 7)
    return (
        np.abs(sorted_forecast.actual - sorted_forecast.predicted).mean(),
        np.abs(sorted_forecast.actual - baseline).mean(),
    )


def test_forecast_learns_weekly_seasonality_ignores_outlier_and_has_no_leakage(tables):
    rng = np.random.default_rng(15)
    slot = np.arange(21 * 96)
    is_daily_peak = slot % 96 == 40
    is_weekend = slot // 96 % 7 > 4
    rate = (12 + 8 * np.sin(slot * np.pi / 48) + 60 * is_daily_peak) * (1 + is_weekend)
    counts = rng.poisson(rate) + 2000 * (slot == 300)
    training_start = start_of_day(FORECAST_WEEK.first) - timedelta(days=14)
    events = [
        make_event(None, training_start + int(i) * SLOT)
        for i in np.repeat(slot, counts)
    ]
    empty_messages_df = tables.messages([])

    forecast_df = seasonality.forecast_slots(
        tables.feed(events), empty_messages_df, FORECAST_WEEK
    )
    views = pd.DataFrame(to_sorted_dicts(forecast_df.where("metric = 'views'")))
    assert views.actual.tolist() == counts[14 * 96 :].tolist()
    forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(
        views, counts[: 14 * 96]
    )
    assert forecast_mae < 0.7 * baseline_mae
    assert views.predicted[40] > 50
    assert (
        to_sorted_tuples(forecast_df.where("metric = 'likes'"), "predicted")
        == [(0.0,)] * 672
    )

    training_events = [
        row for row in events if row["event_time"] < clock_time("2022-09-26")
    ]
    training_only_df = seasonality.forecast_slots(
        tables.feed(training_events), empty_messages_df, FORECAST_WEEK
    )
    assert to_sorted_tuples(training_only_df.drop("actual")) == to_sorted_tuples(
        forecast_df.drop("actual")
    )


def test_sample_data_forecast_mae_is_within_tolerance_of_baseline(spark, sample_dir):
    feed = pd.read_parquet(f"{sample_dir}/feed_actions.parquet")
    messages = pd.read_parquet(f"{sample_dir}/message_actions.parquet")
    forecast = pd.DataFrame(to_sorted_dicts(slot_forecast(spark, sample_dir)))
    for metric, events, max_mae_ratio in (
        ("views", feed[feed.action == "view"], 1),
        ("likes", feed[feed.action == "like"], 1.1),
        ("messages_sent", messages[messages.receiver_id.notna()], 1.1),
    ):
        slot = (events.event_time.dropna() - clock_time("2022-09-12")) // SLOT
        forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(
            forecast[forecast.metric == metric], np.bincount(slot)[: 14 * 96]
        )
        assert forecast_mae < max_mae_ratio * baseline_mae, metric


def test_bands_are_skipped_for_rules_with_insufficient_history(tables):
    series_df = tables.frame(
        "metric string, ts timestamp, value double", [("views", START, 1.0)] * 9
    )
    schema = "rule_id bigint, metric string, iqr_factor double, history_slots int, mention string"
    rules_df = tables.frame(
        schema, [(1, "views", None, 5, None), (2, "views", None, 10**9, None)]
    )
    with patch.object(alerts, "iqr_bands", wraps=iqr_bands) as iqr_bands_spy:
        alerts.evaluate_alert_rules(series_df, rules_df)
    assert to_sorted_tuples(
        iqr_bands_spy.call_args.args[0].select("rule_id").distinct()
    ) == [(1,)]
