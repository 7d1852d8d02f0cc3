"""Tests for daily KPIs, report formatting and sketches."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from feedgauge.jobs.reports import user_sketches_job
from feedgauge.operators.reports import audience, kpis, sketches, texts
from feedgauge.periods import Period
from feedgauge.sources.outputs import USER_SKETCHES
from feedgauge.sources.warehouse import Warehouse
from tests.compare import get_single_row, to_sorted_dicts, to_sorted_tuples
from tests.tables import make_event, message


def test_app_kpis_split_dates_at_midnight_and_require_both_logs(tables):
    before_midnight = "2022-09-30 23:59:59.999999"
    midnight = "2022-10-01"
    events = [
        make_event(1, before_midnight),
        make_event(1, midnight),
        make_event(None, midnight),
    ]
    messages = [
        message(2, None, midnight),
        message(None, 1, before_midnight),
        message(2, 1, None),
    ]
    kpis_df = kpis.compute_app_kpis(tables.feed(events), tables.messages(messages))
    assert to_sorted_tuples(kpis_df) == [(date(2022, 10, 1), 1, 0, 1, 0.0, 1, 1)]


def test_baseline_skips_missing_dates_and_null_values(tables):
    ctr_by_day = {1: 900.0, 2: 0.0, 3: 6.0, 5: None, 9: 6.0}
    rows = [(date(2022, 9, day), ctr) for day, ctr in ctr_by_day.items()]
    comparison_df = kpis.compare_with_baseline(
        tables.frame("date date, ctr double", rows), ["ctr"]
    )
    actual = to_sorted_tuples(
        comparison_df, "date", "baseline", "baseline_days", "change"
    )
    assert actual[0][1:] == (None, 0, None)
    assert actual[-1][1:] == (3.0, 2, 1.0)


def test_user_inactive_for_one_week_is_churned_then_resurrected(tables):
    events = [make_event(1, f"2022-09-{day}") for day in (12, 18, 26)]
    messages = [message(2, 3, f"2022-09-{day}") for day in (19, 26)]
    growth_df = audience.compute_weekly_growth(
        tables.feed(events), tables.messages(messages)
    )
    assert to_sorted_tuples(
        growth_df, "week", "new_users", "retained", "resurrected", "churned"
    ) == [
        (date(2022, 9, 12), 1, 0, 0, 0),
        (date(2022, 9, 19), 1, 0, 0, 1),
        (date(2022, 9, 26), 0, 1, 1, 0),
    ]


def test_app_report_text(tables):
    day = date(2022, 10, 1)
    comparison_df = tables.frame(
        "date date, metric string, value double, baseline double, change double",
        [(day, "ctr", 0.2, 0.0, None), (day, "dau", 12.0, 12.5, -0.04)],
    )
    report = get_single_row(
        texts.format_app_report(texts.with_formatted_metrics(comparison_df))
    )
    assert report["text"].splitlines() == [
        "App report for 01/10/2022",
        "Feed DAU: 12 (previous week's mean 12, change -4.00%)",
        "CTR: 0.2000 (previous week's mean 0.0000, change n/a)",
    ]


@pytest.fixture(scope="module")
def crowd():
    """Generate 60,000 events over ten dates with gaps, skewed so that user 0 has a third of them."""
    rng = np.random.default_rng(16)
    user_ids = rng.integers(0, 30_000, 60_000) * (rng.random(60_000) > 1 / 3)
    days = rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 14, 20], 60_000)
    return [
        make_event(
            int(user_id), f"2022-09-{day:02}", os=None if user_id % 500 == 1 else "iOS"
        )
        for user_id, day in zip(user_ids, days)
    ]


def test_sketches_from_two_runs_estimate_distinct_users_for_any_date_range(
    spark, tables, output, crowd
):
    data_dir = tables.land(
        feed_actions=[*crowd, make_event(None, "2022-09-25"), make_event(1, None)]
    )
    user_sketches_job(spark, data_dir, output, Period.parse("2022-09-01..2022-09-05"))
    estimates_df = user_sketches_job(
        spark, data_dir, output, Period.parse("2022-09-05..2022-09-30")
    )
    events = pd.DataFrame(crowd).assign(date=lambda df: df.event_time.dt.date)
    os_estimates = to_sorted_dicts(estimates_df.where("dimension = 'os'"))
    assert len(os_estimates) == 20
    for row in os_estimates:
        segment = events[events.os.isna() == (row["dimension_value"] is None)]
        for metric, window_days in (("dau", 1), ("wau", 7), ("users_to_date", 99)):
            in_window = segment.date.between(
                row["date"] - timedelta(window_days - 1), row["date"]
            )
            assert row[metric] == pytest.approx(
                segment.user_id[in_window].nunique(), rel=0.03, abs=1
            )
    sketches_df = Warehouse(spark, output).table(USER_SKETCHES).read()
    total_estimate = get_single_row(
        sketches.estimate_users(sketches_df.where("dimension = 'age'"))
    )
    assert total_estimate["users"] == pytest.approx(events.user_id.nunique(), rel=0.03)


def test_quantile_estimates_are_within_rank_error(tables):
    views = np.random.default_rng(17).geometric(0.1, 5000)
    events = [
        make_event(int(user_id), "2022-09-21")
        for user_id in np.repeat(range(5000), views)
    ]
    events += [
        make_event(1, "2022-09-21", exp_group=None),
        make_event(1, "2022-09-22", action="like"),
    ]
    quantiles_df = sketches.estimate_daily_quantiles(tables.feed(events))
    assert quantiles_df.count() == 5 * len(sketches.QUANTILE_PERCENTS)
    for row in to_sorted_dicts(
        quantiles_df.where("metric = 'views' AND date = '2022-09-21'")
    ):
        min_rank = np.mean(views < row["value"])
        max_rank = np.mean(views <= row["value"])
        assert (
            row["n"] == 5000
            and min_rank - 0.001 <= row["pct"] / 100 <= max_rank + 0.001
        )


def test_finds_heavy_hitters_among_many_low_activity_users(tables, crowd):
    events = [make_event(row["user_id"], "2022-09-01") for row in crowd]
    events += [make_event(-1, "2022-09-01")] * 610 + [
        make_event(-2, "2022-09-01")
    ] * 300
    messages = [
        message(1, None, "2022-09-01"),
        message(None, 2, "2022-09-01"),
        message(3, 4, None),
    ]
    heavy_users_df = sketches.find_heavy_users(
        tables.feed(events).repartition(5), tables.messages(messages)
    )
    assert to_sorted_tuples(heavy_users_df, "role", "user_id", "total") == [
        ("reader", -1, len(events)),
        ("reader", 0, len(events)),
        ("receiver", 2, 1),
        ("sender", 1, 1),
    ]
    exact_counts = Counter(row["user_id"] for row in events)
    for user_id, estimate in to_sorted_tuples(
        heavy_users_df.where("role = 'reader'"), "user_id", "n_rows"
    ):
        assert estimate == pytest.approx(exact_counts[user_id], abs=0.001 * len(events))


def test_weekly_growth_includes_inactive_weeks_and_reconciles_retained_and_churned(
    tables,
):
    visits = [(1, "09-12"), (2, "09-18"), (1, "10-03"), (3, "10-04"), (1, "10-10")]
    feed_df = tables.feed(
        [make_event(user_id, f"2022-{day}") for user_id, day in visits]
    )
    weeks = to_sorted_dicts(
        audience.compute_weekly_growth(feed_df, tables.messages([]))
    )
    assert [week["active"] for week in weeks] == [2, 0, 0, 2, 1]
    assert [week["churned"] for week in weeks] == [0, 2, 0, 0, 1]
    for previous_week, week in zip(weeks, weeks[1:]):
        assert previous_week["active"] == week["retained"] + week["churned"]
