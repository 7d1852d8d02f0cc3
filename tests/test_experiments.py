"""Tests for experiment operators, using examples small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest

from feedgauge.defaults import AB_WEEK
from feedgauge.operators.experiments import effects, health
from feedgauge.operators.experiments.sessions import compute_session_metrics
from feedgauge.operators.experiments.study import Study
from feedgauge.operators.experiments.users import user_ctr
from tests.compare import get_single_row, to_sorted_tuples
from tests.tables import make_event, message


def test_user_ctr_groups_by_arm_and_matches_actions_exactly(tables):
    day = "2022-09-21"
    feed = [
        make_event(0, day),
        *[make_event(0, day, action="like")] * 2,
        make_event(0, day, exp_group=2, action="LIKE"),
        make_event(None, day),
    ]
    assert to_sorted_tuples(user_ctr(tables.feed(feed))) == [
        (1, 0, 2, 1, 2.0),
        (2, 0, 0, 0, None),
    ]


def test_smoothing_uses_arm_ctr_and_linearization_uses_control_ctr(tables):
    users = tables.users([(1, 2, 5), (1, 2, 15), (2, 3, 10), (2, 1, 0)])
    units = Study.of_units(users, [(1, 2)]).with_ratio_metrics().units
    _, smoothed, linearized = zip(
        *to_sorted_tuples(units, "user_id", "smoothed_ctr", "linearized_likes")
    )
    assert smoothed == pytest.approx([0.3, 0.15, 1 / 3, 0.6])
    assert linearized == pytest.approx([1, -1, 1, 1])


def test_smoothed_ctr_equals_raw_ctr_when_alpha_is_zero(tables):
    users = tables.users([(1, 2, 5), (2, 3, 10), (2, 1, 0)])
    units = Study.of_units(users, [(1, 2)]).with_ratio_metrics(alpha=0).units
    assert to_sorted_tuples(units, "smoothed_ctr") == to_sorted_tuples(units, "ctr")


def test_comparisons_can_share_an_arm_and_empty_comparisons_are_reported(tables):
    users = tables.users([(0, 1, 2), (0, 1, 4), (1, 1, 1), (2, 0, 3)])
    results = Study.of_units(users, [(0, 1), (0, 2), (0, 1), (8, 9)]).welch("ctr")
    sizes = to_sorted_tuples(
        results, "control", "treatment", "n_control", "n_treatment"
    )
    assert sizes == [(0, 1, 2, 1), (0, 2, 2, 1), (8, 9, 0, 0)]


def test_running_totals_carry_forward_on_inactive_days(tables):
    feed = tables.feed(
        [make_event(5, "2022-09-24"), make_event(5, "2022-09-26", action="like")]
    )
    units = Study.day_by_day(feed, AB_WEEK, [(1, 2)]).units
    running_totals = to_sorted_tuples(units.selectExpr("day(date)", "likes", "views"))
    assert running_totals == [(24, 0, 1), (25, 0, 1), (26, 1, 1), (27, 1, 1)]


def test_capping_limits_outlier_influence(tables):
    rows = [(arm, 0, 10 + i % 5) for arm in (1, 2) for i in range(100)] + [
        (1, 0, 10**6)
    ]
    study = Study.of_units(tables.users(rows), [(1, 2)])
    result = get_single_row(effects.capped_test(study, value="views"))
    assert (result["cap"], result["capped"]) == (14, 1)
    assert result["mean_control"] == pytest.approx((1200 + 14) / 101)


def test_covariate_adjustment_reduces_variance_and_detects_small_effect(tables):
    rng = np.random.default_rng(4)
    covariate = rng.normal(size=600)
    arm = np.arange(600) % 2
    outcome = covariate + 0.05 * arm + rng.normal(scale=0.1, size=600)
    rows = list(zip(arm.tolist(), outcome, covariate))
    study = Study.of_units(
        tables.frame("exp_group int, y double, x double", rows), [(0, 1)]
    )
    adjusted = get_single_row(effects.covariate_adjusted_test(study, "y", "x"))
    assert adjusted["theta"] == pytest.approx(np.polyfit(covariate, outcome, 1)[0])
    assert adjusted["se"] < get_single_row(study.welch("y"))["se"] / 5
    assert adjusted["p_value"] < 1e-4


def test_counts_messages_sent_at_or_after_exposure(tables):
    feed = tables.feed(
        [make_event(1, "2022-09-22 10:00"), make_event(2, "2022-09-22 10:00")]
    )
    messages = [
        message(1, 9, "2022-09-22 09:59:59"),
        *[message(1, 8, "2022-09-22 10:00")] * 2,
        message(1, 1, "2022-09-23"),
        message(1, None, "2022-09-23"),
    ]
    units = health.messaging_since_exposure(feed, tables.messages(messages))
    assert to_sorted_tuples(units) == [(1, 1, 3, 1, 2), (1, 2, 0, 0, 0)]


def test_session_ends_only_when_gap_exceeds_30_minutes(tables):
    times = ["10:20", "10:20", "10:50", "11:10", "11:40:00.000001", "23:59"]
    result = compute_session_metrics(
        tables.feed([make_event(1, f"2022-09-22 {time}") for time in times])
    )
    assert to_sorted_tuples(result) == [(1, 1, 3, 50.0, 2.0)]


def test_recovers_simulated_effect_decay_by_days_since_exposure(tables):
    rng = np.random.default_rng(24)
    feed = []
    daily_lifts = [0.24, 0.12, 0.06, 0]
    for user in range(800):
        for offset, lift in enumerate(daily_lifts):
            row = make_event(
                user, f"2022-09-{21 + user % 3 + offset}", exp_group=1 + user % 2
            )
            likes = rng.binomial(10, 0.2 + lift * (user % 2))
            feed += [row] * 10 + [{**row, "action": "like"}] * likes
    result = effects.pooled_ctr_test(
        Study.by_exposure_age(tables.feed(feed), AB_WEEK, [(1, 2)])
    )
    diffs = [diff for _, diff in to_sorted_tuples(result, "day_offset", "diff")]
    assert diffs[:4] == pytest.approx(daily_lifts, abs=0.03) and diffs[4:] == [None] * 3


def test_daily_peeking_inflates_false_positives_for_fixed_horizon_but_not_sequential_test(
    spark,
):
    """Simulate 200 A/A experiments, each enrolling 30 users per arm per day for 12 days."""
    keys = ["experiment", "0 AS control", "1 AS treatment"]
    users = spark.range(0, 200 * 12 * 60, numPartitions=4).selectExpr(
        "id div 720 AS experiment",
        "id div 60 % 12 AS joined",
        "id % 2 AS exp_group",
        "randn(1) AS x",
    )
    units = users.selectExpr(
        *keys, "exp_group", "x", "explode(sequence(joined, 11)) AS date"
    )
    study = Study(units, units.drop("exp_group", "x").distinct(), 200 * 12)
    results = (
        effects.sequential_test(study, "x", effect_scale=0.3).toArrow().to_pandas()
    )
    false_positive_rates = (results.groupby("experiment").min() <= 0.05).mean()
    assert (
        false_positive_rates.sequential_p_value
        <= 0.05
        < 0.12
        < false_positive_rates.p_value
    )


def test_retention_counts_returning_users_regardless_of_arm(tables):
    feed = [
        make_event(1, "2022-09-27"),
        make_event(2, "2022-09-27"),
        make_event(1, "2022-09-29", exp_group=None),
    ]
    result = health.retention(tables.feed(feed), AB_WEEK, [1], until=date(2022, 9, 29))
    assert to_sorted_tuples(result, "day_offset", "cohort_users", "returned") == [
        (1, 2, 0),
        (2, 2, 1),
    ]
