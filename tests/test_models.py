"""Tests that check fitted models against brute-force optimizers and simulated effects."""

import math

import numpy as np
import pytest

from feedgauge.defaults import AB_WEEK
from feedgauge.operators.experiments import ctr_models, rate_model, uplift
from feedgauge.plans import models as plans
from tests.compare import get_single_row, to_sorted_dicts, to_sorted_tuples
from tests.tables import make_event, message

log_gamma = np.vectorize(math.lgamma)


def sum_log_binomial_coefficients(likes, views):
    return (
        log_gamma(views + 1) - log_gamma(likes + 1) - log_gamma(views - likes + 1)
    ).sum()


def beta_binomial_log_likelihood(likes, views, prior, alpha):
    a, b = alpha * prior, alpha * (1 - prior)
    posterior = (
        log_gamma(likes + a) + log_gamma(views - likes + b) - log_gamma(views + alpha)
    )
    normalizer = math.lgamma(a) + math.lgamma(b) - math.lgamma(alpha)
    return sum_log_binomial_coefficients(likes, views) + (posterior - normalizer).sum()


def maximize_unimodal(objective, low, high):
    """Return the maximum value of a unimodal function on [low, high], using bisection."""
    while high - low > 1e-4:
        middle = (low + high) / 2
        is_increasing = objective(middle + 4e-5) > objective(middle - 4e-5)
        low, high = (middle, high) if is_increasing else (low, middle)
    return max(objective(low), objective(high))


def fit_beta_binomial_reference(likes, views):
    def profile_log_likelihood(log_alpha):
        def log_likelihood(log_odds):
            return beta_binomial_log_likelihood(
                likes, views, 1 / (1 + math.exp(-log_odds)), math.exp(log_alpha)
            )

        return maximize_unimodal(log_likelihood, -math.log(999), math.log(999))

    return maximize_unimodal(profile_log_likelihood, math.log(0.1), math.log(10_000))


def joint_log_probabilities(likes, views, ctr_low, ctr_high, weight_high):
    """Return ln P(component, likes) for the low and high components, omitting the binomial coefficient."""
    return [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for weight, rate in ((1 - weight_high, ctr_low), (weight_high, ctr_high))
    ]


def fit_mixture_reference(likes, views):
    """Return the maximum log-likelihood found by expectation-maximization with random restarts."""
    (k, n), user_counts = np.unique([likes, views], axis=1, return_counts=True)
    ctr_low, ctr_high, weight_high = np.random.default_rng(0).uniform(
        0.01, 0.99, (3, 40, 1)
    )
    for _ in range(1500):
        log_joints = joint_log_probabilities(k, n, ctr_low, ctr_high, weight_high)
        log_marginal = np.logaddexp(*log_joints)
        soft_counts = [
            user_counts * np.exp(log_joint - log_marginal) + 1e-300
            for log_joint in log_joints
        ]
        estimates = [
            *(s @ k / (s @ n) for s in soft_counts),
            soft_counts[1].sum(axis=1) / user_counts.sum(),
        ]
        ctr_low, ctr_high, weight_high = np.clip(estimates, 1e-14, 1 - 1e-14)[
            :, :, None
        ]
    return (log_marginal @ user_counts).max() + sum_log_binomial_coefficients(
        likes, views
    )


def test_prior_fit_finds_interior_and_boundary_maxima(tables, like_a_cluster):
    rng = np.random.default_rng(8)
    views = np.append(rng.geometric(0.08, 149), 5000)
    rates = [
        rng.beta(4, 16, 150),
        np.full(150, 0.3),
        rng.integers(0, 2, 150),
        np.zeros(150),
    ]
    likes_by_arm = [rng.binomial(views, rate) for rate in rates] + [views // 4]
    rows = [
        (arm, k, n)
        for arm, likes in enumerate(likes_by_arm)
        for k, n in zip(likes, views)
    ]
    invalid_rows = [(0, 3, 2), (0, 0, 0), (9, 1, 0)]
    fits = to_sorted_dicts(ctr_models.fit_ctr_prior(tables.users(rows + invalid_rows)))
    assert [(fit["exp_group"], fit["users"]) for fit in fits] == [
        (arm, 150) for arm in range(5)
    ]
    for fit, likes in zip(fits, likes_by_arm):
        assert 0.001 <= fit["prior_ctr"] <= 0.999 and 0.1 <= fit["alpha"] <= 10_000
        log_likelihood = beta_binomial_log_likelihood(
            likes, views, fit["prior_ctr"], fit["alpha"]
        )
        assert fit["log_likelihood"] == pytest.approx(log_likelihood, rel=1e-8)
        assert log_likelihood == pytest.approx(
            fit_beta_binomial_reference(likes, views), rel=2e-7
        )


@pytest.mark.parametrize(
    ("rates", "shares"),
    [
        ([0.1, 0.3], [0.6, 0.4]),
        ([0.2, 0.24], [0.5, 0.5]),
        ([0.0, 0.2], [0.2, 0.8]),
        ([0.05, 0.3, 0.95], [0.5, 0.45, 0.05]),
        ([0.2], [1.0]),
    ],
)
def test_mixture_fit_finds_global_maximum(tables, rates, shares):
    rng = np.random.default_rng(9)
    views = np.append(rng.geometric(0.07, 399), 3000)
    likes = rng.binomial(views, rng.choice(rates, 400, p=shares))
    rows = [(2, k, n) for k, n in zip(likes, views)] + [(2, 5, 4), (2, 0, 0), (1, 1, 2)]
    users = to_sorted_dicts(ctr_models.fit_ctr_mixture(tables.users(rows), 2))
    fit = users[0]
    assert len(users) == 400 and fit["ctr_low"] <= fit["ctr_high"]
    log_low, log_high = joint_log_probabilities(
        likes, views, fit["ctr_low"], fit["ctr_high"], fit["weight_high"]
    )
    log_marginal = np.logaddexp(log_low, log_high)
    assert [user["p_high"] for user in users] == pytest.approx(
        np.exp(log_high - log_marginal), abs=1e-7
    )
    assert fit["log_likelihood"] == pytest.approx(
        log_marginal.sum() + sum_log_binomial_coefficients(likes, views)
    )
    assert fit["log_likelihood"] >= fit_mixture_reference(likes, views) * (1 + 2e-6)


@pytest.mark.parametrize("likes", [0, 7])
def test_mixture_converges_on_perfect_fit(tables, likes):
    fit = get_single_row(ctr_models.fit_ctr_mixture(tables.users([(2, likes, 7)]), 2))
    assert fit["log_likelihood"] == pytest.approx(0, abs=1e-8)


def test_rate_model_maximizes_penalized_likelihood(tables):
    rng = np.random.default_rng(10)
    feed, features, likes, views = [], [], [], []
    for _ in range(120):
        arm = int(rng.integers(1, 3))
        gender = [0, 1, None][rng.integers(3)]
        os = ["iOS", "ios", None][rng.integers(3)]
        age = [18, 44, 999, None][rng.integers(4)]
        base_features = np.array(
            [1, os == "iOS", gender == 1, {18: -1.2, 44: 1.4}.get(age, 0)]
        )
        features.append(np.concatenate([base_features, base_features * (arm == 2)]))
        views.append(rng.integers(1, 30))
        likes.append(rng.poisson(views[-1] * (0.2 + 0.2 * features[-1][5])))
        event = make_event(
            1, "2022-09-22", exp_group=arm, gender=gender, age=age, os=os
        )
        feed += [event] * views[-1] + [{**event, "action": "like"}] * likes[-1]
    feed += [make_event(1, "2022-09-22", os="never viewed", action="like")] * 50

    rate_ratios = dict(
        to_sorted_tuples(rate_model.fit_like_rates(tables.feed(feed), treatment=2))
    )
    names = ["intercept", "ios", "gender", "age", "treated"]
    coefficients = np.log(
        [rate_ratios[name] for name in names + [f"treated_{n}" for n in names[1:4]]]
    )
    residuals = np.array(likes) - np.array(views) * np.exp(
        np.array(features) @ coefficients
    )
    assert np.array(features).T @ residuals == pytest.approx(coefficients, abs=1e-6)


def test_models_handle_empty_input(tables):
    assert ctr_models.fit_ctr_prior(tables.users([])).count() == 0
    assert ctr_models.fit_ctr_mixture(tables.users([]), 2).count() == 0
    assert (
        to_sorted_tuples(rate_model.fit_like_rates(tables.feed([]), 2), "rate_ratio")
        == [(1.0,)] * 8
    )


def test_all_models_detect_heterogeneous_treatment_effect_in_sample_data(
    spark, sample_dir
):
    alpha_by_arm = dict(
        to_sorted_tuples(plans.ctr_prior_fit(spark, sample_dir), "exp_group", "alpha")
    )
    assert min(alpha_by_arm, key=alpha_by_arm.get) == 2
    mixture = plans.ctr_mixture_fit(spark, sample_dir).first()
    assert mixture.ctr_high > 2 * mixture.ctr_low and 0.2 < mixture.weight_high < 0.8
    assert (
        dict(to_sorted_tuples(plans.like_rate_model(spark, sample_dir)))["treated_ios"]
        > 1
    )
    lowest_band, *_, highest_band = to_sorted_dicts(
        plans.uplift_calibration(spark, sample_dir)
    )
    assert lowest_band["observed"] < 0 < highest_band["observed"]


def make_heterogeneous_effect_experiment():
    """Generate feed events where the treatment raises CTR by 0.15 on iOS and lowers it by 0.1 elsewhere."""
    rng, feed = np.random.default_rng(11), []
    for user in range(1500):
        arm, is_ios = user % 3, rng.random() < 0.4
        rate = 0.2 + (arm == 2) * (0.15 if is_ios else -0.1)
        row = make_event(
            user, "2022-09-22", exp_group=arm, os="iOS" if is_ios else None
        )
        feed += [row] * 12 + [{**row, "action": "like"}] * rng.binomial(12, rate)
    return feed


def test_uplift_scores_generalize_to_users_outside_experiment(tables):
    feed = make_heterogeneous_effect_experiment()
    messages = tables.messages([message(-1, 2, None), message(None, 2, "2022-09-15")])
    scores = uplift.compute_uplift_scores(tables.feed(feed), messages, AB_WEEK, (1, 2))
    true_effects = {row["user_id"]: 0.15 if row["os"] else -0.1 for row in feed} | {
        -1: 0.15
    }
    held_out = to_sorted_dicts(scores.filter("exp_group IS NULL"))
    assert scores.count() == 1501 and len(held_out) == 501
    for user in held_out:
        assert user["uplift"] == pytest.approx(true_effects[user["user_id"]], abs=0.04)
        assert user["roll_out"] == (true_effects[user["user_id"]] > 0)
    for band in to_sorted_dicts(uplift.compute_uplift_by_band(scores, (1, 2), bands=2)):
        assert band["n_control"] + band["n_treatment"] == 500
        assert band["observed"] == pytest.approx(band["predicted"], abs=3 * band["se"])


def test_uplift_score_does_not_leak_users_own_outcome(tables):
    feed = make_heterogeneous_effect_experiment()
    empty_messages = tables.messages([])
    user_event = next(row for row in feed if row["user_id"] == 2)
    before, after = (
        dict(
            to_sorted_tuples(
                uplift.compute_uplift_scores(df, empty_messages, AB_WEEK, (1, 2)),
                "user_id",
                "uplift",
            )
        )
        for df in (
            tables.feed(feed),
            tables.feed(feed + [{**user_event, "action": "like"}] * 9),
        )
    )
    assert after[2] == pytest.approx(before[2], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-9)


def test_uplift_model_ignores_profile_changes_after_first_exposure(tables):
    feed = make_heterogeneous_effect_experiment()
    empty_messages = tables.messages([])
    post_exposure_events = [
        make_event(user, day, exp_group=user % 3, action="share", os="iOS")
        for user in range(1500)
        for day in ("2022-09-25", "2022-09-30")
        if user % 3
    ]
    before, after = (
        dict(
            to_sorted_tuples(
                uplift.compute_uplift_scores(df, empty_messages, AB_WEEK, (1, 2)),
                "user_id",
                "uplift",
            )
        )
        for df in (tables.feed(feed), tables.feed(feed + post_exposure_events * 5))
    )
    assert after == pytest.approx(before, abs=1e-9)
