"""Tests that resampling is reproducible and matches brute-force simulations in distribution."""

from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators.experiments import resampling
from feedgauge.plans import resampling as plans
from tests.compare import (
    assert_tables_equal,
    get_single_row,
    to_sorted_dicts,
    to_sorted_tuples,
)

EXP_GROUP_PAIR = (1, 2)


@pytest.fixture(scope="module")
def outcomes():
    """Generate (arm, likes, views) for 600 users; some have no views and one has a third of all views."""
    rng = np.random.default_rng(5)
    views = np.append(rng.geometric(0.2, 599) - 1, 1200)
    likes = rng.binomial(views, 0.25) + (views == 0) * rng.integers(0, 2, 600)
    return np.column_stack([1 + np.arange(600) % 2, likes, views])


def column(df, name):
    return df.select(name).toArrow().column(0).to_numpy()


def ks_statistic(a, b):
    """Return the two-sample Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    points = np.concatenate([a, b]) + 1e-9
    ecdfs = [
        np.searchsorted(np.sort(sample), points) / len(sample) for sample in (a, b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def welch_t(a, b):
    return (np.mean(a) - np.mean(b)) / np.sqrt(
        sum(np.var(x, ddof=1) / len(x) for x in (a, b))
    )


def per_user_bootstrap(outcomes):
    rng = np.random.default_rng(6)
    arms = [outcomes[outcomes[:, 0] == arm] for arm in EXP_GROUP_PAIR]
    weighted_sums = [rng.poisson(1, (20_000, len(arm))) @ arm for arm in arms]
    return [total[:, 1] / total[:, 2] for total in weighted_sums]


def test_bootstrap_matches_per_user_poisson_weights(tables, outcomes):
    differences_df = resampling.compute_bootstrap_differences(
        tables.users(outcomes), [EXP_GROUP_PAIR]
    )
    actual = differences_df.filter("replicate > 0").toArrow()
    control, treatment = per_user_bootstrap(outcomes)
    assert sorted(actual["replicate"].to_pylist()) == list(range(1, 10_001))
    expected = {
        "ctr_control": control,
        "ctr_treatment": treatment,
        "diff": treatment - control,
    }
    for name, simulated in expected.items():
        assert ks_statistic(actual[name].to_numpy(), simulated) < 0.025


def test_bootstrap_interval(tables, outcomes):
    differences_df = resampling.compute_bootstrap_differences(
        tables.users(outcomes), [EXP_GROUP_PAIR, (1, 9)]
    )
    interval, empty_arm_interval = to_sorted_dicts(
        resampling.compute_bootstrap_interval(differences_df)
    )
    control, treatment = per_user_bootstrap(outcomes)
    pooled_ctrs = [
        np.divide(*outcomes[outcomes[:, 0] == arm, 1:].sum(axis=0))
        for arm in EXP_GROUP_PAIR
    ]
    assert interval["diff"] == pytest.approx(pooled_ctrs[1] - pooled_ctrs[0])
    assert np.mean(treatment - control < interval["ci_low"]) == pytest.approx(
        0.025, abs=0.008
    )
    assert np.mean(treatment - control < interval["ci_high"]) == pytest.approx(
        0.975, abs=0.008
    )
    assert interval["share_worse"] == pytest.approx(
        np.mean(treatment < control), abs=0.02
    )
    assert [
        empty_arm_interval[name]
        for name in ("diff", "ci_low", "ci_high", "share_worse")
    ] == [None] * 4


def test_subsamples_are_uniform_without_replacement(tables, like_a_cluster):
    likes_by_arm = {1: [1, 2, 4, 8, 9], 2: [0, 3, 5, 7]}
    ineligible_users = [(1, 5, 0), (3, 1, 1)]
    users_df = tables.users(
        [(arm, k, 10) for arm in likes_by_arm for k in likes_by_arm[arm]]
        + ineligible_users
    )
    results_df = resampling.run_subsample_tests(users_df, EXP_GROUP_PAIR, size=3)
    all_sample_pairs = product(
        *(combinations(likes_by_arm[arm], 3) for arm in EXP_GROUP_PAIR)
    )
    assert (
        ks_statistic(
            column(results_df, "t"), [welch_t(a, b) for a, b in all_sample_pairs]
        )
        < 0.02
    )


def test_small_arm_is_fully_sampled_and_empty_arm_gives_null_p_value(tables):
    users_df = tables.users([(1, 1, 10), (1, 3, 10), (2, 2, 10), (2, 7, 10)])
    small_arm_df = resampling.run_subsample_tests(
        users_df, EXP_GROUP_PAIR, replicates=3
    )
    assert column(small_arm_df, "t") == pytest.approx([welch_t([1, 3], [2, 7])] * 3)
    empty_arm_df = resampling.run_subsample_tests(users_df, (1, 5), replicates=2)
    assert (
        to_sorted_tuples(empty_arm_df, "n_control", "n_treatment", "p_value")
        == [(2, 0, None)] * 2
    )


def test_false_positive_rate_is_five_percent_for_identical_arms(tables):
    likes = np.random.default_rng(7).binomial(20, 0.3, 8000)
    users_df = tables.users([(arm, k, 20) for arm in EXP_GROUP_PAIR for k in likes])
    result = get_single_row(
        resampling.compute_false_positive_rate(
            resampling.run_subsample_tests(users_df, EXP_GROUP_PAIR, size=60)
        )
    )
    assert result["replicates"] == 10_000
    assert result["rate"] == pytest.approx(0.05, abs=0.008)


def test_rerandomization_matches_exhaustive_enumeration(tables):
    likes = np.array([0, 0, 5, 2, 5, 5, 10, 9])
    users_df = tables.users(
        [(1 + i // 4, k, 10) for i, k in enumerate(likes)] + [(2, 3, 0)]
    )

    def compute_ctr_difference(is_treated):
        return (likes[is_treated].mean() - likes[~is_treated].mean()) / 10

    observed = compute_ctr_difference(np.arange(8) >= 4)
    is_extreme = [
        len(set(assignment)) == 1
        or abs(compute_ctr_difference(np.array(assignment))) > observed - 1e-9
        for assignment in product([False, True], repeat=8)
    ]
    result = get_single_row(resampling.rerandomization_test(users_df, EXP_GROUP_PAIR))
    assert (result["n_control"], result["n_treatment"], result["diff"]) == (
        4,
        4,
        pytest.approx(observed),
    )
    assert result["p_value"] == pytest.approx(np.mean(is_extreme), abs=0.01)
    assert to_sorted_tuples(resampling.rerandomization_test(users_df, (1, 5))) == [
        (4, 0, None, None)
    ]


def test_sample_size_is_exact_with_and_without_window_group_limit(
    tables, outcomes, configure
):
    users_df = tables.users([*outcomes, (3, 1, 1)])
    sample = resampling.sample_per_arm(users_df, 100).toArrow()
    assert np.bincount(sample["exp_group"]).tolist() == [0, 100, 100, 1]
    assert ks_statistic(sample["user_id"].to_numpy(), np.arange(600)) < 0.1
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    assert_tables_equal(resampling.sample_per_arm(users_df, 100), sample)


@pytest.mark.parametrize(
    ("plan", "rows"),
    [
        (plans.arm_user_sample, 1000),
        (plans.aa_pvalues, 10_000),
        (plans.bootstrap_ctr_replicates, 10_000),
        (plans.bootstrap_difference_interval, 2),
        (plans.rerandomization_test, 1),
    ],
)
def test_sample_data_results_have_expected_row_count_and_no_nulls(
    spark, sample_dir, plan, rows
):
    result = plan(spark, sample_dir).toArrow()
    assert result.num_rows == result.drop_null().num_rows == rows


@pytest.mark.parametrize(
    "draw",
    [
        lambda users_df, seed: resampling.sample_per_arm(users_df, 20, seed),
        lambda users_df, seed: resampling.poisson_bootstrap(users_df, 50, seed),
        lambda users_df, seed: resampling.run_subsample_tests(
            users_df, EXP_GROUP_PAIR, 20, 50, seed
        ),
        lambda users_df, seed: resampling.rerandomization_test(
            users_df, EXP_GROUP_PAIR, 5000, seed
        ),
    ],
    ids=["sample", "bootstrap", "subsamples", "rerandomization"],
)
def test_resampling_depends_on_seed_but_not_row_order(
    tables, outcomes, like_a_cluster, draw
):
    users_df = tables.users(outcomes)
    reference = draw(users_df, 1).toArrow()
    assert_tables_equal(draw(users_df.orderBy(F.rand(0)).repartition(5), 1), reference)
    assert to_sorted_dicts(draw(users_df, -2)) != to_sorted_dicts(reference)
