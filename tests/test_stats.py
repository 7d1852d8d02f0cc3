"""Tests for statistical operators against worked examples and brute-force calculations."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.operators.ordering import (
    running_sum_by_quantile_range,
    running_min,
    running_sum,
)
from feedgauge.operators.stats.categorical import independence_test
from feedgauge.operators.stats.histograms import compute_histogram
from feedgauge.operators.stats.multiplicity import benjamini_hochberg
from feedgauge.operators.stats.quantiles import compute_percentiles
from feedgauge.operators.stats.two_sample import mann_whitney, welch_ttest
from tests.compare import get_single_row, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ARM_A = [1, 2, 2, 3, 4, 5, 5, 6, 7]
ARM_B = [3, 5, 6, 6, 7, 8, 9, 9, 12, 15]


def make_two_arm_df(tables, control, treatment):
    return tables.frame(
        "exp_group int, x double",
        [(0, x) for x in control] + [(1, x) for x in treatment],
    )


def test_welch_worked_example_skips_missing_values(tables):
    df = make_two_arm_df(tables, [*ARM_A, None], [*ARM_B, float("nan")])
    result = get_single_row(welch_ttest(df, "x", 0, 1))
    swapped = get_single_row(welch_ttest(df, "x", 1, 0))
    expected = {"n_control": 9, "n_treatment": 10, "t": -3.172724, "dof": 14.677909}
    assert {name: result[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    assert result["p_value"] == pytest.approx(0.006450, abs=1e-6)
    assert (swapped["t"], swapped["p_value"]) == pytest.approx(
        (-result["t"], result["p_value"])
    )


@pytest.mark.parametrize(
    ("a", "b"), [([], [1, 2]), ([1], [1, 2]), ([0.1] * 99, [0.7] * 99)]
)
def test_welch_is_undefined_without_variance(tables, a, b):
    result = get_single_row(
        welch_ttest(make_two_arm_df(tables, a, b).repartition(7), "x", 0, 1)
    )
    assert (result["t"], result["dof"], result["p_value"]) == (None, None, None)


def test_mann_whitney_worked_example(tables):
    result = get_single_row(
        mann_whitney(make_two_arm_df(tables, ARM_A, ARM_B), "x", 0, 1)
    )
    expected = {
        "n_control": 9,
        "n_treatment": 10,
        "u": 12,
        "z": 2.667692,
        "p_value": 0.007637,
    }
    assert result == pytest.approx(expected, abs=1e-6)


def test_mann_whitney_p_value_is_capped_at_one(tables):
    result = get_single_row(
        mann_whitney(make_two_arm_df(tables, [1, 2], [1, 2]), "x", 0, 1)
    )
    assert result["z"] < 0 and result["p_value"] == 1


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    a=st.lists(st.integers(-8, 8), max_size=40),
    b=st.lists(st.integers(-8, 8), max_size=40),
)
def test_mann_whitney_u_matches_pairwise_comparison(tables, a, b):
    expected_u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    is_defined = a and b and len({*a, *b}) > 1
    assert get_single_row(mann_whitney(make_two_arm_df(tables, a, b), "x", 0, 1))[
        "u"
    ] == (expected_u if is_defined else None)


def test_running_aggregates_accumulate_across_range_partitions(tables):
    rng = np.random.default_rng(1)
    group_sizes = {None: 400, "small": 1, "mid": 30, "zeros": 90}
    values_by_group = {
        g: (rng.integers(-9, 10, n) * (g != "zeros")).tolist()
        for g, n in group_sizes.items()
    }
    rows = [(g, i, x) for g, xs in values_by_group.items() for i, x in enumerate(xs)]
    df = tables.frame("g string, i int, x bigint", rows)
    sums = to_sorted_tuples(running_sum(df, "x", ["i"], ["g"]))
    minima = to_sorted_tuples(running_min(df, "x", ["i"], ["g"]))
    for g, xs in values_by_group.items():
        expected = [
            (prefix_sum, sum(xs)) for prefix_sum in accumulate(xs[:-1], initial=0)
        ]
        assert [row[3:] for row in sums if row[0] == g] == expected
        assert [row[3] for row in minima if row[0] == g] == list(accumulate(xs, min))


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        (
            "double",
            [None, -np.inf, -1e300, -5e-324, 0.0, 0.1, 0.1 + 0.2, 1e22, np.inf, np.nan],
        ),
        ("bigint", [None, -(2**63), 0, *range(2**63 - 7, 2**63)]),
        ("double", [None]),
        ("double", []),
    ],
)
def test_running_sum_accumulates_across_ranges_with_extreme_sort_keys(
    tables, kind, ascending
):
    rows = [(g, i, number) for g in (None, "a") for i, number in enumerate(ascending)]
    df = tables.frame(f"g string, i bigint, number {kind}", rows)
    actual = to_sorted_tuples(
        running_sum_by_quantile_range(df, "i", "number", ["g"]),
        "g",
        "i",
        "before",
        "total",
    )
    assert actual == [
        (g, i, sum(range(i)), sum(range(len(ascending)))) for g, i, _ in rows
    ]


def test_percentiles_are_exact_order_statistics(tables):
    values = np.random.default_rng(2).geometric(0.05, 777).astype(float)
    actual = to_sorted_tuples(
        compute_percentiles(
            make_two_arm_df(tables, [*values, None], []), "x", range(101)
        )
    )
    expected = np.percentile(values, range(101), method="inverted_cdf")
    assert actual == list(enumerate(expected))


@pytest.mark.parametrize("bins", ["auto", 13])
def test_histogram_matches_numpy(tables, bins):
    values = np.random.default_rng(3).normal(size=1500)
    histogram_df = compute_histogram(
        make_two_arm_df(tables, [*values, None], []), "x", bins, keep_empty=True
    )
    _, lo, hi, n = zip(*to_sorted_tuples(histogram_df, "bin", "lo", "hi", "n"))
    counts, edges = np.histogram(values, bins)
    assert list(n) == counts.tolist()
    assert [*lo, hi[-1]] == pytest.approx(edges.tolist())


def test_histogram_supports_shared_and_per_group_edges(tables):
    df = make_two_arm_df(tables, [0, 1, 2], [4, 4])
    columns = ("exp_group", "lo", "hi", "n")
    shared_edges_df = compute_histogram(df, "x", 2, split=["exp_group"])
    assert to_sorted_tuples(shared_edges_df, *columns) == [
        (0, 0, 2, 2),
        (0, 2, 4, 1),
        (1, 2, 4, 2),
    ]
    per_group_edges_df = compute_histogram(
        df, "x", F.col("exp_group") + 2, by=["exp_group"]
    )
    assert to_sorted_tuples(per_group_edges_df, *columns) == [
        (0, 0, 1, 1),
        (0, 1, 2, 2),
        (1, 4, 4, 2),
    ]


def test_histogram_is_empty_for_all_null_input(tables):
    assert compute_histogram(make_two_arm_df(tables, [None], []), "x").count() == 0


def test_independence_test_matches_chi_square_formula(tables):
    observed = np.array([[30, 0], [12, 40], [7, 9]])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi2 = ((observed - expected) ** 2 / expected).sum()
    result = get_single_row(
        independence_test(
            tables.frame("a bigint, b bigint", observed.tolist()), "a", "b"
        )
    )
    assert (result["chi2"], result["dof"]) == (pytest.approx(chi2), 2)
    assert result["p_value"] == pytest.approx(np.exp(-chi2 / 2), rel=1e-9, abs=0)


def test_benjamini_hochberg_handles_ties_and_skips_null_p_values(tables):
    p_values = [0.01, 0.04, 0.04, None, 0.03, 0.5]
    adjusted_df = benjamini_hochberg(
        tables.frame("i int, p_value double", list(enumerate(p_values)))
    )
    q_values = [q for _, q in to_sorted_tuples(adjusted_df, "i", "q_value")]
    assert q_values == pytest.approx([0.05, 0.05, 0.05, None, 0.05, 0.5])
