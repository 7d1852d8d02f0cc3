"""Tests for connected components and clustering of the message graph."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest

from feedgauge.operators.graph import clusters
from feedgauge.operators.graph.clusters import assign_arms_by_cluster
from feedgauge.operators.graph.components import find_contact_components
from tests.compare import assert_tables_equal, to_sorted_dicts, to_sorted_tuples
from tests.tables import message

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_bidirectional_messages(edges):
    return [
        message(*endpoints, None) for a, b in edges for endpoints in ((a, b), (b, a))
    ]


def test_edges_require_bidirectional_messages_between_distinct_users(tables):
    rows = make_bidirectional_messages(
        [(0, 5), (5, 2**62), (7, 7), (8, None), (0, 5)]
    ) + [message(5, 9, None)]
    actual = to_sorted_tuples(find_contact_components(tables.messages(rows)))
    assert actual == [(0, 1, 0, 3), (5, 2, 0, 3), (2**62, 1, 0, 3)]


def test_finds_components_of_path_star_and_random_graphs(
    tables, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr("feedgauge.operators.graph.components.LINKS_IN_MEMORY", 120)
    rng = random.Random(12)
    edges = list(pairwise(rng.sample(range(-1000, 1000), 2000)))
    edges += [(9999, leaf) for leaf in range(2000, 3500)]
    edges += [tuple(rng.sample(range(4000, 5500), 2)) for _ in range(800)]
    component_by_user = {user: {user} for edge in edges for user in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_user[a], component_by_user[b]), key=len)
        larger |= smaller
        component_by_user.update(dict.fromkeys(smaller, larger))
    result = find_contact_components(
        tables.messages(make_bidirectional_messages(edges))
    )
    expected = [
        (user, min(members), len(members))
        for user, members in sorted(component_by_user.items())
    ]
    assert (
        to_sorted_tuples(result, "user_id", "component_id", "component_size")
        == expected
    )


def test_clustering_preserves_communities_despite_hub_node(tables):
    rng = random.Random(13)
    users = rng.sample(range(10**6), 1200)
    communities = [users[start : start + 10] for start in range(0, 1200, 10)]
    internal_edges = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(50)
    ]
    noise_edges = [tuple(rng.sample(users, 2)) for _ in range(300)]
    hub_edges = [(user, -1) for user in users for _ in range(rng.choice([1, 4]))]
    degenerate_edges = [(-2, -2), (-3, None), (None, -4)]
    rows = [
        message(*edge, None)
        for edge in internal_edges + noise_edges + hub_edges + degenerate_edges
    ]

    assignments = assign_arms_by_cluster(
        tables.messages(rows), arms=[3, 5], cluster_size=40
    ).toArrow()
    by_user = {row["user_id"]: row for row in to_sorted_dicts(assignments)}
    assert assignments.num_rows == len(by_user) == 1204
    sizes = Counter(row["cluster_id"] for row in by_user.values())
    assert len(sizes) == 30 and all(20 <= size <= 60 for size in sizes.values())
    assert all(
        row["cluster_size"] == sizes[row["cluster_id"]] for row in by_user.values()
    )
    cluster_arms = {(row["cluster_id"], row["exp_group"]) for row in by_user.values()}
    assert Counter(arm for _, arm in cluster_arms) == {3: 15, 5: 15}
    uncut_edge_count = sum(
        by_user[a]["cluster_id"] == by_user[b]["cluster_id"] for a, b in internal_edges
    )
    assert uncut_edge_count / len(internal_edges) > 0.85
    assert_tables_equal(
        assign_arms_by_cluster(
            tables.messages(rows[::-1]), arms=[3, 5], cluster_size=40
        ),
        assignments,
    )


def test_small_population_is_balanced_across_all_arms(tables):
    messages = tables.messages([message(user, -user, None) for user in range(1, 25)])
    assignments = assign_arms_by_cluster(messages, arms=[0, 1, 2])
    assert to_sorted_tuples(assignments.groupBy("exp_group").count()) == [
        (0, 16),
        (1, 16),
        (2, 16),
    ]
    assert assignments.selectExpr("abs(user_id)", "cluster_id").distinct().count() == 24


def test_explicit_cluster_size_is_applied_or_rejected_if_too_large(tables):
    messages = tables.messages([message(user, -user, None) for user in range(1, 25)])
    assignments = assign_arms_by_cluster(messages, arms=[0, 1], cluster_size=24)
    assert to_sorted_tuples(
        assignments.select("exp_group", "cluster_size").distinct()
    ) == [(0, 24), (1, 24)]
    with pytest.raises(ValueError, match="24 users per arm"):
        assign_arms_by_cluster(messages, arms=[0, 1], cluster_size=25)


def test_merging_iterates_until_convergence(tables):
    # Paths of 64 nodes with hierarchical edge weights: highest within pairs, lower between adjacent
    # pairs, and so on. Each iteration can therefore at most double the size of a cluster.
    rows = [
        message(user - 1, user, None)
        for user in range(256)
        if user % 64
        for _ in range(7 - (user & -user).bit_length())
    ]
    with patch.object(clusters, "_merges", wraps=clusters._merges) as merge_spy:
        assignments = assign_arms_by_cluster(
            tables.messages(rows), arms=[0, 1], cluster_size=128
        )
    assert merge_spy.call_count == 6
    assert (
        assignments.selectExpr("user_id div 64", "cluster_id").distinct().count() == 4
    )


def test_plan_size_estimate_does_not_grow_across_iterations(tables):
    rows = [
        message(user - 1, user, None)
        for user in range(16)
        if user % 8
        for _ in range(4 - (user & -user).bit_length())
    ]
    with patch.object(clusters, "_merges", wraps=clusters._merges) as merge_spy:
        assign_arms_by_cluster(tables.messages(rows), arms=[0], cluster_size=16)
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan()
        for call in merge_spy.call_args_list
    ]
    first, second, third = (plan.stats().sizeInBytes() for plan in plans)
    assert first >= second >= third


def test_empty_input_yields_no_components_or_clusters(tables):
    assert find_contact_components(tables.messages([])).count() == 0
    assert assign_arms_by_cluster(tables.messages([]), arms=[0, 1]).count() == 0
