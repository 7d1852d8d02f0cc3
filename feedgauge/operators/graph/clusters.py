"""Graph cluster randomization (Ugander et al., 2013): assign users in contact to the same arm.

The graph is coarsened iteratively: users are merged along their highest-weight edges into groups of
bounded size, until no two adjacent groups can merge within the limit. Groups are then packed into
clusters of similar size, and whole clusters are assigned to arms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.graph.contacts import both_ends, conversations
from feedgauge.operators.joins import frequent_keys, salted_join
from feedgauge.operators.ordering import running_sum
from feedgauge.session import materialize, materialize_with_metrics, drop_size_estimate


def assign_arms_by_cluster(
    messages: DataFrame,
    arms: Sequence[int],
    cluster_size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return every sender and receiver with their `cluster_id`, `cluster_size` and `exp_group`.

    Clusters contain `cluster_size` users, plus or minus about 50%. A size that would leave an arm
    without a cluster raises ValueError. Assignment is block-randomized: each block of `len(arms)`
    consecutive clusters gives one to each arm, so the arms are nearly equal in size.

    Larger clusters reduce spillover, while more clusters increase statistical power. The default
    size, about four times the cube root of the users per arm, lets both grow with the user count.
    """
    user_ids = (
        both_ends(messages).filter("user_id IS NOT NULL").select("user_id").distinct()
    )
    users, metrics = materialize_with_metrics(user_ids, users=F.count("*"))
    users_per_arm = metrics["users"] // len(arms)
    if cluster_size is None:
        cluster_size = max(
            1, users_per_arm // max(1, math.ceil(users_per_arm ** (2 / 3) / 4))
        )
    elif not 1 <= cluster_size <= users_per_arm:
        raise ValueError(
            f"cannot cut {users_per_arm} users per arm into clusters of {cluster_size}"
        )
    members = _group_contacts(users, messages, max(1, cluster_size // 2))
    groups = members.groupBy("node").agg(F.expr("count(*) AS size"))
    packed = running_sum(
        groups, "size", [F.xxhash64(F.lit(seed), "node"), "node"]
    ).selectExpr(
        "node",
        "size",
        f"greatest(total div {cluster_size}, 1) AS clusters",
        "floor((before + size / 2) / total * clusters) AS cluster_id",
    )
    rotated_index = (
        f"cluster_id + pmod(xxhash64({seed}, cluster_id div {len(arms)}), {len(arms)})"
    )
    assignments = packed.selectExpr(
        "node",
        "cluster_id",
        "sum(size) OVER (PARTITION BY cluster_id) AS cluster_size",
        f"array({', '.join(map(str, arms))})[({rotated_index}) % {len(arms)}] AS exp_group",
    )
    return members.join(assignments, "node").drop("node")


def _group_contacts(users: DataFrame, messages: DataFrame, max_size: int) -> DataFrame:
    """Map each user to the `node` that identifies their group of at most `max_size` contacts."""
    members = users.selectExpr("user_id", "user_id AS node")
    edges = conversations(messages).selectExpr(
        "low", "high", "messages", "1L AS low_size", "1L AS high_size"
    )
    while True:
        mergeable = edges.filter(f"low_size + high_size <= {max_size}")
        edges, metrics = materialize_with_metrics(
            mergeable,
            low=frequent_keys("low"),
            high=frequent_keys("high"),
            count=F.count("*"),
        )
        if not metrics["count"]:
            return members
        edges = drop_size_estimate(edges)
        hubs = metrics["low"] + metrics["high"]
        merges = materialize(_merges(edges, hubs, max_size))
        joined = members.join(merges, "node", "left")
        members = materialize(
            joined.selectExpr("user_id", "coalesce(merged, node) AS node")
        )
        edges = _contract_edges(edges, merges, hubs)


def _merges(edges: DataFrame, hubs: Sequence[int], max_size: int) -> DataFrame:
    """Compute one coarsening pass, mapping each merging `node` to `merged` and `merged_size`.

    Each node selects its closest neighbour and becomes a candidate for the group keyed by that
    neighbour's own best edge (`venue`). Two nodes that select each other therefore share a group
    with every node that selected either of them. Candidates are merged in descending order of
    closeness up to `max_size`; the rest are retried in the next pass.
    """
    best_neighbours = materialize(
        edges.selectExpr(
            "stack(2, low, low_size, high, high, high_size, low) AS (node, size, pick)",
            "messages / sqrt(low_size * high_size) AS closeness",
            "xxhash64(low, high) AS tiebreak",
        )
        .groupBy("node", "size")
        .agg(F.expr("max(struct(closeness, tiebreak, pick)) AS best"))
        .select("node", "size", "best.*")
    )
    merge_keys = best_neighbours.selectExpr(
        "node AS pick", "array_sort(array(node, pick)) AS venue"
    )
    window = Window.partitionBy("venue").orderBy(
        F.desc("closeness"), F.desc("tiebreak"), "node"
    )
    return (
        salted_join(best_neighbours, merge_keys, "pick", hubs)
        # Spark applies this limit before the shuffle, so a hub's candidates do not skew one task.
        .withColumn("place", F.row_number().over(window))
        .filter(f"place <= {max_size}")
        .withColumns(
            {
                "filled": F.sum("size").over(window),
                "merged": F.first("node").over(window),
            }
        )
        .filter(f"filled <= {max_size}")
        .selectExpr(
            "node", "merged", "max(filled) OVER (PARTITION BY venue) AS merged_size"
        )
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, hubs: Sequence[int]
) -> DataFrame:
    """Remap edges to the merged nodes, dropping self-loops and summing parallel edges."""
    for endpoint in ("low", "high"):
        lookup = merges.selectExpr(f"node AS {endpoint}", "merged", "merged_size")
        new_node = f"struct(coalesce(merged, {endpoint}) AS node, coalesce(merged_size, {endpoint}_size) AS size)"
        joined = salted_join(edges, lookup, endpoint, hubs, "left")
        edges = joined.withColumn(f"new_{endpoint}", F.expr(new_node)).drop(
            "merged", "merged_size"
        )
    edge_keys = [
        F.expr(f"{sql_func}(new_low, new_high).{field} AS {name}")
        for sql_func, endpoint in (("least", "low"), ("greatest", "high"))
        for field, name in (("node", endpoint), ("size", f"{endpoint}_size"))
    ]
    inter_group_edges = edges.filter("new_low.node != new_high.node")
    return inter_group_edges.groupBy(*edge_keys).agg(
        F.expr("sum(messages) AS messages")
    )
