"""Connected components using alternating star operations (Kiveris et al., 2014).

The graph is stored as links from a `child` to a `parent` with a smaller id. Each iteration points
all parents of a child at the smallest of them, then points children at their grandparents. Paths
shorten geometrically, and the number of links never exceeds the number of input edges. On
convergence, every component is a star rooted at its smallest user id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.graph.contacts import conversations
from feedgauge.operators.joins import broadcast_if_small, frequent_keys, salted_join
from feedgauge.session import materialize, materialize_with_metrics

LINKS_IN_MEMORY = 2_000_000


def find_contact_components(messages: DataFrame) -> DataFrame:
    """Return `contacts`, `component_id` and `component_size` for each user with a mutual contact.

    `component_id` is the smallest user id in the component.
    """
    mutual = conversations(messages).filter("mutual")
    edges = materialize(mutual.selectExpr("high AS child", "low AS parent"))
    stars, hot_keys = build_component_stars(edges)
    members = (
        edges.selectExpr("stack(2, child, parent) AS user_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS contacts"))
        .join(stars.withColumnRenamed("child", "user_id"), "user_id", "left")
        .selectExpr("user_id", "contacts", "coalesce(parent, user_id) AS component_id")
    )
    sizes = stars.groupBy(F.expr("parent AS component_id")).agg(
        F.expr("count(*) + 1 AS component_size")
    )
    members_with_size = salted_join(members, sizes, "component_id", hot_keys)
    return members_with_size.select(
        "user_id", "contacts", "component_id", "component_size"
    )


def build_component_stars(edges: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return direct links from each node to its component's root, and the most frequent parents."""
    # Merging before the first shuffle limits skew: a hub keeps at most one link per partition.
    links = _merge_within_partitions(edges)
    while True:
        merged = _merge_within_partitions(
            links.repartition("child").sortWithinPartitions("child")
        )
        links, link_metrics = materialize_with_metrics(
            merged, hubs=frequent_keys("parent")
        )
        unconverged, node_metrics = materialize_with_metrics(
            _find_unconverged_nodes(links), nodes=F.count("*")
        )
        if not node_metrics["nodes"]:
            return links, link_metrics["hubs"]
        lookup = broadcast_if_small(
            unconverged.toDF("parent", "grandparent"), node_metrics["nodes"]
        )
        links = salted_join(
            links, lookup, "parent", link_metrics["hubs"], "left"
        ).selectExpr("child", "coalesce(grandparent, parent) AS parent")


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other link, each with its smallest parent."""
    return (
        links.selectExpr("stack(2, child, parent, parent, NULL) AS (node, smaller)")
        .groupBy("node")
        .agg(F.expr("min(smaller) AS smallest"), F.expr("count(*) AS links"))
        .filter("smallest IS NOT NULL AND links > 1")
        .select("node", "smallest")
    )


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Replace each partition's links with stars connecting the same nodes, like a map-side combine.

    Each partition is processed in chunks of bounded size, split where the `child` value changes.
    """

    def build_stars(chunk: np.ndarray) -> list[pa.RecordBatch]:
        nodes, endpoints = np.unique(chunk, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = nodes[root] != nodes
        return pa.table(
            {"child": nodes[is_child], "parent": nodes[root][is_child]}
        ).to_batches(2**16)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), dtype=np.int64)]
        for batch in batches:
            block = np.stack([batch["child"], batch["parent"]])
            if sum(part.shape[1] for part in buffer) >= LINKS_IN_MEMORY:
                head, block = np.hsplit(block, [np.argmax(block[0] != block[0, 0])])
                yield from build_stars(np.hstack([*buffer, head]))
                buffer = []
            buffer.append(block)
        yield from build_stars(np.hstack(buffer))

    return links.mapInArrow(merge_partition, "child bigint, parent bigint")
