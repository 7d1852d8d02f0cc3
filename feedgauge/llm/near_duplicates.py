"""Near-duplicate clustering with LSH over min-max hash signatures, verified on full shingle sets.

1. Texts with the same shingle set collapse into one node, so exact duplicates cost nothing after
   the first shuffle.
2. Nodes that share a band, directly or transitively, form a candidate group.
3. Each group is verified in one task. An oversized group is salted into overlapping partitions,
   which connects a large cluster in one linear pass.
4. Nodes left outside the largest cluster (flagged `stray`) are assigned to bounded blocks. Each is
   compared with the blocks it shares a band with, so no candidate is lost. This is the only
   non-linear step: it costs the number of stray blocks times the number of blocks in the group,
   and nothing when there are no stray nodes.

Tasks emit a spanning forest of the edges they find, never all pairs. Skewed bands, clusters and
exact-duplicate groups are counted before they are joined, and salted according to their size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.groups import SkewAwareGroups, join_lookup, with_salt_counts
from feedgauge.llm.min_max_hash import SimilarityConfig
from feedgauge.llm.steps import store, store_with_count
from feedgauge.llm.words import map_text, null_to_empty, slice_batches
from feedgauge.operators.graph.components import build_component_stars
from feedgauge.operators.joins import broadcast_if_small, salted_join

BLOCK_SHINGLES = 1_200_000
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"
_PARTS_PER_BLOCK = 8
_NODE_SHINGLES = 1000
"""Fixed per-node overhead, in shingles, which bounds the number of nodes in a block."""


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the cluster's minimum id) for each row.

    A cluster is a connected component of near-duplicate texts. Words are split on ASCII whitespace,
    with A-Z lowercased. Null or blank texts match nothing. Duplicate rows get the same result, and
    `component_id` is null only if the cluster has no non-null id. Other columns are ignored, and
    empty input returns no rows. `block_shingles` bounds memory and does not affect the result.
    """
    clustered = _cluster_documents(docs, config, block_shingles)
    return clustered.selectExpr(
        "key.doc_id", "n_shingles", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the full row with the minimum `doc_id` from each `near_duplicates` cluster.

    Ties are broken by text hash. Rows with the same id and text are deduplicated, even if blank.
    """
    canonical_keys = (
        _cluster_documents(docs, config, block_shingles)
        .filter("key = keeper")
        .select("key")
    )
    return (
        _deduplicate_by_key(docs, F.struct("*"))
        .join(store(canonical_keys), "key", "left_semi")
        .select("value.*")
    )


def merge_clusters(
    stars: DataFrame, hot_keys: Sequence[int], new_edges: DataFrame
) -> DataFrame:
    """Merge `new_edges`, whose endpoints are roots of `stars` or new nodes, into the star graph.

    Connected components are computed on the new edges only. Existing members are then remapped to
    their new root in a single join, salted on `hot_keys` to spread them over all tasks.
    """
    new_edges, num_edges = store_with_count(new_edges)
    if not num_edges:
        return stars
    merged, _ = build_component_stars(new_edges)
    root_mapping = broadcast_if_small(merged.toDF("parent", "centre"), num_edges)
    remapped = salted_join(stars, root_mapping, "parent", hot_keys, "left")
    return remapped.selectExpr(
        "child", "coalesce(centre, parent) AS parent"
    ).unionByName(merged)


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(null_to_empty("text")).alias("text_hash")).alias(
        "key"
    )


def _deduplicate_by_key(docs: DataFrame, value: Column) -> DataFrame:
    keyed = docs.select(_row_key(), value.alias("value"))
    return keyed.groupBy("key").agg(F.any_value("value").alias("value"))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `keeper`, its cluster's canonical row key."""
    sketches = store(
        _compute_sketches(docs, config).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
    node_aggs = (
        F.expr("min(node) AS node"),
        min_key.alias("key"),
        F.expr("first(bands) AS bands"),
    )
    digest_groups = SkewAwareGroups(
        sketches.groupBy("digest", "n_shingles").agg(*node_aggs, _member_count()),
        "digest",
    )
    nodes = digest_groups.table
    postings = _find_shared_bands(nodes)

    candidate_edges = postings.selectExpr(
        "node AS child", "first AS parent"
    ).repartition("child")
    shared_bands = postings.groupBy("node").agg(F.collect_list("band").alias("bands"))
    grouped = _with_cluster(
        shared_bands, build_component_stars(candidate_edges)[0]
    ).withColumnRenamed("class", "group")
    candidates = store(
        grouped.join(nodes.select("node", "key", "n_shingles"), "node")
        .join(_deduplicate_by_key(docs, null_to_empty("text")), "key")
        .selectExpr(
            *grouped.columns, f"n_shingles + {_NODE_SHINGLES} AS load", "value AS text"
        )
    )
    stars = _cluster_candidates(candidates, config, block_shingles)

    clustered = store(_with_cluster(nodes.select("node", "digest", "key"), stars))
    clusters = SkewAwareGroups(
        clustered.groupBy("class").agg(min_key.alias("keeper"), _member_count()),
        "class",
    )
    canonical_by_digest = clusters.join(clustered, clusters.table).select(
        "digest", "keeper"
    )
    return digest_groups.join(sketches, canonical_by_digest).selectExpr(
        "key", "n_shingles", "if(n_shingles > 0, keeper, key) AS keeper"
    )


def _member_count() -> Column:
    return F.count("*").alias("members")


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` and shared `band`, with the band's minimum node as `first`."""
    postings = nodes.filter("n_shingles > 0").selectExpr(
        "node", "explode(bands) AS band"
    )
    band_stats = postings.groupBy("band").agg(
        F.expr("min(node) AS first"), _member_count()
    )
    shared_bands = SkewAwareGroups(band_stats.filter("members > 1"), "band")
    return store(shared_bands.join(postings, shared_bands.table.drop("members")))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        bands = pa.array(list(config.band_keys(shingle_sets)), pa.list_(pa.int64()))
        columns = {"n_shingles": sizes, "digest": digests, "bands": bands}
        return pa.record_batch(columns).to_struct_array()

    sketch_col = map_text(F.col("text"), sketch_batch, _SKETCH_SCHEMA)
    return docs.select(_row_key(), sketch_col.alias("sketch")).select("key", "sketch.*")


def _cluster_candidates(
    candidates: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return an edge from each node with a near duplicate to the minimum node of its cluster."""
    partition_shingles = block_shingles // _PARTS_PER_BLOCK
    salted, num_large_groups = with_salt_counts(
        candidates, "group", F.col("load"), partition_shingles
    )
    # Replicate about a quarter of the nodes to a second partition to connect the partitions.
    primary_salt = "pmod(xxhash64(node), parts)"
    replica_salt = "pmod(xxhash64(node, group), parts)"
    salt_expr = f"explode(array_distinct(array({primary_salt}, if(pmod(hash(node), 4) = 0, {replica_salt}, {primary_salt}))))"
    tiles = salted.withColumn("part", F.expr(salt_expr)).selectExpr(
        "xxhash64(group, part) AS tile", "node AS class", "text"
    )
    stars, hot_keys = build_component_stars(store(_verify_tiles(tiles, config)))
    if not num_large_groups:
        return stars
    large_group_nodes = store(_with_cluster(salted.filter("parts > 1"), stars))
    tiles = _build_remaining_tiles(
        _assign_blocks(large_group_nodes, num_large_groups, block_shingles)
    )
    return merge_clusters(stars, hot_keys, _verify_tiles(tiles, config))


def _assign_blocks(nodes: DataFrame, num_groups: int, block_shingles: int) -> DataFrame:
    """Assign each node to a size-bounded `block`.

    Nodes outside their group's largest cluster are flagged `stray` and get separate blocks.
    """
    cluster_loads = nodes.groupBy("group", "class").agg(F.sum("load").alias("load"))
    layouts = cluster_loads.groupBy("group").agg(
        F.expr("max(struct(load, class)).class AS main"),
        F.expr(f"ceil(max(load) / {block_shingles}) AS main_blocks"),
        F.expr(f"ceil((sum(load) - max(load)) / {block_shingles}) AS stray_blocks"),
    )
    block_index = "pmod(xxhash64(node), if(stray, stray_blocks, main_blocks))"
    return join_lookup(nodes, store(layouts), "group", num_groups).selectExpr(
        *nodes.columns,
        "class != main AS stray",
        f"xxhash64(group, stray, {block_index}) AS block",
    )


def _build_remaining_tiles(nodes: DataFrame) -> DataFrame:
    """Build tiles of one or two blocks that cover every cross-cluster node pair sharing a band."""
    band_blocks = store(
        nodes.selectExpr("explode(bands) AS band", "block", "stray", "class")
        .groupBy("band", "block", "stray")
        .agg(F.expr("min(class) AS least"), F.expr("max(class) AS most"))
    )
    tile_blocks = (
        band_blocks.filter("stray")
        .alias("a")
        .join(band_blocks.alias("b"), "band")
        .filter("least(a.least, b.least) < greatest(a.most, b.most)")
        .filter("a.block <= b.block OR NOT b.stray")
        .selectExpr("array_distinct(array(a.block, b.block)) AS blocks")
        .distinct()
        .selectExpr("xxhash64(blocks) AS tile", "explode(blocks) AS block")
    )
    return nodes.join(tile_blocks, "block")


def _verify_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between clusters that connect all near duplicates within each tile."""

    def iter_shingled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in slice_batches(batches):
            shingle_sets = config.shingle_sets(batch["text"])
            yield from zip(
                batch["tile"].to_pylist(), batch["class"].to_pylist(), shingle_sets
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, cluster_ids, shingle_sets = zip(*tile_rows)
            yield from config.spanning_links(np.array(cluster_ids), shingle_sets)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, 2**16)):
            yield pa.record_batch(list(np.array(chunk).T), ["child", "parent"])

    sorted_tiles = (
        tiles.select("tile", "class", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_tiles.mapInArrow(verify_partition, "child bigint, parent bigint")


def _with_cluster(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    joined = nodes.join(stars.withColumnRenamed("child", "node"), "node", "left")
    return joined.select(*nodes.columns, F.coalesce("parent", "node").alias("class"))
