"""Weighted source mixing using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, repeated as needed to reach its
target, and split into equal-sized blocks. This gives every source an exact block quota. A binary
tree over the output shards splits the quotas with a multivariate hypergeometric draw at each node
(Sanders et al., 2018), matching the distribution of a global shuffle of all blocks. Each leaf
receives a disjoint range of every source's permuted blocks and shuffles its documents locally.
Draws are seeded per node, so each shard can compute its blocks independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.arrays import combine_hashes, expand_ranges
from feedgauge.operators.joins import broadcast_if_small, null_safe_join
from feedgauge.operators.ordering import running_sum_by_hash_range
from feedgauge.session import get_shuffle_partitions

MAX_SOURCES = 100_000
MAX_BLOCKS = 10**9
"""Population size limit of NumPy's hypergeometric sampler."""

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]
"""Maps source names, sorted by code point with None last, to their weights."""


@dataclass(frozen=True)
class MixConfig:
    """Size and shard layout of a mix. `share` is its size as a fraction of all input words.

    Each source is capped at `max_epochs` epochs, and the excess is redistributed by weight. Each
    shard is shuffled in its own task; above `most_tasks` shards, tasks process several in sequence.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    shard_words: int = 1 << 22
    blocks_per_shard: int = 128
    seed: int = 42
    most_tasks: int = 1 << 17


class MixResult(NamedTuple):
    """The sampled documents and the per-source targets."""

    draws: DataFrame
    """`shard`, `epoch` and the full input `row`. Each shard's rows are contiguous and shuffled."""
    sources: DataFrame
    """`source`, `source_size` and `target`, in words; at most `MAX_SOURCES` rows."""


def mix_sources(
    docs: DataFrame,
    size_col: Column,
    weight_fn: WeightFunction,
    config: MixConfig = MixConfig(),
) -> MixResult:
    """Sample whole documents, of `size_col` words each, so that every `source` meets its target.

    Each source ends up within half a document of its target, and the repeat counts of its documents
    differ by at most one. The same rows and seed produce the same mix on any cluster.

    A null source is treated as a separate source. Documents with a null or zero size are never
    sampled. Duplicate rows and null IDs get no special handling, all input columns are preserved
    in the `row` struct, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    hash_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    sized_df = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.coalesce(size_col, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(config.seed), *hash_cols).alias("draw"),
    )
    offsets_df, totals_df = running_sum_by_hash_range(
        sized_df,
        "size",
        ["draw", "size"],
        ["source"],
        2 * get_shuffle_partitions(spark),
    )
    size_by_source = dict(totals_df.limit(MAX_SOURCES + 1).collect())
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    source_sizes = np.array([size_by_source[name] for name in source_names], np.int64)
    targets = capped_targets(
        weight_fn(source_names),
        config.max_epochs * source_sizes,
        config.share * source_sizes.sum(),
    )
    source_columns = {
        "source": pa.array(source_names, pa.string()),
        "source_size": source_sizes,
        "target": targets,
    }
    sources_df = spark.createDataFrame(
        pa.table({**source_columns, "number": np.arange(len(source_names))})
    )

    n_shards = max(1, math.ceil(targets.sum() / config.shard_words))
    block_words = max(1, math.ceil(targets.sum() / n_shards / config.blocks_per_shard))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    if quotas.sum() >= MAX_BLOCKS:
        raise ValueError("too many blocks; raise shard_words or lower blocks_per_shard")
    blocks_df = broadcast_if_small(
        _assign_blocks_to_shards(spark, quotas, n_shards, config.seed),
        int(quotas.sum()),
    )

    # Assign each document to the block that contains its midpoint.
    sampled_df = (
        null_safe_join(
            offsets_df,
            broadcast_if_small(sources_df.filter("target > 0"), len(source_names)),
            ["source"],
        )
        .selectExpr("*", "explode(sequence(0, int(target / source_size))) AS epoch")
        .withColumn("middle", F.expr("epoch * source_size + before + size / 2"))
        .filter("size > 0 AND middle < target")
        .withColumn("block", F.expr(f"floor(middle) div {block_words}"))
        .join(blocks_df, ["number", "block"])
        .repartitionById(min(n_shards, config.most_tasks), "shard")
        .sortWithinPartitions("shard", F.xxhash64("draw", "epoch"))
    )
    return MixResult(
        sampled_df.select("shard", "epoch", "row"), sources_df.drop("number")
    )


def capped_targets(
    weights: Sequence[float], caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no target exceeds its cap."""
    weights = np.array(weights, float)
    if weights.shape != caps.shape or not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("every source needs one finite weight that is not negative")
    is_capped = np.zeros(len(caps), bool)
    while True:
        allocations = (
            (total - caps[is_capped].sum()) * weights / (weights[~is_capped].sum() or 1)
        )
        targets = np.where(is_capped, caps, allocations)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to `shard` and return its per-source block offsets and counts."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = total * mid // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through the pseudorandom permutation of `range(size)` given by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    permuted = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(6):
            left, right = right, left ^ (
                combine_hashes([keys[pending] + round_idx, right]) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return the `shard` assigned to each (source `number`, `block`) pair."""
    keys = np.random.default_rng(seed).integers(
        2**63, size=len(quotas), dtype=np.uint64
    )

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, block_counts = shard_quotas(quotas, n_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(block_counts)), block_counts)
            blocks = permute(
                expand_ranges(offsets, block_counts),
                quotas[source_ids],
                keys[source_ids],
            )
            yield pa.record_batch(
                {
                    "number": source_ids,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard, np.int32),
                }
            )

    return spark.range(n_shards).mapInArrow(
        generate_assignments, "number bigint, block bigint, shard int"
    )
