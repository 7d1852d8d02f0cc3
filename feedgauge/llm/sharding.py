"""Size-balanced shards clustered by metadata, partitioned with a k-d tree (Bentley, 1975).

Each tree node is split along its widest dimension at the exact byte-weighted median, and all nodes
of a level are split together. A node that must produce an odd number of shards is split at the
nearest suitable quantile. The tree is built from sizes and coordinates only; texts are shuffled
once, at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedgauge.llm.groups import join_lookup, with_salt_counts
from feedgauge.llm.steps import store, store_with_count, store_with_metrics
from feedgauge.llm.words import null_to_empty
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.ordering import running_sum_by_hash_range
from feedgauge.session import get_shuffle_partitions

TARGET_BYTES = 256 << 20
RECORD_HEADER_BYTES = 16


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a record header."""
    return F.octet_length(null_to_empty("text")).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add a `shard` column and a `slot` column, the zero-based row index within the shard.

    Splitting stops when the leaves hold `target_bytes`, or an equal share of the total bytes if
    `shards` is given. Numeric dimensions keep their order and are scaled by their range in the
    table. Other types are ordered by hash. Null and NaN sort first.

    Identical texts are grouped at their minimum coordinates, so shard sizes deviate by about the
    size of the largest group. Only a group larger than half a shard may be split, by id. Ties are
    broken by hash. Null text is treated as empty; duplicate rows and null ids get slots like any
    other row. Existing `shard` and `slot` columns are replaced. Empty input gives empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("need a dimension, and positive target_bytes and shards")
    text_hash = F.xxhash64(null_to_empty("text"))
    doc_hash = F.xxhash64(null_to_empty("text"), "doc_id")
    axes = [f"x{axis}" for axis in range(len(dimensions))]
    points, metrics = store_with_metrics(
        docs.select(
            text_hash, doc_hash, stored_size(), *_coordinates(docs, dimensions)
        ).toDF("group", "member", "bytes", *axes),
        bytes=F.sum("bytes"),
        **{axis: F.max(axis) - F.min(axis) for axis in axes},
    )
    total_bytes = metrics["bytes"] or 1
    shards = shards or math.ceil(total_bytes / target_bytes)

    # An item is never split: it is a group of identical texts, or one id of an oversized group.
    max_group_bytes = max(1, total_bytes // shards // 2)
    points, num_large_groups = with_salt_counts(
        points, "group", F.col("bytes"), max_group_bytes
    )
    items = points.groupBy("group", F.expr("if(parts > 1, member, group) AS item")).agg(
        F.expr("sum(bytes) AS bytes"),
        F.expr("count(*) AS rows"),
        F.min(F.array(*(F.col(axis) / (metrics[axis] or 1) for axis in axes))).alias(
            "point"
        ),
    )
    items = store(items.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        items = store(_split_level(items, len(axes), shards))

    num_buckets = math.ceil(4 * get_shuffle_partitions(docs.sparkSession) / shards)
    item_offsets, _ = running_sum_by_hash_range(
        items, "rows", ["item"], ["shard"], num_buckets
    )
    large_groups = points.filter("parts > 1").select("group", "parts").distinct()
    # Temporary aliases avoid column name collisions and still let Spark prune unused columns.
    aliases = {name: f"column{position}" for position, name in enumerate(docs.columns)}
    keyed_docs = docs.select("*", text_hash, doc_hash).toDF(
        *aliases.values(), "group", "member"
    )
    sharded_docs = (
        join_lookup(keyed_docs, large_groups, "group", num_large_groups)
        .withColumn("item", F.expr("if(parts > 1, member, group)"))
        .join(item_offsets.select("item", "shard", "before"), "item")
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("item").orderBy("member"))
        )
    )
    output_exprs = {**aliases, "shard": "shard", "slot": "before + number - 1"}
    return sharded_docs.selectExpr(*output_exprs.values()).toDF(*output_exprs)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in name order gives its rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> list[Column]:
    """Convert each dimension to a finite double or null."""
    coordinates = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        number = value if isinstance(field.dataType, NumericType) else F.xxhash64(value)
        number = number.cast("double")
        coordinates.append(
            F.when(value.isNotNull() & (F.abs(number) < math.inf), number)
        )
    return coordinates


def _split_level(items: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Split one tree level. A node is keyed by its first `shard` and produces `leaves` shards."""
    widths = ", ".join(
        f"coalesce(max(point[{axis}]) - min(point[{axis}]), 0)"
        for axis in range(num_axes)
    )
    widest_axes = (
        items.groupBy("shard")
        .agg(F.expr(f"array({widths}) AS widths"))
        .selectExpr("shard", "int(array_position(widths, array_max(widths))) AS axis")
    )
    projected = items.join(broadcast_if_small(store(widest_axes), shards), "shard")
    projected = projected.withColumn("along", F.element_at("point", F.col("axis")))
    lower_leaves = "(leaves div 2)"
    child_columns = {
        "shard": F.expr(f"int(if(upper, shard + {lower_leaves}, shard))"),
        "leaves": F.expr(f"int(if(upper, leaves - {lower_leaves}, {lower_leaves}))"),
    }
    return (
        _split_at_median(projected, f"total / leaves * {lower_leaves}")
        .withColumns(child_columns)
        .select(*items.columns)
    )


def _split_at_median(items: DataFrame, median_expr: str) -> DataFrame:
    """Add `upper`: whether an item's midpoint is at or past byte offset `median_expr` in its node.

    The expression may refer to the node's `total` bytes. Items are range-partitioned, and the
    partition sums determine the side of all but one partition per node. Only the partition that
    contains the median is sorted.
    """
    sort_keys = ["along", "group", "item"]
    partitioned = items.repartitionByRange("shard", *sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = store(partitioned)
    range_sums = partitioned.groupBy("shard", "leaves", "range").agg(
        F.sum("bytes").alias("own")
    )
    range_sums, num_ranges = store_with_count(
        range_sums.selectExpr(
            "*",
            "sum(own) OVER (PARTITION BY shard) AS total",
            "sum(own) OVER (PARTITION BY shard ORDER BY range) - own AS before",
        ).selectExpr("shard", "range", "own", f"{median_expr} - before AS room")
    )
    joined = partitioned.join(
        broadcast_if_small(range_sums, num_ranges), ["shard", "range"]
    )
    contains_median = F.expr("room > 0 AND room < own")
    running_bytes = F.sum("bytes").over(
        Window.partitionBy("shard", "range").orderBy(*sort_keys)
    )
    return (
        joined.filter(contains_median)
        .withColumn("upper", running_bytes - F.col("bytes") / 2 >= F.col("room"))
        .unionByName(
            joined.filter(~contains_median).withColumn("upper", F.col("room") <= 0)
        )
    )
