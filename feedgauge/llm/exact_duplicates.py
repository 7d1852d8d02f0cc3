"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are spilled to shared storage and hash-partitioned into buckets. A bucket that fits in
memory is deduplicated with one open-addressing hash table that compares full texts. A bucket that
overflows is spilled again and repartitioned with a different hash at the next recursion level.

Hash partitioning cannot split duplicates of the same text. An overflowing bucket is therefore first
salted into parts that fit in memory, and only one record per part and text goes to the next level.
This shrinks the largest duplicate group geometrically, and no task ever has to hold all of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.groups import with_salt_counts
from feedgauge.llm.steps import spilled, store
from feedgauge.llm.words import null_to_empty
from feedgauge.session import get_shuffle_partitions

TABLE_BYTES = 32 << 20
_MIN_TABLE_BYTES = 256 << 10
_RECORD_BYTES = 128
_MIN_RECORDS = 8

_RESOLVED_SCHEMA = (
    "record bigint, doc_id bigint, digest binary, first bigint, keep_id bigint, group_size bigint,"
    " text binary"
)


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Rows are duplicates if their `text` is byte-identical; null is treated as an empty string. Each
    group keeps its largest `doc_id`, with null ids ranked lowest. Identical rows are each counted
    and get the same result. Other columns are ignored, and an empty input returns no rows.

    Each hash table holds about `table_bytes` of text, but always has room for a few records
    regardless of their size.
    """
    records_df = docs.select(
        F.monotonically_increasing_id().alias("record"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(null_to_empty("text"), 256)).alias("digest"),
        F.lit(1).cast("long").alias("copies"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    return _resolve_duplicates(records_df, table_bytes, level=0).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def first_occurrence_indices(
    texts: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each text's first occurrence, comparing full texts on hash collisions."""
    slots: list[int | None] = [None] * (2 * len(texts) + 1)
    first_indices = np.empty(len(texts), np.int64)
    for idx, (text, text_hash) in enumerate(zip(texts, hashes)):
        slot = text_hash % len(slots)
        while slots[slot] is not None and texts[slots[slot]] != text:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = idx
        first_indices[idx] = slots[slot]
    return first_indices


def _resolve_duplicates(
    records_df: DataFrame, table_bytes: int, level: int
) -> DataFrame:
    """Assign each record its duplicate group's `keep_id` and `group_size`, recursing on overflow."""
    with spilled(
        records_df.withColumn("bytes", F.length("text") + _RECORD_BYTES)
    ) as spilled_df:
        total_bytes = spilled_df.agg(F.sum("bytes")).first()[0] or 0
        # Use smaller hash tables than memory allows if that balances the load across tasks.
        bytes_per_task = total_bytes // get_shuffle_partitions(spilled_df.sparkSession)
        capacity = min(table_bytes, max(bytes_per_task, _MIN_TABLE_BYTES))
        num_buckets = max(1, math.ceil(2 * total_bytes / capacity))
        bucketed_df = spilled_df.selectExpr(
            "*", f"pmod(xxhash64({level}, digest), {num_buckets}) AS bucket"
        )
        load = F.least("bytes", F.lit(capacity / _MIN_RECORDS))
        bucketed_df, num_overflowing = with_salt_counts(
            bucketed_df, "bucket", load, capacity
        )
        salted_df = bucketed_df.withColumn(
            "part", F.pmod(F.xxhash64(F.lit(level), "record"), "parts")
        )
        resolved_df = store(
            salted_df.groupBy("bucket", "part").applyInArrow(
                _resolve_bucket, _RESOLVED_SCHEMA
            )
        )
    if not num_overflowing:
        return resolved_df
    overflow_df = resolved_df.filter("text IS NOT NULL").selectExpr(
        "record", "keep_id AS doc_id", "digest", "group_size AS copies", "text"
    )
    next_level_df = _resolve_duplicates(overflow_df, table_bytes, level + 1).selectExpr(
        "record AS first", "keep_id AS final_id", "group_size AS final_size"
    )
    return resolved_df.join(next_level_df, "first", "left").selectExpr(
        "record",
        "doc_id",
        "digest",
        "coalesce(final_id, keep_id) AS keep_id",
        "coalesce(final_size, group_size) AS group_size",
    )


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    """Resolve duplicates within a bucket, or within one salted part of it.

    `text` is set to null except on records that go to the next level.
    """
    bucket = bucket.sort_by([("doc_id", "descending"), ("record", "ascending")])
    hashes = [int.from_bytes(digest[:8]) for digest in bucket["digest"].to_pylist()]
    first_indices = first_occurrence_indices(bucket["text"].to_pylist(), hashes)
    needs_next_level = (first_indices == np.arange(len(first_indices))) & (
        bucket["parts"].to_numpy() > 1
    )
    return pa.table(
        {
            "record": bucket["record"],
            "doc_id": bucket["doc_id"],
            "digest": bucket["digest"],
            "first": bucket["record"].take(first_indices),
            "keep_id": bucket["doc_id"].take(first_indices),
            "group_size": np.bincount(
                first_indices, bucket["copies"].to_numpy()
            ).astype(np.int64)[first_indices],
            "text": pc.if_else(needs_next_level, bucket["text"], None),
        }
    )
