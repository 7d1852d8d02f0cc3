"""Skew-aware joins and partitioning that salt hot keys to keep tasks balanced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.steps import store_with_count, store_with_metrics
from feedgauge.operators.joins import BROADCAST_ROWS
from feedgauge.session import get_shuffle_partitions

MAX_HOT_GROUPS = 10_000
SMALL_GROUP_ROWS = 1000
"""Groups with at most this many rows are never worth salting."""

_SHARES_PER_TASK = 4
_SALT_COLUMN = "_part"


class SkewAwareGroups:
    """Per-group row counts used to detect hot keys and salt joins.

    `table` is materialized with one row per group: its `keys`, its row count in `members`, and any
    additional columns.

    A group is hot if it has more than a quarter of the average rows per task. The threshold has a
    lower bound that keeps the number of hot groups below `MAX_HOT_GROUPS`, so the hashes of all hot
    keys can be inlined in the query plan and identified without a join.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table, metrics = store_with_metrics(
            table, count=F.count("*"), total=F.sum("members"), largest=F.max("members")
        )
        self.count: int = metrics["count"]
        self._keys = keys
        num_shares = min(
            _SHARES_PER_TASK * get_shuffle_partitions(table.sparkSession),
            MAX_HOT_GROUPS,
        )
        hot_threshold = max((metrics["total"] or 0) / num_shares, SMALL_GROUP_ROWS)
        self._parts = (
            self._parts_of(hot_threshold)
            if (metrics["largest"] or 0) > hot_threshold
            else None
        )

    @classmethod
    def large_in(cls, rows: DataFrame, *keys: str) -> SkewAwareGroups:
        """Count `rows` by `keys` and keep the groups large enough that they may need salting."""
        counts_df = rows.groupBy(*keys).agg(F.count("*").alias("members"))
        return cls(counts_df.filter(F.col("members") > SMALL_GROUP_ROWS), *keys)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to `lookup_df`, which has one row per key; `how` is inner, left or left_semi.

        Rows with a hot key are salted by their source partition id, which spreads even identical
        rows and is stable across task retries. The matching lookup row is replicated for every salt
        value. Group sizes only affect load balancing, never the result.
        """
        if self._parts is None:
            return rows.join(lookup_df, [*self._keys], how)
        salted_df = rows.withColumn(_SALT_COLUMN, F.spark_partition_id() % self._parts)
        replicated_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._parts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def _parts_of(self, share: float) -> Column:
        """Build an expression for the salt count of a row's group.

        This is the smallest power of two that splits the group into parts of at most `share` rows.
        """
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in self._keys)})"
        hot_groups_df = self.table.filter(F.col("members") > share)
        by_salt_bits = hot_groups_df.groupBy(F.ceil(F.log2(F.col("members") / share)))
        when_clauses = (
            f"WHEN {hash_expr} IN ({', '.join(map(str, hashes))}) THEN {1 << salt_bits}"
            for salt_bits, hashes in by_salt_bits.agg(
                F.expr(f"collect_list({hash_expr})")
            ).collect()
        )
        return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left-join a narrow `lookup_df` that has one row per key and at most `max_rows` rows.

    The lookup is broadcast if `max_rows` is within the broadcast limit. Otherwise `rows` is counted
    by key so that the shuffle join can salt hot keys, whether or not they have a match.
    """
    if max_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return SkewAwareGroups.large_in(rows, key).join(rows, lookup_df, "left")


def with_salt_counts(
    rows: DataFrame, key: str, load: Column, capacity: int
) -> tuple[DataFrame, int]:
    """Add `parts`, the salt count that splits a row's group into loads of about `capacity` each.

    Also returns the number of groups that need more than one part. Only those groups are joined
    back to `rows`, and there are fewer than `sum(load) / capacity` of them. `key` must not be null.
    """
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.sum(load) / capacity).alias("parts")
    )
    oversized_df, num_oversized = store_with_count(salt_counts_df.filter("parts > 1"))
    return (
        join_lookup(rows.drop("parts"), oversized_df, key, num_oversized).fillna(
            {"parts": 1}
        ),
        num_oversized,
    )
