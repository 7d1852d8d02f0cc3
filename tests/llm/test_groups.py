"""Test that skew-aware joins match a plain join and spread hot keys evenly across partitions."""

import pytest
from pyspark.sql import functions as F

from feedgauge.llm.groups import SkewAwareGroups, join_lookup, with_salt_counts
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROWS = 48_000


@pytest.fixture
def rows(spark, configure):
    """Return skewed data: duplicate rows for two hot keys and null, mixed with unique keys."""
    configure("spark.sql.shuffle.partitions", 16)
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 12 = 1 THEN 'warm'
        WHEN id % 3 = 1 THEN string(id) END AS key"""
    return spark.range(0, ROWS, numPartitions=32).selectExpr(key_expr)


def get_largest_partition_share(df):
    partition_sizes = [
        size for _, size in to_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / ROWS


def count_by_all_columns(df):
    return to_sorted_tuples(df.groupBy(*df.columns).count())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_spreads_hot_keys_and_matches_plain_join(rows, tables, how):
    lookup = tables.frame(
        "key string, found int", [("hot", 1), ("4", 2), ("other", 3), (None, 4)]
    )
    plain_df = rows.join(lookup, "key", how)
    salted_df = SkewAwareGroups.large_in(rows, "key").join(rows, lookup, how)
    assert salted_df.dtypes == plain_df.dtypes
    assert count_by_all_columns(salted_df) == count_by_all_columns(plain_df)
    assert (
        get_largest_partition_share(salted_df)
        < 1 / 6
        < 1 / 3
        <= get_largest_partition_share(plain_df)
    )


def test_unmatched_hot_key_is_spread_above_broadcast_threshold(rows, tables):
    lookup = tables.frame("key string, found int", [("warm", 1)])
    shuffled_df = join_lookup(rows, lookup, "key", max_rows=10**9)
    assert count_by_all_columns(shuffled_df) == count_by_all_columns(
        join_lookup(rows, lookup, "key", max_rows=1)
    )
    assert get_largest_partition_share(shuffled_df) < 1 / 6


def test_assigns_salt_counts_when_hot_keys_exceed_broadcast_threshold(rows, at_scale):
    salt_counts_df, num_hot_keys = with_salt_counts(
        rows.dropna(), "key", F.lit(1), capacity=3000
    )
    assert num_hot_keys == 2
    assert count_by_all_columns(salt_counts_df.select("parts")) == [
        (1, 12_000),
        (2, 4000),
        (6, 16_000),
    ]
    assert get_largest_partition_share(salt_counts_df) < 1 / 6


def test_empty_input_has_no_groups(rows):
    groups = SkewAwareGroups.large_in(rows.limit(0), "key")
    assert groups.count == groups.join(rows.limit(0), rows).count() == 0
