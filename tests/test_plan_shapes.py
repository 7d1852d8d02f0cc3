"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from feedgauge.cli import discover_commands
from feedgauge.operators.experiments.resampling import (
    assign_sampling_indices,
    run_subsample_tests,
)
from feedgauge.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from feedgauge.operators.ordering import running_sum_by_quantile_range
from feedgauge.plans.experiments import user_ctr
from feedgauge.sources.inputs import read_feed
from tests.compare import assert_tables_equal, to_sorted_tuples

# Queries that build a single lazy plan and reference the feed several times in it.
SINGLE_PASS_QUERIES = [
    "smoothed_ctr",
    "linearized_likes",
    "cumulative_daily_test",
    "novelty_effects",
    "experiment_scorecard",
    "pooled_ctr_delta_test",
    "cross_arm_messages",
    "arm_retention",
    "alert_poll_replay",
    "alert_rule_evaluation",
    "rolling_active_users",
    "cube_with_registry_profiles",
    "user_activity",
    "feed_sessions",
]


def get_final_plan(df, capsys):
    """Execute the query and return its final physical plan, which reflects exchange reuse by AQE."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_feed_is_scanned_once_and_joins_are_equi_joins(
    spark, sample_dir, capsys, configure, name
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(discover_commands()[name](spark, sample_dir), capsys)
    assert len(re.findall(r"FileScan.*feed_actions", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, output, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.session.timeZone", "UTC")
    feed_df = read_feed(spark, sample_dir).withColumn(
        "event_date", F.to_date("event_time")
    )
    feed_df.write.partitionBy("event_date").parquet(f"{output}/feed_actions.parquet")
    plan = get_final_plan(user_ctr(spark, output), capsys)
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2022-09-21", plan)
    assert "GreaterThanOrEqual(event_time" in plan and "In(exp_group" in plan
    assert (
        "struct<user_id:bigint,event_time:timestamp,action:string,exp_group:int>"
        in plan
    )
    assert_tables_equal(user_ctr(spark, output), user_ctr(spark, sample_dir))


@pytest.mark.parametrize(
    ("excess", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_threshold(
    spark, like_a_cluster, capsys, excess, join
):
    right_df = broadcast_if_small(spark.range(5), BROADCAST_ROWS + excess)
    assert join in get_final_plan(spark.range(100).join(right_df, "id"), capsys)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, like_a_cluster, how
):
    key_expr = "CASE WHEN id % 3 = 0 THEN -7 WHEN id % 1000 != 1 THEN id END AS key"
    facts_df = spark.range(0, 48_000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(-10, 45_000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = salted_join(
        facts_df, lookup_df, "key", find_hot_keys(facts_df, "key"), how
    )
    assert_tables_equal(joined_df, facts_df.join(lookup_df, "key", how))
    partition_sizes = [
        n
        for _, n in to_sorted_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_sampling_indices_are_assigned_in_one_shuffle(spark, like_a_cluster, capsys):
    users_df = spark.range(0, 5000, numPartitions=4).selectExpr(
        "id AS user_id", "id % 2 AS exp_group"
    )
    indexed_df = assign_sampling_indices(users_df, [0, 1])
    assert get_final_plan(indexed_df, capsys).count("Exchange") == 1
    assert indexed_df.select("ticket").distinct().count() == 5000


@pytest.mark.parametrize(
    ("bound", "join"), [(40, "BroadcastHash.*BuildRight"), (39, "SortMerge")]
)
def test_subsample_draws_are_never_broadcast(tables, monkeypatch, capsys, bound, join):
    monkeypatch.setattr("feedgauge.operators.joins.BROADCAST_ROWS", bound)
    users_df = tables.users([(arm, likes, 20) for arm in (1, 2) for likes in range(20)])
    plan = get_final_plan(
        run_subsample_tests(users_df, (1, 2), size=5, replicates=10), capsys
    )
    assert re.search(join, plan) and "BuildLeft" not in plan


def test_large_group_is_ranked_across_partitions_in_one_shuffle(
    spark, like_a_cluster, capsys
):
    values_df = spark.range(0, 5000, numPartitions=4).selectExpr(
        "id", "exp(id / 99) AS x", "1 AS n"
    )
    ranked_df = running_sum_by_quantile_range(values_df, "n", "x")
    assert len(re.findall(r"\bExchange", get_final_plan(ranked_df, capsys))) == 1
    assert ranked_df.filter("before != id OR total != 5000").isEmpty()
    assert (
        max(
            n
            for _, n in to_sorted_tuples(
                ranked_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 3000
    )
