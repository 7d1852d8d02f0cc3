"""Streaming significance tests for the registered experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr, totals
from feedgauge.operators.experiments.register import ExperimentRegistry
from feedgauge.operators.experiments.users import user_ctr
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.stats.two_sample import (
    compute_weighted_moments,
    welch_from_moments,
)
from feedgauge.session import materialize, materialize_with_metrics
from feedgauge.sources.files import Folder
from feedgauge.sources.inputs import read_table
from feedgauge.sources.outputs import EXPERIMENT_TESTS, OUTCOME_COUNTS, USER_TOTALS
from feedgauge.sources.warehouse import Output, Warehouse
from feedgauge.streaming.runner import AVAILABLE_NOW, Pace
from feedgauge.streaming.state import BatchState, user_bucket

_ARM_KEYS = ["experiment_id", "exp_group"]


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each registered experiment's CTR test and return the results.

    The registry is read when the stream starts. If it has changed since the last start, the feed
    is replayed from the beginning so that new experiments are backfilled with earlier events.
    """
    experiments, registry_metrics = materialize_with_metrics(
        read_table(spark, data_dir, "experiments"),
        digest=F.expr("bit_xor(xxhash64(*))"),
    )
    registry = ExperimentRegistry(experiments)
    warehouse = Warehouse.at(spark, output)
    stream_name = "experiment_monitor"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_tests(batch_df, registry, BatchState(warehouse, stream_name, batch_id))

    events = registry.events(pace.read(spark, data_dir, "feed_actions"))
    checkpoint = _resolve_checkpoint(
        spark, warehouse.checkpoint(stream_name), str(registry_metrics["digest"])
    )
    pace.run(events.select(*_ARM_KEYS, "user_id", "action"), process_batch, checkpoint)
    return (
        warehouse.table(EXPERIMENT_TESTS)
        .read()
        .join(experiments, "experiment_id", "left_semi")
    )


def _resolve_checkpoint(spark: SparkSession, checkpoint_root: str, digest: str) -> str:
    """Return the latest checkpoint path if its registry digest matches, otherwise a new one."""
    digest_dir = Folder(spark, f"{checkpoint_root}/registers")
    versions = digest_dir.names()
    if not versions or digest_dir.read_text(versions[-1]) != digest:
        versions.append(f"{len(versions):06d}")
        digest_dir.add_text(versions[-1], digest)
    return f"{checkpoint_root}/{versions[-1]}"


def _update_tests(
    events: DataFrame, registry: ExperimentRegistry, state: BatchState
) -> None:
    """Retract each batch user's previous outcome, add the new one, and recompute the tests.

    Each arm is stored as user counts by (likes, views). Unlike running moments, integer counts
    accumulate no floating-point error, so an arm with zero variance is still detected.
    """
    user_deltas, affected = materialize_with_metrics(
        user_ctr(events, by=_ARM_KEYS).select("*", user_bucket()),
        experiment_id=F.collect_set("experiment_id"),
        bucket=F.collect_set("bucket"),
    )
    user_keys = [*_ARM_KEYS, "user_id"]
    previous_totals = state.earlier(USER_TOTALS, **affected).join(
        user_deltas, user_keys, "left_semi"
    )
    previous_totals = previous_totals.selectExpr(
        *user_keys, "likes AS old_likes", "views AS old_views"
    )
    outcome_deltas = (
        user_deltas.unionByName(previous_totals, allowMissingColumns=True)
        .groupBy(*user_keys)
        .agg(*totals(["likes", "views", "old_likes", "old_views"]))
        .selectExpr(
            *_ARM_KEYS,
            """stack(2, old_likes, old_views, -1L, old_likes + likes, old_views + views, 1L)
               AS (likes, views, users)""",
        )
    )
    outcome_deltas = materialize(
        OUTCOME_COUNTS.merge(outcome_deltas.filter("views > 0"))
    )

    comparisons = registry.comparisons
    if state.number:
        comparisons = comparisons.filter(
            F.col("experiment_id").isin(affected["experiment_id"])
        )
    outcome_counts = (
        state.so_far(
            OUTCOME_COUNTS, outcome_deltas, experiment_id=affected["experiment_id"]
        )
        .join(broadcast_if_small(comparisons, registry.size), "experiment_id")
        .withColumn("ctr", ctr())
    )
    moments = compute_weighted_moments(
        outcome_counts, "ctr", "users", by=["experiment_id"], groups=comparisons
    )
    state.commit(
        (USER_TOTALS, user_deltas),
        (OUTCOME_COUNTS, outcome_deltas),
        result=EXPERIMENT_TESTS,
        rows=welch_from_moments(moments),
    )
