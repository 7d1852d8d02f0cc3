"""Incremental maintenance of the cube table.

The cube sums per-user counts joined with user profiles, so each micro-batch adds:

- its feed events;
- its message counts, attributed to all profiles seen so far;
- all previous message counts of users with a new profile, attributed to that profile.

A batch reads only the pairs and totals for the affected dates, the profiles of its own users, and
the previous counts of users with a new profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.measures import totals
from feedgauge.functions.times import utc_date
from feedgauge.operators.cube.activity import (
    FEED_MEASURES,
    credited_to_profiles,
    feed_measures,
    message_counts,
)
from feedgauge.operators.cube.profiles import PROFILE
from feedgauge.operators.cube.rollup import dimension_cube
from feedgauge.operators.joins import null_safe_join
from feedgauge.session import concurrently, materialize, materialize_with_metrics
from feedgauge.sources.outputs import (
    CUBE,
    CUBE_TOTALS,
    MESSAGE_COUNTS,
    SEEN_PAIRS,
    SEEN_PROFILES,
)
from feedgauge.sources.warehouse import Output, Warehouse
from feedgauge.streaming.runner import AVAILABLE_NOW, Pace
from feedgauge.streaming.state import BatchState, user_bucket

_PAIR_KEYS = ["event_date", "user_id", "receiver_id"]


def stream_cube(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the cube table from both event streams and return it."""
    warehouse = Warehouse.at(spark, output)
    stream_name = "cube"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_cube(batch_df, BatchState(warehouse, stream_name, batch_id))

    pace.run(
        build_cube_events(*pace.read_logs(spark, data_dir)),
        process_batch,
        warehouse.checkpoint(stream_name),
    )
    return warehouse.table(CUBE).read()


def build_cube_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs. The cube does not need feed users, so only message rows have a `user_id`."""
    message_events = messages.withColumns(
        {"event_date": utc_date(), "messages": F.lit(1)}
    )
    return (
        message_events.filter("user_id IS NOT NULL")
        .select(*_PAIR_KEYS, *PROFILE, "messages")
        .unionByName(feed_measures(feed).drop("user_id"), allowMissingColumns=True)
    )


def update_cube(events: DataFrame, state: BatchState) -> None:
    """Apply a batch from `build_cube_events` and overwrite the cube's affected date partitions."""
    batch_totals, affected = materialize_with_metrics(
        events.groupBy(*_PAIR_KEYS, *PROFILE).agg(
            *totals([*FEED_MEASURES, "messages"])
        ),
        dates=F.collect_set("event_date"),
        buckets=F.array_union(
            *(F.collect_set(user_bucket(user_col)) for user_col in _PAIR_KEYS[1:])
        ),
    )
    message_totals = batch_totals.filter("user_id IS NOT NULL")
    pairs = message_totals.dropna(subset=_PAIR_KEYS).select(*_PAIR_KEYS, "messages")
    seen_pairs = state.earlier(SEEN_PAIRS, event_date=affected["dates"])
    seen_profiles = state.earlier(SEEN_PROFILES, bucket=affected["buckets"])
    profiles = message_totals.select(user_bucket(), "user_id", *PROFILE).distinct()
    profiles = null_safe_join(profiles, seen_profiles, profiles.columns, "left_anti")
    new_pairs, (new_profiles, new_profile_filters) = concurrently(
        state.warehouse.spark,
        lambda: materialize(
            pairs.select(*_PAIR_KEYS)
            .distinct()
            .join(seen_pairs, _PAIR_KEYS, "left_anti")
        ),
        lambda: materialize_with_metrics(profiles, bucket=F.collect_set("bucket")),
    )

    pair_deltas = pairs.selectExpr("*", "0 AS partners").unionByName(
        new_pairs.selectExpr("*", "0 AS messages", "1 AS partners")
    )
    count_deltas = materialize(message_counts(pair_deltas).select("*", user_bucket()))
    activity = (
        credited_to_profiles(count_deltas, seen_profiles.unionByName(new_profiles))
        .unionByName(
            credited_to_profiles(
                state.earlier(MESSAGE_COUNTS, **new_profile_filters), new_profiles
            )
        )
        .unionByName(batch_totals.filter("user_id IS NULL"), allowMissingColumns=True)
    )
    cube_deltas, date_filters = materialize_with_metrics(
        dimension_cube(activity), event_date=F.collect_set("event_date")
    )
    state.commit(
        (SEEN_PAIRS, new_pairs),
        (SEEN_PROFILES, new_profiles),
        (MESSAGE_COUNTS, count_deltas),
        (CUBE_TOTALS, cube_deltas),
        result=CUBE,
        rows=state.so_far(CUBE_TOTALS, cube_deltas, **date_filters),
    )
