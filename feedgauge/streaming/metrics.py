"""15-minute and daily metrics, updated incrementally as events arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.measures import totals
from feedgauge.functions.times import day_start, slot_start, utc_date
from feedgauge.operators.events import EVENT_COUNTS, filter_attributed, union_events
from feedgauge.operators.monitoring.slots import slot_table
from feedgauge.operators.reports.kpis import kpi_table
from feedgauge.operators.reports.sketches import user_sketch
from feedgauge.session import materialize, materialize_with_metrics
from feedgauge.sources.outputs import (
    DAILY_KPIS,
    SEEN_USERS,
    SLOT_SKETCHES,
    SLOT_USERS,
    SLOTS,
    TRAFFIC,
)
from feedgauge.sources.warehouse import TableSpec, Output, Warehouse
from feedgauge.streaming.runner import AVAILABLE_NOW, Pace
from feedgauge.streaming.state import BatchState

# No check looks back past the start of yesterday, so slots accept late rows through the next day.
SLOT_LATE_DAYS = 1


def stream_slot_metrics(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the 15-minute metrics table and return it."""
    warehouse = Warehouse.at(spark, output)
    stream_name = "slot_metrics"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_slots(batch_df, BatchState(warehouse, stream_name, batch_id))

    pace.run(
        build_slot_events(*pace.read_logs(spark, data_dir)),
        process_batch,
        warehouse.checkpoint(stream_name),
    )
    return warehouse.table(SLOTS).read()


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
    late_days: int | None = None,
) -> DataFrame:
    """Incrementally update the daily KPI table and return it.

    By default, late rows are always counted. With `late_days`, a date stops accepting rows that
    many days after it ends, which makes its KPIs final.
    """
    events = filter_attributed(union_events(*pace.read_logs(spark, data_dir)))
    events = _assign_time_buckets(events, day_start(utc_date()), late_days)
    warehouse = Warehouse.at(spark, output)
    stream_name = "daily_kpis"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_traffic(
            batch_df,
            BatchState(warehouse, stream_name, batch_id),
            DAILY_KPIS,
            kpi_table,
        )

    pace.run(events, process_batch, warehouse.checkpoint(stream_name))
    return warehouse.table(DAILY_KPIS).read()


def stream_slot_users_approx(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return row counts and approximate distinct users per slot and log.

    The state is one HLL sketch per slot and log, regardless of the number of users. A batch reads
    and overwrites only the affected dates.
    """
    events = filter_attributed(union_events(*pace.read_logs(spark, data_dir)))
    warehouse = Warehouse.at(spark, output)
    stream_name = "slot_sketches"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_sketches(batch_df, BatchState(warehouse, stream_name, batch_id))

    slot_events = events.select(slot_start().alias("ts"), "log_name", "user_id")
    pace.run(slot_events, process_batch, warehouse.checkpoint(stream_name))
    return warehouse.table(SLOT_USERS).read().drop("date")


def build_slot_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs and assign events to slots, dropping those past the allowed lateness."""
    return _assign_time_buckets(
        union_events(feed, messages), slot_start(), SLOT_LATE_DAYS
    )


def update_slots(events: DataFrame, state: BatchState) -> list[date]:
    """Apply a batch from `build_slot_events` to the slot table and return the affected dates."""
    return _update_traffic(events, state, SLOTS, slot_table)


def _assign_time_buckets(
    events: DataFrame, bucket_start: Column, late_days: int | None
) -> DataFrame:
    """Set `ts` to each event's time bucket start, dropping events past the allowed lateness."""
    if late_days is not None:
        events = events.filter(
            F.col("arrived_at") < day_start(utc_date(), days_later=1 + late_days)
        )
    return events.select(bucket_start.alias("ts"), "log_name", "user_id", *EVENT_COUNTS)


def _update_traffic(
    events: DataFrame,
    state: BatchState,
    result_spec: TableSpec,
    build_result: Callable[[DataFrame], DataFrame],
) -> list[date]:
    """Compute `operators.events.traffic` incrementally and return the affected dates.

    A user is counted on first occurrence per time bucket and log. Seen users never expire, so the
    counts are exact for any ordering and batching. A batch reads only the state for its own dates.
    """
    per_user = events.groupBy("ts", "log_name", "user_id").agg(*totals(EVENT_COUNTS))
    per_user = per_user.withColumn("date", utc_date("ts"))
    per_user, affected = materialize_with_metrics(per_user, date=F.collect_set("date"))
    join_keys = list(SEEN_USERS.columns)
    batch_users = per_user.filter("user_id IS NOT NULL").select(*join_keys)
    new_users = materialize(
        batch_users.join(state.earlier(SEEN_USERS, **affected), join_keys, "left_anti")
    )
    new_user_counts = new_users.selectExpr(
        "date",
        "ts",
        "int(log_name = 'feed') AS users_feed",
        "1 - users_feed AS users_msg",
    )
    deltas = per_user.unionByName(new_user_counts, allowMissingColumns=True)
    deltas = materialize(TRAFFIC.merge(deltas.select(*TRAFFIC.columns)))
    result_df = build_result(state.so_far(TRAFFIC, deltas, **affected))
    state.commit(
        (SEEN_USERS, new_users), (TRAFFIC, deltas), result=result_spec, rows=result_df
    )
    return affected["date"]


def _update_sketches(events: DataFrame, state: BatchState) -> None:
    """Merge a batch into the slot sketches and re-estimate users for the affected dates."""
    batch_sketches = events.groupBy("ts", "log_name").agg(
        F.expr("count(*) AS n_rows"), user_sketch().alias("sketch")
    )
    batch_sketches = batch_sketches.withColumn("date", utc_date("ts"))
    batch_sketches, affected = materialize_with_metrics(
        batch_sketches, date=F.collect_set("date")
    )
    merged_sketches = state.so_far(SLOT_SKETCHES, batch_sketches, **affected)
    result_df = merged_sketches.withColumn("users", F.hll_sketch_estimate("sketch"))
    state.commit((SLOT_SKETCHES, batch_sketches), result=SLOT_USERS, rows=result_df)
