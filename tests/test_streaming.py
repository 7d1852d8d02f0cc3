"""Test that streaming results match batch results regardless of arrival order, failures and restarts."""

import random
import re
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedgauge.functions.times import SLOT
from feedgauge.plans import reports_sql
from feedgauge.sources.outputs import ALERT_OUTBOX, CUBE, SLOTS
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.warehouse import Warehouse
from feedgauge.streaming import streams_sql
from feedgauge.streaming.alerts import stream_alerts
from feedgauge.streaming.cube import stream_cube
from feedgauge.streaming.experiments import stream_experiment_monitor
from feedgauge.streaming.ingest import stream_export_ingest
from feedgauge.streaming.metrics import (
    build_slot_events,
    stream_daily_kpis,
    stream_slot_metrics,
    stream_slot_users_approx,
)
from feedgauge.streaming.runner import Pace
from feedgauge.streaming.state import BatchState
from tests.compare import (
    assert_tables_equal,
    to_sorted_dicts,
    run_sql,
    to_sorted_tuples,
)
from tests.failures import crash_after, list_data_files
from tests.tables import generate_edge_case_rows, make_event, message

STREAMING_TABLES = ("feed_actions", "message_actions", "export_lines")


def make_shuffled_batches(rows):
    shuffled = {
        name: random.Random(18).sample(rows[name], len(rows[name]))
        for name in STREAMING_TABLES
    }
    return [
        {name: shuffled[name][part::3] for name in STREAMING_TABLES}
        for part in range(3)
    ]


def run_with_crash_recovery(spark, tables, output, stream_fn, writes):
    """Stream three batches, crashing after `writes` writes in the second and recovering in the third."""
    rows = generate_edge_case_rows(events=2000)
    first_batch, second_batch, third_batch = make_shuffled_batches(rows)
    data_dir = tables.land(**first_batch, experiments=rows["experiments"])
    stream_fn(spark, data_dir, output)
    tables.land(**second_batch)
    with pytest.raises(StreamingQueryException, match="staged crash"), crash_after(
        writes
    ):
        stream_fn(spark, data_dir, output)
    tables.land(**third_batch)
    return stream_fn(spark, data_dir, output), data_dir


def test_approx_slot_users_stay_accurate_after_crash_recovery(spark, tables, output):
    result_df, data_dir = run_with_crash_recovery(
        spark, tables, output, stream_slot_users_approx, writes=1
    )
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{log}' AS log_name, time_bucket(INTERVAL 15 MINUTES, event_time) AS ts,
                   count(*) AS n_rows, count(DISTINCT user_id) AS users
            FROM {log}_actions WHERE {reports_sql.VALID_EVENT_FILTER} GROUP BY ts"""
        for log in ("feed", "message")
    )
    actual, expected = (
        pd.DataFrame(to_sorted_dicts(df))
        for df in (result_df, run_sql(exact_sql, data_dir))
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="users"), expected.drop(columns="users")
    )
    assert actual.users.tolist() == pytest.approx(
        expected.users.tolist(), rel=0.03, abs=1
    )


def test_approx_slot_users_read_and_rewrite_only_affected_partitions(
    spark, tables, output
):
    days = [datetime(2022, 9, day) for day in range(1, 7)]
    read_state = BatchState.earlier
    dates_read = set()

    def spy_read_state(state, table_spec, **filters):
        dates_read.update(
            to_sorted_tuples(read_state(state, table_spec, **filters), "date")
        )
        return read_state(state, table_spec, **filters)

    data_dir = tables.land(
        feed_actions=[make_event(1, day) for day in days], message_actions=[]
    )
    stream_slot_users_approx(spark, data_dir, output)
    files_before = list_data_files(f"{output}/slot_users.parquet")
    for user_id in (1, 2, 3, 2):
        tables.land(feed_actions=[make_event(user_id, days[0])])
    with patch.object(BatchState, "earlier", spy_read_state):
        slots_df = stream_slot_users_approx(
            spark, data_dir, output, Pace(files_per_batch=1)
        )
    unchanged_rows = [(day, 1, 1) for day in days[1:]]
    assert to_sorted_tuples(slots_df, "ts", "n_rows", "users") == [
        (days[0], 5, 3),
        *unchanged_rows,
    ]
    assert dates_read == {(days[0].date(),)}
    assert len(files_before - list_data_files(f"{output}/slot_users.parquet")) == 1


def test_late_events_update_then_withdraw_alert(spark, tables, output):
    timestamps = [datetime(2022, 10, 2) + slot * SLOT for slot in range(10)]
    late_event = make_event(1, timestamps[8], arrived_at=timestamps[9])
    data_dir = tables.land(
        feed_actions=[
            make_event(1, ts)
            for ts in timestamps + 2 * [*timestamps[:8], timestamps[9]]
        ],
        message_actions=[message(1, 2, ts) for ts in timestamps],
    )
    outbox = Warehouse(spark, output).table(ALERT_OUTBOX)
    for value, status in ((1.0, "raised"), (2.0, "raised"), (2.0, "withdrawn")):
        active_alerts_df = stream_alerts(spark, data_dir, output)
        assert to_sorted_tuples(outbox.read(), "metric", "ts", "value", "status") == [
            ("views", timestamps[8], value, status)
        ]
        assert active_alerts_df.count() == (status == "raised")
        tables.land(feed_actions=[late_event])


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, output):
    data_dir = tables.land(
        feed_actions=[make_event(1, "2022-10-01")], message_actions=[]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_slot_users_approx, spark, data_dir, output, Pace("1 second")
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            tables.land(feed_actions=[make_event(2, "2022-10-01")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result(), "n_rows", "users") == [(2, 2)]


def test_daily_kpis_drop_events_beyond_allowed_lateness(spark, tables, output):
    day = datetime(2022, 10, 1)
    arrival_times = [day + timedelta(days=3, seconds=offset) for offset in (-1, 0)]
    data_dir = tables.land(
        feed_actions=[
            make_event(user_id, day, arrived_at=ts)
            for user_id, ts in enumerate(arrival_times)
        ],
        message_actions=[message(1, 2, day)],
    )
    kpis_df = stream_daily_kpis(spark, data_dir, output, late_days=2)
    assert to_sorted_tuples(kpis_df, "dau", "views") == [(1, 1)]


def test_events_from_lagging_source_are_not_dropped(spark, tables, output):
    days = [datetime(2022, 9, day) for day in (1, 10, 20)]
    for sender_id, day in enumerate(days):
        data_dir = tables.land(
            feed_actions=[make_event(1, day)],
            message_actions=[message(sender_id, 9, days[0])],
        )
    slots_df = stream_slot_metrics(spark, data_dir, output, Pace(files_per_batch=1))
    assert to_sorted_tuples(slots_df, "ts", "users_msg") == [(days[0], 3)]


def test_client_clock_skew_does_not_mark_subsequent_events_as_late(
    spark, tables, output
):
    now = datetime(2022, 10, 2)
    future_dated_event = make_event(9, now + timedelta(days=3000), arrived_at=now)
    tables.land(feed_actions=[future_dated_event], message_actions=[message(1, 2, now)])
    for user_id in (1, 2, 1):
        data_dir = tables.land(feed_actions=[make_event(user_id, now)])
    slots_df = stream_slot_metrics(spark, data_dir, output, Pace(files_per_batch=1))
    assert to_sorted_tuples(slots_df, "ts", "users_feed", "views") == [(now, 2, 3)]


def test_user_with_clock_skew_is_not_double_counted_weeks_later(spark, tables, output):
    tables.land(message_actions=[message(1, 2, "2022-09-30")])
    early = make_event(1, "2022-09-30", arrived_at=datetime(2022, 9, 12))
    for row in (
        early,
        make_event(2, "2022-09-20"),
        make_event(2, "2022-09-21"),
        make_event(1, "2022-09-30"),
    ):
        data_dir = tables.land(feed_actions=[row])
    slots_df = stream_slot_metrics(spark, data_dir, output, Pace(files_per_batch=1))
    assert to_sorted_tuples(slots_df, "ts", "users_feed", "views") == [
        (datetime(2022, 9, 30), 1, 2)
    ]


def test_slots_and_alerts_match_batch_when_sample_is_split_round_robin(
    spark, sample_dir, tmp_path
):
    for log in STREAMING_TABLES[:2]:
        table = pq.read_table(f"{sample_dir}/{log}.parquet")
        table_dir = tmp_path / f"{log}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], table_dir / f"part-{part}.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    alerts_df = stream_alerts(spark, str(tmp_path), warehouse, Pace(files_per_batch=1))
    assert_tables_equal(alerts_df, run_sql(streams_sql.STANDING_ALERTS, sample_dir))
    assert_tables_equal(
        warehouse.table(SLOTS).read(), run_sql(streams_sql.LIVE_SLOTS, sample_dir)
    )


def test_late_slots_update_alerts_across_sparse_dates_without_full_rewrite(
    spark, tables, output
):
    days = [datetime(2022, 1, 1) + timedelta(days=3 * i) for i in range(40)]
    data_dir = tables.land(
        feed_actions=[
            make_event(1, day)
            for i, day in enumerate(days)
            for _ in range(1 + (i % 9 == 8))
        ],
        message_actions=[message(1, 2, day) for day in days],
    )
    initial_alert_count = stream_alerts(spark, data_dir, output).count()
    slot_files = list_data_files(f"{output}/slots.parquet")
    tables.land(
        feed_actions=[make_event(1, day) for day in days[19:21] for _ in range(30)]
    )
    active_alerts_df = stream_alerts(spark, data_dir, output)
    assert_tables_equal(
        active_alerts_df, run_sql(streams_sql.STANDING_ALERTS, data_dir)
    )
    assert initial_alert_count == 4 and (days[26],) not in to_sorted_tuples(
        active_alerts_df, "ts"
    )
    assert len(slot_files - list_data_files(f"{output}/slots.parquet")) == 2


def test_plan_scans_each_source_once_without_python_udfs_or_watermarks(
    spark, awkward_dir, capsys
):
    build_slot_events(*Pace().read_logs(spark, awkward_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("StreamingRelation") == 2 and not re.search(
        "Python|Arrow|Watermark", plan
    )


def force_sequential_writes():
    """Run a micro-batch's writes sequentially so that a crash prevents the remaining writes."""
    return patch(
        "feedgauge.streaming.state.concurrently",
        lambda _, *steps: [step() for step in steps],
    )


def test_late_registered_experiment_includes_historical_events(spark, tables, output):
    experiment = {
        "control_group": 1,
        "treatment_group": 2,
        "start_date": date(2022, 9, 1),
    }
    views = [
        make_event(user_id, "2022-09-22", exp_group=1 + user_id % 2)
        for user_id in range(6)
    ] * 3
    data_dir = tables.land(
        feed_actions=views, experiments=[{**experiment, "experiment_id": 1}]
    )
    # Likes arrive in two batches: each arm has nonzero variance after the first and zero after the second.
    for liked_views in (views[:3], views[3:6]):
        tables.land(feed_actions=[{**view, "action": "like"} for view in liked_views])
        results_df = stream_experiment_monitor(spark, data_dir, output)
    zero_variance_stats = (
        3,
        3,
        pytest.approx(1 / 3),
        pytest.approx(1 / 3),
        None,
        None,
        None,
    )
    assert to_sorted_tuples(results_df) == [(1, *zero_variance_stats)]
    tables.land(experiments=[{**experiment, "experiment_id": 2}])
    results_df = stream_experiment_monitor(spark, data_dir, output)
    assert to_sorted_tuples(results_df) == [
        (1, *zero_variance_stats),
        (2, *zero_variance_stats),
    ]


def test_file_with_missing_column_fails_stream_before_any_write(spark, tables, output):
    data_dir = tables.land(
        feed_actions=[make_event(1, "2022-10-01")],
        message_actions=[message(1, 2, "2022-10-01")],
    )
    stream_daily_kpis(spark, data_dir, output)
    files_before = list_data_files(output)
    table_dir = Path(data_dir, "feed_actions.parquet")
    pq.write_table(
        pq.read_table(table_dir).drop_columns("user_id"),
        table_dir / "part-1 bad.parquet",
    )
    with pytest.raises(SchemaError, match="part-1 bad.parquet: user_id is missing"):
        stream_daily_kpis(spark, data_dir, output)
    assert list_data_files(output) == files_before
