"""Tests for job outputs and their idempotency across reruns and retries."""

import csv
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedgauge.defaults import CHECK_TIME
from feedgauge.jobs import experiments, schedule
from feedgauge.jobs.alerts import anomaly_alert_job
from feedgauge.jobs.assignment import arm_assignment_job
from feedgauge.jobs.decisions import experiment_decision_job
from feedgauge.jobs.event_store import event_store_job
from feedgauge.jobs.ingest import export_ingest
from feedgauge.jobs.reports import app_report_job, feed_report_job
from feedgauge.operators import deliveries
from feedgauge.plans.experiments import linearized_likes
from feedgauge.plans.reports import feed_kpis_history
from feedgauge.session import concurrently
from feedgauge.sources import outputs
from feedgauge.sources.inputs import read_logs
from feedgauge.sources.warehouse import Warehouse
from tests.compare import (
    assert_tables_equal,
    get_single_row,
    to_sorted_dicts,
    to_sorted_tuples,
)
from tests.failures import InjectedFailure, crash_after
from tests.tables import make_event, message

SCHEDULED_TABLES = (
    outputs.CUBE,
    outputs.OUTBOX,
    outputs.KPI_EXPORT,
    outputs.REPORT_CHARTS,
    outputs.ALERT_CHARTS,
)


def read_output_table(spark, output, layout):
    return Warehouse(spark, output).table(layout).read()


@pytest.fixture(scope="module")
def undisturbed(spark, sample_dir, tmp_path_factory):
    """Run each recurring job once, sequentially, and return the baseline output directory."""
    output = str(tmp_path_factory.mktemp("undisturbed"))
    for job in schedule.RECURRING_JOBS:
        schedule.run_scheduled(spark, sample_dir, output, job, CHECK_TIME, retries=0)
    return output


def test_export_writes_single_csv_sorted_by_date(undisturbed):
    (csv_path,) = Path(undisturbed).rglob("part-*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == [
        "date",
        "dau",
        "likes",
        "views",
        "ctr",
        "messages",
        "dau_msg",
        "label",
    ]
    assert [row[0] for row in rows] == [f"2022-09-{day}" for day in range(24, 31)] + [
        "2022-10-01"
    ]


def test_concurrent_jobs_match_sequential_outputs(
    spark, sample_dir, undisturbed, output
):
    run_job = partial(
        schedule.run_scheduled, spark, sample_dir, output, clock=CHECK_TIME, retries=0
    )
    concurrently(spark, *(partial(run_job, job) for job in schedule.RECURRING_JOBS))
    for layout in SCHEDULED_TABLES:
        assert_tables_equal(
            read_output_table(spark, output, layout),
            read_output_table(spark, undisturbed, layout),
        )


@pytest.mark.parametrize(("job", "clock"), [("cube", "2022-10-02")])
def test_invalid_arguments_are_rejected_before_any_write(
    spark, sample_dir, output, job, clock
):
    with pytest.raises(ValueError):
        schedule.run_scheduled(spark, sample_dir, output, job, clock)
    assert not Path(output).exists()


def test_failing_job_raises_after_two_retries(spark, tmp_path, output):
    with pytest.raises(schedule.JobFailed, match="failed 3 times") as exc_info:
        schedule.run_scheduled(
            spark, str(tmp_path), output, "feed_report_job", CHECK_TIME, retry_seconds=0
        )
    assert "feed_actions" in str(exc_info.value.__cause__)


@pytest.mark.parametrize("job", [feed_report_job, app_report_job])
def test_report_is_not_published_for_day_without_events(spark, sample_dir, output, job):
    job(spark, sample_dir, output, date(2022, 10, 4))
    assert read_output_table(spark, output, outputs.OUTBOX).count() == 0


def test_rechecking_same_slot_does_not_duplicate_alert(spark, tables, output):
    times = [f"2022-10-02 0{slot // 4}:{slot % 4 * 15:02}" for slot in range(8)]
    data_dir = tables.land(
        feed_actions=[make_event(1, time) for time in [*times, times[-1]]],
        message_actions=[message(1, 2, time) for time in times],
    )
    for check_time in ("2022-10-02 02:00", "2022-10-02 02:15"):
        anomaly_alert_job(spark, data_dir, output, check_time, mention="@night-shift")
    alert = get_single_row(read_output_table(spark, output, outputs.OUTBOX))
    assert (alert["period"], alert["metric"]) == ("2022-10-02 01:45", "views")
    assert "@night-shift" in alert["text"]


def histograms(spark, output):
    """Map each metric to its total observation count and the minimum row count across its series."""
    series = read_output_table(spark, output, outputs.HISTOGRAMS).groupBy(
        "metric", "exp_group"
    )
    per_metric = series.agg(F.sum("n").alias("n"), F.count("*").alias("rows")).groupBy(
        "metric"
    )
    return {
        metric: counts
        for metric, *counts in to_sorted_tuples(
            per_metric.agg(F.sum("n"), F.min("rows"))
        )
    }


def test_aa_test_job_writes_histograms(spark, sample_dir, output):
    result = get_single_row(
        experiments.aa_test_job(spark, sample_dir, output, size=50, replicates=2000)
    )
    assert (
        result["replicates"] == 2000 and result["rate"] == result["significant"] / 2000
    )
    assert 0.01 < result["rate"] < 0.1 and result["p_value"] > 0.01
    counts = histograms(spark, output)
    assert counts["p_value"] == [2000, 100]
    assert counts["ctr"][0] == result["n_a"] + result["n_b"]


def test_ab_test_job_writes_arm_sizes_replicates_and_histograms(
    spark, sample_dir, output
):
    for replicates in (50, 300):
        experiments.ab_test_job(spark, sample_dir, output, replicates=replicates)
    arm_sizes = read_output_table(spark, output, outputs.ARM_SIZES)
    ((num_users, num_with_ctr),) = to_sorted_tuples(
        arm_sizes.agg(F.sum("users"), F.sum("users_with_ctr"))
    )
    assert read_output_table(spark, output, outputs.BOOTSTRAP_REPLICATES).count() == 300
    counts = histograms(spark, output)
    assert (counts.pop("ctr")[0], counts.pop("bootstrap_diff")[0]) == (
        num_with_ctr,
        300,
    )
    assert counts == {
        "smoothed_ctr": [num_users, 50],
        "bucket_ctr": [100, 20],
        "bootstrap_ctr": [600, 50],
    }


def test_linearized_likes_job_writes_exact_histograms_per_pair_and_arm(
    spark, sample_dir, output
):
    results = to_sorted_dicts(
        experiments.linearized_likes_job(spark, sample_dir, output)
    )
    series = read_output_table(spark, output, outputs.HISTOGRAMS).groupBy(
        "control", "metric", "exp_group"
    )
    users = linearized_likes(spark, sample_dir).toArrow().to_pandas()
    users["ctr"] = users.likes / users.views.where(users.views > 0)

    def compute_bin_count(result):
        values = users[users.control == result["control"]][result["metric"]].dropna()
        return (
            max(len(np.histogram_bin_edges(values, rule)) for rule in ("fd", "sturges"))
            - 1
        )

    assert to_sorted_tuples(series.agg(F.sum("n"), F.max("bins"))) == [
        (
            result["control"],
            result["metric"],
            result[arm],
            result[f"n_{arm}"],
            compute_bin_count(result),
        )
        for result in results
        for arm in ("control", "treatment")
    ]


def test_decision_job_retry_publishes_once_and_writes_test_results(
    spark, sample_dir, output
):
    with pytest.raises(InjectedFailure), crash_after(writes=3):
        experiment_decision_job(spark, sample_dir, output)
    decisions = to_sorted_dicts(
        experiment_decision_job(spark, sample_dir, output, date(2022, 10, 2))
    )
    decided = [
        row for row in decisions if row["decision"] not in ("no_data", "running")
    ]
    published = to_sorted_tuples(
        read_output_table(spark, output, outputs.OUTBOX), "metric"
    )
    assert published and published == sorted(
        (str(row["experiment_id"]),) for row in decided
    )
    assert read_output_table(
        spark, output, outputs.EXPERIMENT_SUMMARIES
    ).count() == 5 * len(decisions)
    assert read_output_table(
        spark, output, outputs.LINEARIZATION_TESTS
    ).count() == 2 * len(decisions)


def test_deduplication_bounds_partition_size_for_skewed_user(tables, monkeypatch):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 200)
    times = [datetime(2022, 10, 1, 8, *divmod(second, 60)) for second in range(950)]
    feed = tables.feed([make_event(7, time) for time in times] * 2)
    events = deliveries.deduplicate_events(feed, tables.messages([]))
    rows = to_sorted_tuples(events.select(F.spark_partition_id(), "deliveries"))
    assert [count for _, count in rows] == [2] * 950
    assert np.bincount([partition_id for partition_id, _ in rows]).max() <= 120


def test_event_store_job_lowers_and_restores_max_partition_bytes(spark, tables, output):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_save = DataFrameWriter.save
    observed_values = []
    original_value = spark.conf.get(conf_key)

    def record_conf_and_save(writer, path):
        observed_values.append(spark.conf.get(conf_key))
        original_save(writer, path)

    data_dir = tables.land(
        feed_actions=[make_event(1, "2022-10-01")], message_actions=[]
    )
    with patch.object(DataFrameWriter, "save", record_conf_and_save):
        event_store_job(spark, data_dir, output, datetime.max)
    assert observed_values == ["16m"] * 4 and spark.conf.get(conf_key) == original_value


def test_ingest_writes_readable_logs_and_quarantines_raw_invalid_lines(
    spark, tables, output
):
    # Synthetic export lines; the second intentionally has an invalid date.
    valid, invalid = (
        f"7\t2022-09-{day} 10:07:42\tlike\t\\N\t0\t21\t iOS" for day in (30, 31)
    )
    lines = [
        {"line_id": i, "log_name": "feed", "raw_line": x}
        for i, x in enumerate([valid, invalid])
    ]
    export_ingest(spark, tables.land(export_lines=lines * 2), output)
    assert to_sorted_tuples(read_output_table(spark, output, outputs.QUARANTINE)) == [
        (1, "feed", invalid, "bad_time")
    ]
    assert to_sorted_tuples(feed_kpis_history(spark, output)) == [
        (date(2022, 9, 30), 1, 1, 0, None)
    ]
