"""Scheduler entry point for the recurring jobs.

Suggested cron schedules: `0 11 * * *` for the two reports, `0 12 * * *` for the cube and
`*/15 * * * *` for the alerts.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import ON_CALL
from feedgauge.jobs.alerts import anomaly_alert_job
from feedgauge.jobs.cube import daily_cube_job
from feedgauge.jobs.profiles import sender_profiles_job
from feedgauge.jobs.reports import app_report_job, feed_report_job
from feedgauge.periods import clock_time, yesterday
from feedgauge.sources.outputs import SENDER_PROFILES
from feedgauge.sources.warehouse import Output, Warehouse

RECURRING_JOBS = (
    "daily_cube_job",
    "feed_report_job",
    "app_report_job",
    "anomaly_alert_job",
)

_log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job exhausts its retries. Chained from the last attempt's exception."""


def run_scheduled(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    job: str,
    clock: datetime | str,
    mention: str = ON_CALL,
    profile_table: str | None = None,
    retries: int = 2,
    retry_seconds: float = 120,
) -> DataFrame:
    """Run a recurring job for the logical time `clock`, retrying on failure, and return its result.

    Daily jobs process the day before `clock`. Retries are idempotent because the system clock is
    never read and every write overwrites the job's own partitions. `mention` is passed to the alert
    job and `profile_table` to the cube job. If `profile_table` is `sender_profiles`, that table is
    first updated up to `clock`, so the cube job avoids a full scan of the messages.
    """
    if job not in RECURRING_JOBS:
        raise ValueError(
            f"unknown job {job!r}; choose from {', '.join(RECURRING_JOBS)}"
        )
    clock = clock_time(clock)
    day = yesterday(clock)
    run_job = {
        "daily_cube_job": partial(daily_cube_job, day=day, profile_table=profile_table),
        "feed_report_job": partial(feed_report_job, day=day),
        "app_report_job": partial(app_report_job, day=day),
        "anomaly_alert_job": partial(anomaly_alert_job, clock=clock, mention=mention),
    }[job]
    warehouse = Warehouse.at(spark, output)
    failures = 0
    while True:
        try:
            if job == "daily_cube_job" and profile_table == SENDER_PROFILES.name:
                sender_profiles_job(spark, data_dir, warehouse, clock)
            return run_job(spark, data_dir, warehouse)
        except Exception as error:
            failures += 1
            if failures > retries:
                raise JobFailed(
                    f"{job} for {clock:%F %R} failed {failures} times"
                ) from error
            _log.warning(
                "%s failed and runs again in %g s: %s", job, retry_seconds, error
            )
            time.sleep(retry_seconds)
