"""Incremental loads into the event store: both logs, deduplicated and partitioned by event date.

Each load covers a range of arrival times. It merges the new rows with the stored events for the
same dates, writes the result to a staging table, records a marker, and only then overwrites those
partitions. A load that fails before writing its marker has no effect. If it fails afterwards, the
next run completes it from the staging table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import is_in_dates
from feedgauge.operators.deliveries import (
    deduplicate_events,
    summarize_deliveries,
    validate_events,
)
from feedgauge.periods import clock_time
from feedgauge.session import concurrently, small_scans
from feedgauge.sources.files import Folder
from feedgauge.sources.inputs import read_logs
from feedgauge.sources.outputs import EVENT_COMPRESSION, EVENT_STORE
from feedgauge.sources.warehouse import Output, Warehouse

_TARGET_TABLE_EXPR = "if(status = 'ok', log_name, 'quarantine')"

TimeRange = tuple[int, int]
"""Half-open range [start, end) of arrival times, in microseconds since the Unix epoch."""


def event_store_job(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    until: datetime,
    since: datetime = datetime.min,
) -> DataFrame:
    """Load the rows that arrived in [`since`, `until`) and return a summary of the whole store.

    Arrival times covered by an earlier load are skipped, so ranges may repeat, overlap or be loaded
    out of order. Only request a range once all its rows have landed. Do not run loads concurrently.
    """
    logs = read_logs(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    journal = _LoadJournal(warehouse)
    journal.finish_staged_load()
    time_range = _to_epoch_micros(since), _to_epoch_micros(until)
    if gaps := _find_unloaded_ranges(time_range, journal.spans()):
        arrival_filter = " OR ".join(
            f"arrived_at >= timestamp_micros({start}) AND arrived_at < timestamp_micros({end})"
            for start, end in gaps
        )
        feed_df, messages_df = (log_df.filter(arrival_filter) for log_df in logs)
        partition_filter = _in_partitions_of(validate_events(feed_df, messages_df))
        events_df = deduplicate_events(
            feed_df, messages_df, read_stored_events(warehouse).filter(partition_filter)
        )
        # Filter again: rows added to a live source mid-load must not overwrite an unread partition.
        journal.stage(time_range, events_df.filter(partition_filter))
        journal.finish_staged_load()
    return summarize_deliveries(read_stored_events(warehouse))


def read_stored_events(warehouse: Warehouse) -> DataFrame:
    """Return the union of both event tables and the quarantine table."""
    dfs = (_read(warehouse, name) for name in EVENT_STORE)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


class _LoadJournal:
    """Manages the staging table and the marker files that track staged and published loads."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._staging = f"{warehouse.root}/events/loads/staging"
        self._staged, self._published = (
            Folder(warehouse.spark, f"{warehouse.root}/events/loads/{state}")
            for state in ("staged", "published")
        )

    def spans(self) -> list[TimeRange]:
        return [tuple(map(int, name.split("_"))) for name in self._published.names()]

    def stage(self, time_range: TimeRange, events_df: DataFrame) -> None:
        writer = events_df.selectExpr(
            "*", f"{_TARGET_TABLE_EXPR} AS target"
        ).write.format("parquet")
        with small_scans(self._warehouse.spark):
            writer.option("compression", EVENT_COMPRESSION).mode("overwrite").save(
                self._staging
            )
        self._staged.add_text(f"{time_range[0]}_{time_range[1]}", "")

    def finish_staged_load(self) -> None:
        spark = self._warehouse.spark
        for load_id in set(self._staged.names()) - set(self._published.names()):
            staged_df = spark.read.parquet(self._staging)
            tables = {
                name: self._warehouse.table(spec) for name, spec in EVENT_STORE.items()
            }
            write_tasks = (
                partial(
                    table.replace_partitions, staged_df.filter(F.col("target") == name)
                )
                for name, table in tables.items()
            )
            with small_scans(spark):
                concurrently(spark, *write_tasks)
            self._published.add_text(load_id, "")


def _read(warehouse: Warehouse, name: str) -> DataFrame:
    df = warehouse.table(EVENT_STORE[name]).read()
    constant_cols = (
        {} if name == "quarantine" else {"log_name": F.lit(name), "status": F.lit("ok")}
    )
    return df.withColumns(constant_cols)


def _in_partitions_of(df: DataFrame) -> Column:
    """Return a predicate matching events in any (target table, event date) partition in `df`."""
    partitions = df.selectExpr(_TARGET_TABLE_EXPR, "event_date").distinct().collect()
    dates = {
        name: [day for table, day in partitions if table == name]
        for name in EVENT_STORE
    }
    return reduce(
        or_,
        (
            (F.expr(_TARGET_TABLE_EXPR) == name) & _event_date_in(dates[name])
            for name in EVENT_STORE
        ),
    )


def _event_date_in(dates: list[date | None]) -> Column:
    """Return a null-safe predicate for `event_date` being in `dates`, which may include None."""
    event_date = F.col("event_date")
    return is_in_dates(event_date, filter(None, dates)) | (
        event_date.isNull() & (None in dates)
    )


def _to_epoch_micros(timestamp: datetime) -> int:
    return (clock_time(timestamp) - clock_time("1970-01-01")) // timedelta(
        microseconds=1
    )


def _find_unloaded_ranges(
    time_range: TimeRange, loaded_ranges: list[TimeRange]
) -> list[TimeRange]:
    """Return the parts of `time_range` not covered by `loaded_ranges`."""
    (start, end), gaps = time_range, []
    for loaded_start, loaded_end in sorted([*loaded_ranges, (end, end)]):
        if start < min(loaded_start, end):
            gaps.append((start, min(loaded_start, end)))
        start = max(start, loaded_end)
    return gaps
