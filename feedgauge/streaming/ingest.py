"""Streaming ingestion of export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.jobs.ingest import ingest_lines, read_stored_lines
from feedgauge.sources.warehouse import Output, Warehouse
from feedgauge.streaming.runner import AVAILABLE_NOW, Pace


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new export files and return stored line counts by log, status and date.

    Lines are deduplicated against the stored tables, so the stream needs no unbounded state and
    stays consistent with batch runs that write to the same warehouse.
    """
    lines = pace.read(spark, data_dir, "export_lines")
    warehouse = Warehouse.at(spark, output)
    pace.run(
        lines,
        lambda batch_df, _: ingest_lines(batch_df, warehouse),
        warehouse.checkpoint("ingest"),
    )
    grouped = read_stored_lines(warehouse).groupBy(
        "log_name", "status", utc_date().alias("event_date")
    )
    return grouped.agg(F.expr("count(*) AS n_lines"))
