"""Ingest the raw text export into two typed log tables and a quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_date
from feedgauge.operators.export_lines import FIELDS, parse_lines
from feedgauge.session import concurrently, materialize
from feedgauge.sources.inputs import read_table
from feedgauge.sources.outputs import INGESTED_LOGS, QUARANTINE
from feedgauge.sources.warehouse import Output, Warehouse


def export_ingest(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Validate and ingest the exported lines, and return every stored line with its status."""
    lines_df = read_table(spark, data_dir, "export_lines")
    warehouse = Warehouse.at(spark, output)
    ingest_lines(lines_df, warehouse)
    return read_stored_lines(warehouse)


def ingest_lines(lines_df: DataFrame, warehouse: Warehouse) -> None:
    """Insert new lines, deduplicating on `line_id` regardless of how late a duplicate arrives.

    Duplicates are identical, so they map to the same partition of the same table. The duplicate
    check therefore scans only the partitions and id ranges in the incoming batch. `arrived_at` is
    set to the ingestion time.
    """
    parsed_df = parse_lines(lines_df.dropDuplicates(["line_id"]))
    derived_cols = {
        "event_date": utc_date(),
        "arrived_at": F.current_timestamp(),
        "raw_line": F.expr("if(status = 'ok', NULL, raw_line)"),
    }
    parsed_df = materialize(parsed_df.withColumns(derived_cols))
    routes = [(QUARANTINE, "status != 'ok'")] + [
        (spec, f"status = 'ok' AND log_name = '{log_name}'")
        for log_name, spec in INGESTED_LOGS.items()
    ]
    write_tasks = [
        partial(
            warehouse.table(spec).insert_missing, parsed_df.filter(condition), "line_id"
        )
        for spec, condition in routes
    ]
    concurrently(warehouse.spark, *write_tasks)


def read_stored_lines(warehouse: Warehouse) -> DataFrame:
    """Return the union of the ingested log tables and the quarantine table."""
    lines_df = warehouse.table(QUARANTINE).read()
    for log_name, spec in INGESTED_LOGS.items():
        log_df = warehouse.table(spec).read()
        tagged_df = log_df.withColumns(
            {"log_name": F.lit(log_name), "status": F.lit("ok")}
        )
        lines_df = lines_df.unionByName(tagged_df, allowMissingColumns=True)
    return lines_df.select("line_id", "log_name", "status", *FIELDS)
