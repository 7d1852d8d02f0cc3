"""Readers for the input tables.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory. If `data_dir`
has the form `catalog:<database>`, the catalog table or view `<database>.<name>` is read instead.

A log may be partitioned by `event_date`, the UTC date of `event_time`, which enables partition
pruning for time filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedgauge.periods import Period
from feedgauge.sources.footers import validate_file_schemas
from feedgauge.sources.schemas import INPUT_TABLES, ddl, validate_columns

CATALOG_PREFIX = "catalog:"
DATE_PARTITION = "event_date"


def read_table(
    spark: SparkSession, data_dir: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read a table's declared columns, failing fast on a missing or mistyped column in any file.

    If `period` is given, date partitions outside it are neither validated nor read. This only
    prunes partitions: the caller must still filter out any other rows outside the period.
    """
    df = _read_declared_columns(spark, data_dir, name)
    if period and DATE_PARTITION in df.columns:
        df = df.filter(
            f"{DATE_PARTITION} BETWEEN DATE'{period.first}' AND DATE'{period.last}'"
        )
    files = [] if _resolve_catalog_name(data_dir, name) else df.inputFiles()
    if len(files) > 1:
        data_columns = {
            column: dtype
            for column, dtype in INPUT_TABLES[name].items()
            if f"/{column}=" not in files[0]
        }
        validate_file_schemas(
            spark,
            [file for file in files if _file_overlaps_period(period, file)],
            data_columns,
        )
    return df


def validate_input_files(spark: SparkSession, files: Sequence[str]) -> None:
    """Raise `SchemaError` if any file does not match the schema of its input table."""
    for name, expected_columns in INPUT_TABLES.items():
        table_files = [file for file in files if f"/{name}.parquet/" in file]
        validate_file_schemas(spark, table_files, expected_columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first, picking up new files as they arrive."""
    try:
        _read_declared_columns(spark, data_dir, name)
    except AnalysisException as error:
        # An empty directory has no schema to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if catalog_table := _resolve_catalog_name(data_dir, name):
        return reader.table(catalog_table).selectExpr(*INPUT_TABLES[name])
    reader = reader.schema(ddl(INPUT_TABLES[name])).option("recursiveFileLookup", True)
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_feed(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the feed log: one row per view or like."""
    return read_table(spark, data_dir, "feed_actions", period)


def read_messages(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the message log: one row per message, with the sender's profile."""
    return read_table(spark, data_dir, "message_actions", period)


def read_logs(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)


def _read_declared_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, validating only the schema Spark infers from one file."""
    expected_columns = INPUT_TABLES[name]
    catalog_table = _resolve_catalog_name(data_dir, name)
    if catalog_table:
        df = spark.table(catalog_table)
    else:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    validate_columns(name, df.schema, expected_columns)
    partition_columns = [DATE_PARTITION] if DATE_PARTITION in df.columns else []
    return df.selectExpr(*expected_columns, *partition_columns)


def _file_overlaps_period(period: Period | None, file: str) -> bool:
    """Return whether a file may contain rows in the period, based on its partition path."""
    partition_date = file.partition(f"/{DATE_PARTITION}=")[2].partition("/")[0]
    return not (period and partition_date) or str(
        period.first
    ) <= partition_date <= str(period.last)


def _resolve_catalog_name(data_dir: str, name: str) -> str | None:
    location = str(data_dir)
    if not location.startswith(CATALOG_PREFIX):
        return None
    return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
